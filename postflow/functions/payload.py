"""Expressions over raw JSON payloads.

A payload arrives either as bytes (a topic message ``value``) or as text (an
ingest body or an archived object). These helpers turn it into text, decide
whether it is one JSON object, and parse it permissively into a struct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only standard JSON counts: no single-quoted strings, no NaN or Infinity.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value) -> Column:
    """Payload bytes read as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_valid_payload(value) -> Column:
    """True when the bytes are present and valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.is_valid_utf8(value.cast("string")), F.lit(False))


# JSON's white-space characters.
_JSON_SPACE = " \t\n\r"

# Member that marks the end of a text in the array that is parsed.
_END = "_end_of_text"


def has_object_shape(text) -> Column:
    """True when the text starts with ``{`` and ends with ``}`` (JSON white space aside).

    The JSON parser stops after the first complete value, so this cheap test
    (a trim and two character checks, no pattern matching) is what rejects
    most other documents before any parsing.
    """
    text = F.col(text) if isinstance(text, str) else text
    core = F.btrim(text, F.lit(_JSON_SPACE))
    return F.coalesce(core.startswith("{") & core.endswith("}"), F.lit(False))


def _seal(text: Column) -> Column:
    """A short text that the text itself can't hold: its own hash."""
    return F.xxhash64(text).cast("string")


def _one_object(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """An array that starts with the text's object, read with ``schema``, and whether the text is that object alone.

    The parser stops after the first complete value. Inside brackets and
    followed by an object with the text's hash, cut-off text, text after the object,
    further values and text that closes the brackets itself all lose that
    last element or move it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), _seal(text), F.lit('"}]'))
    sealed = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    found = F.when(has_object_shape(text), F.from_json(wrapped, T.ArrayType(sealed), PARSE_OPTIONS))
    return found, F.get(found, F.lit(1)).getField(_END) == _seal(text)


def is_json_object(text) -> Column:
    """True when the text is one complete JSON object, False otherwise (never NULL)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(_one_object(text, T.StructType([]))[1], F.lit(False))


def is_one_json_value(text) -> Column:
    """True when the text is exactly one complete JSON value of any kind.

    Numbers of any length and repeated member names are fine.
    """
    text = F.col(text) if isinstance(text, str) else text
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _seal(text), F.lit('"]'))
    found = F.from_json(wrapped, T.ArrayType(T.StringType()), PARSE_OPTIONS)
    return F.coalesce(F.get(found, F.lit(1)) == _seal(text), F.lit(False))


def parse_payload_struct(text, schema: T.StructType) -> Column:
    """Permissive parse of the text into ``schema``.

    Each field takes the member of exactly its name. A missing member, JSON
    null or a value that does not fit the field's type gives NULL for that
    field only; text fields take strings unchanged and any other JSON value
    as compact JSON text. When the text is not one JSON object the struct
    is NULL. The struct has one more field, for internal use.
    """
    text = F.col(text) if isinstance(text, str) else text
    # Both uses of the parsed array are always evaluated, so generated code parses once for them.
    found, alone = _one_object(text, schema)
    return F.get(found, F.when(alone, 0).otherwise(-1))
