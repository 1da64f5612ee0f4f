"""Encoding of accepted records as the topic's ASCII JSON payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schemas import CONTRACT_FIELDS

# JSON writer options: keep NULL members, escape every non-ASCII character.
ASCII_JSON_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}


def encode_json(columns: Sequence[str] = CONTRACT_FIELDS) -> Column:
    """One JSON object of ``columns`` as ASCII bytes (``\\u`` escapes beyond ASCII)."""
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), ASCII_JSON_OPTIONS)
    return text.cast("binary")
