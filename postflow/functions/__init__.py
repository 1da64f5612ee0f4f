"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and works with
ANSI mode on or off.
"""

from postflow.functions.counts import expand_count_compat, expand_count_exact
from postflow.functions.payload import (
    is_json_object,
    is_valid_payload,
    payload_text,
    parse_payload_struct,
)
from postflow.functions.text import empty_to_null, null_sentinel, strip_text, to_int32

__all__ = [
    "empty_to_null",
    "expand_count_compat",
    "expand_count_exact",
    "is_json_object",
    "is_valid_payload",
    "null_sentinel",
    "parse_payload_struct",
    "payload_text",
    "strip_text",
    "to_int32",
]
