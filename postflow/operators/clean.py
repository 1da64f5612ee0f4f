"""Parsing topic payloads and cleaning post records into serving rows.

The cleaning steps are separate transforms so that each can be used alone,
and ``clean_records`` chains them in the one order every path uses:

1. placeholders to NULL (``null_sentinels``)
2. follower counts expanded (``expand_counts``)
3. ``Local save in `` removed from paths (``strip_save_prefix``)
4. ``index`` and ``downloaded`` narrowed to 32 bits (``cast_int_columns``)
5. empty strings to NULL in text columns (``empty_to_null``)
6. ``index`` renamed ``ind`` and columns put in serving order
   (``conform_columns``)

All steps are stateless projections, so the result has one row per input
row, stays in one stage without a shuffle, and works unchanged on a
streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.counts import expand_count_compat, expand_count_exact
from postflow.functions.payload import parse_payload_struct, payload_text
from postflow.functions.text import empty_to_null as _empty_to_null
from postflow.functions.text import null_sentinel, strip_text, to_int32
from postflow.schemas import (
    INTEGER_FIELDS,
    SAVE_PREFIX,
    SENTINELS,
    SERVING_COLUMNS,
    STREAM_SCHEMA,
)

COUNT_MODES = ("compat", "exact")


def parse_messages(
    messages: DataFrame,
    keep: Sequence[str] = ("partition", "offset"),
    schema: T.StructType = STREAM_SCHEMA,
) -> DataFrame:
    """Parse each message's ``value`` into the fields of ``schema``.

    One row per message; the ``keep`` columns are carried along. A payload
    that is NULL, not UTF-8 or not one JSON object gives NULL in every field.
    """
    parsed = parse_payload_struct(payload_text("value"), schema).alias("_record")
    return messages.select(*keep, parsed).select(
        *keep, *[F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    )


def parse_bodies(
    df: DataFrame,
    body: str = "body",
    keep: Sequence[str] = (),
    schema: T.StructType = STREAM_SCHEMA,
) -> DataFrame:
    """Parse a text column of JSON documents like ``parse_messages`` does."""
    parsed = parse_payload_struct(F.col(body), schema).alias("_record")
    return df.select(*keep, parsed).select(
        *keep, *[F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    )


def null_sentinels(df: DataFrame) -> DataFrame:
    """Turn each column's own placeholder text into NULL."""
    return df.withColumns(
        {c: null_sentinel(c, text) for c, text in SENTINELS.items() if c in df.columns}
    )


def expand_counts(df: DataFrame, mode: str = "compat", column: str = "follower_count") -> DataFrame:
    """Replace the raw follower-count text by its number (see ``functions.counts``)."""
    if mode not in COUNT_MODES:
        raise ValueError(f"mode must be one of {COUNT_MODES}, got {mode!r}")
    if column not in df.columns:
        return df
    fn = expand_count_compat if mode == "compat" else expand_count_exact
    return df.withColumn(column, fn(F.col(column)))


def strip_save_prefix(df: DataFrame, column: str = "save_location") -> DataFrame:
    """Remove every occurrence of the save-path boilerplate."""
    if column not in df.columns:
        return df
    return df.withColumn(column, strip_text(column, SAVE_PREFIX))


def cast_int_columns(df: DataFrame, columns: Sequence[str] = INTEGER_FIELDS) -> DataFrame:
    """Narrow integer columns to 32 bits; out-of-range values become NULL."""
    return df.withColumns({c: to_int32(c) for c in columns if c in df.columns})


def empty_to_null(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Turn the empty string into NULL in every string column."""
    text_cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]
    return df.withColumns({c: _empty_to_null(c) for c in text_cols})


def conform_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename ``index`` to ``ind`` and select the serving columns in order.

    Serving columns missing from ``df`` (a job that parsed only some
    members) are left out; their order stays the serving order.
    """
    if "index" in df.columns:
        df = df.withColumnRenamed("index", "ind")
    return df.select(*keep, *[c for c in SERVING_COLUMNS if c in df.columns])


def stream_fields(columns: Sequence[str] | None = None) -> T.StructType:
    """Payload members needed to produce the given serving columns (all by default)."""
    wanted = SERVING_COLUMNS if columns is None else columns
    names = {"index" if c == "ind" else c for c in wanted}
    return T.StructType([f for f in STREAM_SCHEMA.fields if f.name in names])


def clean_records(df: DataFrame, mode: str = "compat", keep: Sequence[str] = ()) -> DataFrame:
    """Clean parsed post records into the 11 serving columns.

    ``mode`` picks the follower-count reading: ``compat`` (32-bit, the
    historical rule) or ``exact`` (64-bit, lossless). ``keep`` columns such
    as ``partition`` and ``offset`` pass through untouched in front.
    """
    out = null_sentinels(df)
    out = expand_counts(out, mode)
    out = strip_save_prefix(out)
    out = cast_int_columns(out)
    out = empty_to_null(out, exclude=keep)
    return conform_columns(out, keep)


def clean_messages(
    messages: DataFrame,
    mode: str = "compat",
    keep: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse and clean topic messages in one projection.

    ``columns`` limits the output to some serving columns; only the payload
    members they need are parsed, which matters for long descriptions.
    """
    parsed = parse_messages(messages, keep=keep, schema=stream_fields(columns))
    return clean_records(parsed, mode=mode, keep=keep)


def record_digest() -> Column:
    """Digest of a cleaned record's columns besides ``unique_id``; equal for equal versions of a post."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in SERVING_COLUMNS if c != "unique_id"])), 256)
