"""Parsing, cleaning and feature aggregates over the topic's messages.

Each job reads ``topic_messages`` and parses only the payload members it
uses, so the JSON parser skips the rest and the scan reads only the columns
the job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.counts import expand_count_compat, expand_count_exact
from postflow.functions.payload import is_one_json_value, payload_text
from postflow.operators import clean as C
from postflow.operators import profile as P
from postflow.operators.state import non_null_group
from postflow.schemas import SENTINELS, STREAM_SCHEMA
from postflow.sources.tables import read_table

KEY = ("partition", "offset")


def _fields(*names: str) -> T.StructType:
    return T.StructType([STREAM_SCHEMA[n] for n in names])


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def parsed(spark: SparkSession, folder: str, fields: Sequence[str] | None = None, keep=KEY) -> DataFrame:
    schema = STREAM_SCHEMA if fields is None else _fields(*fields)
    return C.parse_messages(messages(spark, folder).select(*keep, "value"), keep=keep, schema=schema)


def cleaned(
    spark: SparkSession,
    folder: str,
    mode: str = "compat",
    keep: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every message parsed and cleaned into serving columns (all 11 by default).

    ``columns`` names the serving columns a job reads; only the payload
    members behind them are parsed.
    """
    keep = tuple(keep)
    msgs = messages(spark, folder).select(*dict.fromkeys((*keep, "value")))
    return C.clean_messages(msgs, mode=mode, keep=keep, columns=columns)


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload parsed permissively into the 12 stream fields."""
    return parsed(spark, folder)


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """The four placeholder-carrying columns with their placeholders turned into NULL."""
    cols = tuple(SENTINELS)
    return C.null_sentinels(parsed(spark, folder, cols)).select(*KEY, *cols)


def _raw_counts(spark: SparkSession, folder: str, fn) -> DataFrame:
    raw = parsed(spark, folder, ("follower_count",)).withColumnRenamed("follower_count", "raw")
    return raw.select(*KEY, "raw", fn(F.col("raw")).alias("count"))


def expand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw follower-count text and its 32-bit reading by the historical rule."""
    return _raw_counts(spark, folder, expand_count_compat)


def expand_counts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Raw follower-count text and its lossless 64-bit reading."""
    return _raw_counts(spark, folder, expand_count_exact)


def strip_save_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Save paths with every ``Local save in `` removed."""
    return C.strip_save_prefix(parsed(spark, folder, ("save_location",)))


def cast_int_columns(spark: SparkSession, folder: str) -> DataFrame:
    """``index`` and ``downloaded`` narrowed to 32-bit integers."""
    return C.cast_int_columns(parsed(spark, folder, ("index", "downloaded")))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records with empty text turned into NULL."""
    return C.empty_to_null(parsed(spark, folder), exclude=KEY)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records renamed and ordered as serving columns, values unchanged."""
    return C.conform_columns(parsed(spark, folder, keep=()))


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every message cleaned into serving rows (32-bit follower counts)."""
    return cleaned(spark, folder)


def clean_records_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every message cleaned into serving rows with lossless 64-bit follower counts."""
    return cleaned(spark, folder, mode="exact")


def follower_parse_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Raw follower-count texts that the two readings read differently."""
    raw = parsed(spark, folder, ("follower_count",), keep=()).withColumnRenamed("follower_count", "raw")
    return P.follower_parse_diff(raw)


def follower_count_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, maximum and total of follower counts under both readings."""
    raw = parsed(spark, folder, ("follower_count",), keep=())
    both = raw.select(
        expand_count_compat(F.col("follower_count")).alias("compat"),
        expand_count_exact(F.col("follower_count")).alias("exact"),
    )
    return P.follower_count_stats(both)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per category over the whole topic."""
    return P.category_counts(cleaned(spark, folder, columns=("category",)))


def max_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Largest cleaned follower count over the whole topic."""
    return P.max_followers(cleaned(spark, folder, columns=("follower_count",)))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and largest follower count per category."""
    return P.category_summary(cleaned(spark, folder, columns=("category", "follower_count")))


def distinct_posts_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct posts per category."""
    return P.distinct_posts_per_category(cleaned(spark, folder, columns=("category", "unique_id")))


def approx_distinct_posts_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posts per category (HyperLogLog++)."""
    return P.approx_distinct_posts_per_category(cleaned(spark, folder, columns=("category", "unique_id")))


def follower_quantiles_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of follower counts per category."""
    return P.follower_quantiles_per_category(cleaned(spark, folder, columns=("category", "follower_count")))


def category_download_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows per category whose media was downloaded."""
    return P.category_download_share(cleaned(spark, folder, columns=("category", "downloaded")))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying each tag."""
    return P.tag_counts(cleaned(spark, folder, columns=("tag_list",)))


def cleaned_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per cleaned column."""
    return P.null_counts(cleaned(spark, folder))


def malformed_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable and incomplete payloads per topic partition."""
    return P.malformed_by_partition(messages(spark, folder).select("partition", "value"))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload as JSON, whatever its members.

    A valid payload's own text is its JSON, so long numbers, repeated names and
    unknown members stay as they are; ``malformed`` marks payloads that are not
    one complete JSON value (then ``json`` is NULL).
    """
    text = payload_text("value")
    valid = is_one_json_value(text)
    return messages(spark, folder).select(*KEY, (~valid).alias("malformed"), F.when(valid, text).alias("json"))


# Follower-count bands for reach reports: lower bound (inclusive) and label.
REACH_BANDS = ((1_000_000, "1M and more"), (1_000, "1k to under 1M"))


def category_reach_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per category and follower-count band.

    Bands: ``no count`` (NULL), ``under 1k``, ``1k to under 1M`` and
    ``1M and more``, on the 32-bit cleaned count.
    """
    rows = cleaned(spark, folder, columns=("category", "follower_count"))
    count = F.col("follower_count")
    band = F.when(count.isNull(), F.lit("no count"))
    for bound, label in REACH_BANDS:
        band = band.when(count >= bound, F.lit(label))
    band = band.otherwise(F.lit("under 1k"))
    return rows.groupBy("category", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))


def post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: messages, distinct cleaned versions, first and last client time.

    A post re-sent unchanged (client retries) has one version; edits add
    versions. Posts with a NULL ``unique_id`` are left out.
    """
    rows = cleaned(spark, folder, keep=("timestamp",))
    per_post = rows.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(C.record_digest()).alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_post.where(non_null_group("unique_id", "last_seen"))
