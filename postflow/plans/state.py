"""Deduplication, latest state, merges and consumer progress over the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import utc_hour
from postflow.operators.ordered import max_before

from postflow.operators import state as S
from postflow.plans.records import cleaned, messages
from postflow.schemas import SERVING_COLUMNS
from postflow.sources import serving
from postflow.sources import topic as TP
from postflow.sources.tables import read_table
from postflow.workspace import run_folder

# Order that decides which record of a post is the latest: client time,
# then partition, then offset.
RECENCY = ("last_timestamp", "partition", "offset")

STATE_VALUES = tuple(c for c in SERVING_COLUMNS if c != "unique_id")


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct payload: its earliest copy and how many copies there are."""
    return S.dedup_identical_payloads(messages(spark, folder).select("value", "timestamp", "partition", "offset"))


def latest_state(cleaned_rows: DataFrame) -> DataFrame:
    """Latest cleaned record per post from rows that carry ``timestamp``, ``partition``, ``offset``."""
    rows = cleaned_rows.withColumnRenamed("timestamp", "last_timestamp")
    latest = S.latest_per_key(rows, "unique_id", RECENCY, STATE_VALUES)
    return latest.select("unique_id", *STATE_VALUES, "last_timestamp")


def latest_post_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's most recent cleaned record by client time."""
    return latest_state(cleaned(spark, folder, keep=("timestamp", "partition", "offset")))


def upsert_serving(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every post's latest state into the stale serving table by ``unique_id``.

    The latest states are staged, as the merge reads them twice. The merged rows are written as the new serving table (a new location:
    a job cannot overwrite the table it reads) and returned.
    """
    stale = read_table(spark, folder, "serving_posts").select(*SERVING_COLUMNS)
    run = run_folder(spark, "upsert_serving")
    serving.replace_table(latest_post_state(spark, folder).select(*SERVING_COLUMNS), f"{run}/updates")
    merged = S.merge_by_key(stale, spark.read.parquet(f"{run}/updates"), "unique_id")
    path = target or f"{run}/serving_posts"
    serving.replace_table(merged, path)
    return spark.read.parquet(path)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: end of the topic, committed progress and the lag between them."""
    commits = read_table(spark, folder, "offset_commits")
    return TP.consumer_lag(messages(spark, folder).select("partition", "offset"), commits)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than one already seen earlier in their partition."""
    return TP.late_messages(messages(spark, folder))


def number_events(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless event numbers and archive object names in partition-then-offset order."""
    return TP.number_events(messages(spark, folder))


def late_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and UTC hour of client time: messages, late ones, their share and worst lateness.

    A message is late as in ``late_messages``; it counts in the hour of its
    own timestamp. Watching this per partition shows producers whose clocks
    or delivery lag behind.
    """
    msgs = messages(spark, folder).select("partition", "offset", "timestamp")
    seen = max_before(msgs, value="timestamp", tail="offset", scope=("partition",), out="_seen")
    late = F.col("timestamp") < F.col("_seen")
    lateness = F.when(late, F.unix_micros("_seen") - F.unix_micros("timestamp"))
    grouped = seen.groupBy("partition", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lateness).alias("late"),
        F.max(lateness).alias("max_lateness_us"),
    )
    return grouped.withColumn("late_share", F.col("late").cast("double") / F.col("messages"))
