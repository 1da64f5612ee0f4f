"""How posts and their tags change over client time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import utc_date, utc_hour
from postflow.operators.asof import current_version
from postflow.operators.clean import clean_records, record_digest
from postflow.operators.profile import tags
from postflow.operators.validate import accepted_records
from postflow.plans.ingest import validated
from postflow.plans.records import cleaned
from postflow.schemas import SERVING_COLUMNS
from postflow.sources import serving
from postflow.workspace import run_folder

ORDER = ("timestamp", "partition", "offset")
VALUES = tuple(c for c in SERVING_COLUMNS if c != "unique_id")
TOP_TAGS = 10


def version_starts(rows: DataFrame) -> DataFrame:
    """The rows that start a version within their post's hour, which includes the hour's first row.

    Adds the ``hour``, the row's position ``at`` and the number ``change`` of starts up to
    it in that hour, and ``rows``, the hour's messages. Ordering hour by hour keeps a post
    that is sent all the time from being sorted in one task.
    """
    hour = Window.partitionBy("unique_id", "hour")
    in_order = hour.orderBy(*ORDER)
    starts = F.when(F.lag("digest").over(in_order) == F.col("digest"), 0).otherwise(1)
    return (
        rows.withColumns({"digest": record_digest(), "hour": utc_hour("timestamp")})
        .withColumns({"at": F.row_number().over(in_order), "starts": starts, "rows": F.count("digest").over(hour)})
        .withColumn("change", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("starts = 1")
        .drop("starts")
    )


def joined_hours(starts: DataFrame) -> DataFrame:
    """Per post and hour: messages and versions before it, and whether it ``continues`` the version before it."""
    before = Window.partitionBy("unique_id").orderBy("hour")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    hours = starts.groupBy("unique_id", "hour").agg(
        F.min_by("digest", "at").alias("first"), F.max_by("digest", "at").alias("last"),
        F.max("rows").alias("rows"), F.max("change").alias("changes"),
    )
    return (
        hours.withColumn("continues", F.coalesce(F.lag("last").over(before) == F.col("first"), F.lit(False)).cast("int"))
        .select(
            "unique_id", "hour", "continues",
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum(F.col("changes") - F.col("continues")).over(earlier), F.lit(0)).alias("versions_before"),
            F.sum("rows").over(Window.partitionBy("unique_id")).alias("total"),
        )
    )


def post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every post, with the time in which it was the current one.

    A version is a run of neighbouring messages (by client time, partition and offset)
    with the same cleaned record. ``valid_to`` is NULL for the current version. Posts
    with a NULL ``unique_id`` are left out.
    """
    path = f"{run_folder(spark, 'post_history')}/starts"
    serving.replace_table(version_starts(cleaned(spark, folder, keep=ORDER)), path)
    starts = spark.read.parquet(path).where("unique_id is not null")
    versions = (
        starts.join(joined_hours(starts), ["unique_id", "hour"])
        .where("at > 1 or continues = 0")
        .withColumn("version", F.col("versions_before") + F.col("change") - F.col("continues"))
        .withColumn("position", F.col("rows_before") + F.col("at"))
    )
    following = versions.select(
        "unique_id", (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"), F.col("position").alias("until")
    )
    return versions.join(following, ["unique_id", "version"], "left").select(
        "unique_id", "version", F.col("timestamp").alias("valid_from"), "valid_to",
        (F.coalesce("until", F.col("total") + 1) - F.col("position")).alias("messages"), *VALUES,
    )


def request_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that each accepted request changes in its post, as the topic had it when the request came in.

    ``current_from`` is when the post's record at that moment was sent; it and ``changed`` are NULL for new posts. Values are
    compared by 64-bit hashes, so long texts don't take part in the join.
    """
    accepted = accepted_records(validated(spark, folder, ("request_id", "received_at", "body")), keep=("request_id", "received_at"))
    hashes = [F.xxhash64(F.col(c), F.col(c).isNull()).alias(c) for c in VALUES]
    requests = clean_records(accepted, keep=("request_id", "received_at")).select("request_id", "unique_id", "received_at", F.struct(*hashes).alias("wanted"))
    records = cleaned(spark, folder, keep=ORDER).select("unique_id", *ORDER, F.struct(*hashes).alias("held"))
    found = current_version(requests, records, "unique_id", at="received_at", since="timestamp", order=("partition", "offset"), values=("held",))
    differing = F.array_compact(F.array(*[F.when(F.col(f"wanted.{c}") != F.col(f"current.held.{c}"), c) for c in VALUES]))
    return found.select(
        "request_id", "unique_id", "received_at", F.col("current.timestamp").alias("current_from"), F.when(F.col("current").isNotNull(), differing).alias("changed")
    )


def daily_top_tags(spark: SparkSession, folder: str, top: int = TOP_TAGS) -> DataFrame:
    """Each UTC day's most used tags by the posts that carry them, beside the day before."""
    rows = cleaned(spark, folder, keep=("timestamp",), columns=("unique_id", "tag_list"))
    used = rows.select(utc_date("timestamp").alias("day"), "unique_id", F.explode(tags()).alias("tag"))
    counts = used.groupBy("day", "tag").agg(F.count_distinct("unique_id").alias("n"))
    # a count stands beside its own day and, as the previous one, beside the next
    beside = F.explode(F.array(
        F.struct(F.col("day"), F.col("n").alias("posts"), F.lit(0).cast("long").alias("previous_posts")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("posts"), F.col("n").alias("previous_posts")),
    ))
    both = (
        counts.select("tag", beside.alias("c"))
        .groupBy("c.day", "tag").agg(F.sum("c.posts").alias("posts"), F.sum("c.previous_posts").alias("previous_posts"))
        .where("posts > 0")
    )
    best = Window.partitionBy("day").orderBy(F.desc("posts"), "tag")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "tag", "posts", "previous_posts")
