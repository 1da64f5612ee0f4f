"""Jobs that watch the stream: deliveries, bursts of messages, and hours that are complete.

All of them keep small summaries as state, so their results don't depend on how the input was cut into
micro-batches. State is dropped once it is ``RETENTION`` older than the newest event.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.payload import payload_text
from postflow.functions.text import utc_hour
from postflow.operators import clean as C
from postflow.operators import validate as V
from postflow.operators.ordered import max_before
from postflow.plans.repair import REQUEST_SCHEMA, values_digest
from postflow.plans.streams import MAX_FILES, topic_stream
from postflow.sources import serving
from postflow.sources.tables import read_table, table_path
from postflow.sources.topic import read_files_stream
from postflow.streaming import jobs as J
from postflow.streaming.runner import run_to_end
from postflow.workspace import run_folder

#: How much older than the newest event a summary may get before it is dropped, and an event before it is ignored.
RETENTION = "60 days"

DELIVERY_LIMIT = timedelta(seconds=30)
PAUSE = timedelta(hours=1)
ALLOWANCE = timedelta(days=1)


def later(time: str | Column, by: timedelta) -> Column:
    """A timestamp moved by a fixed number of microseconds."""
    return F.timestamp_micros(F.unix_micros(time) + F.lit(by // timedelta(microseconds=1)))


# --- deliveries -------------------------------------------------------------------


def deliveries(requests: DataFrame, messages: DataFrame, limit: timedelta) -> DataFrame:
    """Per day, request and its values: when it was received and when messages with it were sent.

    A request counts on the day it was received and, if that is another one, on the day its time limit
    ends, so it meets its messages on theirs. ``latest`` is the newest time of a group; rejected
    requests and other messages have one group a day for it.
    """
    def judged(rows: DataFrame, time: str) -> DataFrame:
        checked = V.validate_bodies(rows)
        return checked.select(
            F.when(F.col("accepted"), F.col("request_id")).alias("request_id"), F.when(F.col("accepted"), values_digest()).alias("digest"), time
        )

    asked = judged(requests.select("request_id", "received_at", "body"), "received_at")
    sent = judged(messages.select("request_id", F.col("timestamp").alias("sent_at"), payload_text("value").alias("body")), "sent_at")
    until = later("received_at", limit)
    days = F.array_distinct(F.transform(F.array("received_at", until), lambda t: F.timestamp_micros(F.unix_micros(t) - F.pmod(F.unix_micros(t), 86_400_000_000))))
    both = asked.select("*", F.lit(None).cast("timestamp").alias("sent_at"), F.explode(days).alias("at")).unionByName(
        sent.select("*", F.lit(None).cast("timestamp").alias("received_at"), F.col("sent_at").alias("at"))
    )
    known = F.col("request_id").isNotNull() & F.col("digest").isNotNull()
    return (
        both.withWatermark("at", RETENTION)
        .groupBy(F.window("at", "1 day").alias("day"), F.when(known, F.col("request_id")).alias("request_id"), F.when(known, F.col("digest")).alias("digest"))
        .agg(
            F.min("received_at").alias("received_at"), F.collect_set(F.when(known, F.col("sent_at"))).alias("sent"),
            F.max(F.coalesce("received_at", "sent_at")).alias("latest"),
        )
    )


def delivery_report(groups: DataFrame, limit: timedelta) -> DataFrame:
    """The status of each accepted request, from the current groups of ``deliveries``; open ones have no row."""
    latest = groups.agg(F.max("latest")).first()[0]
    until = later("received_at", limit)
    in_time = F.array_min(F.filter("sent", lambda t: t.between(F.col("received_at"), until)))
    requests = (
        groups.where("received_at is not null and request_id is not null").withColumn("in_time", in_time)
        .groupBy("request_id").agg(F.min("received_at").alias("received_at"), F.min("in_time").alias("delivered_at"))
    )
    lost = until < F.lit(latest)
    return requests.where(F.col("delivered_at").isNotNull() | lost).select(
        "request_id", "received_at", F.when(F.col("delivered_at").isNotNull(), "delivered").otherwise("lost").alias("status"), "delivered_at",
        (F.unix_micros("delivered_at") - F.unix_micros("received_at")).alias("delay_us"),
    )


def stream_delivery_watch(
    spark: SparkSession, folder: str, limit: timedelta = DELIVERY_LIMIT, root: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Each accepted request as delivered, with its delay, or as lost once its time limit has passed.

    Both streams run into one table of small groups, one per request and day, in which a late message
    still turns a lost request into a delivered one. Repeated log lines and sends change nothing.
    """
    root = root or run_folder(spark, "stream_delivery_watch")
    schema = read_table(spark, folder, "ingest_requests").schema
    requests = read_files_stream(spark, table_path(folder, "ingest_requests"), schema, max_files)
    messages = read_files_stream(spark, table_path(folder, "request_messages"), REQUEST_SCHEMA, max_files)
    groups = deliveries(requests, messages, limit)
    J.running(groups, f"{root}/checkpoint", f"{root}/groups", changed_only=True)
    return delivery_report(serving.read_latest_or_empty(spark, f"{root}/groups", ("day", "request_id", "digest"), groups.schema), limit)


# --- bursts -----------------------------------------------------------------------


def message_spans(messages: DataFrame, pause: timedelta) -> DataFrame:
    """Per post and slot of time as long as the pause: messages, first and last one.

    Messages in one slot always belong together, so a post needs one small row per slot however often it is sent.
    """
    slot = F.window("timestamp", f"{pause // timedelta(microseconds=1)} microseconds").alias("slot")
    cleaned = C.clean_messages(messages, keep=("timestamp",), columns=("unique_id",)).withWatermark("timestamp", RETENTION)
    return cleaned.groupBy(slot, "unique_id").agg(
        F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"), F.count(F.lit(1)).alias("messages")
    )


def joined_bursts(spans: DataFrame, pause: timedelta) -> DataFrame:
    """Bursts of at least two messages about one post, from the current ``message_spans``."""
    latest = spans.agg(F.max("last_sent")).first()[0]
    in_order = Window.partitionBy("unique_id").orderBy("first_sent")
    starts = F.coalesce(F.col("first_sent") > later(F.lag("last_sent").over(in_order), pause), F.lit(True)).cast("int")
    numbered = spans.where("unique_id is not null").withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_order))
    bursts = numbered.groupBy("unique_id", "burst").agg(
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent"), F.sum("messages").alias("messages")
    )
    return bursts.where("messages > 1").drop("burst").withColumn("ended", later("last_sent", pause) < F.lit(latest))


def stream_resend_bursts(
    spark: SparkSession, folder: str, pause: timedelta = PAUSE, root: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Bursts of messages about one post, and whether the post has been silent since.

    Neighbouring messages at most ``pause`` apart are one burst. Late messages count at their own time.
    """
    root = root or run_folder(spark, "stream_resend_bursts")
    spans = message_spans(topic_stream(spark, folder, max_files), pause)
    J.running(spans, f"{root}/checkpoint", f"{root}/spans", changed_only=True)
    return joined_bursts(serving.read_latest_or_empty(spark, f"{root}/spans", ("slot", "unique_id"), spans.schema), pause)


# --- complete hours -----------------------------------------------------------------

HOURS_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("category", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("max_follower_count", T.IntegerType()),
])
CLOCKS_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("latest", T.TimestampType())])


def append_complete_hours(messages: DataFrame, partitions: int, checkpoint: str, root: str, allowance: timedelta) -> None:
    """Append each hour's counts per category to ``{root}/hours`` when the hour is complete.

    A partition's clock is its newest timestamp so far. Messages whose hour ended more than ``allowance``
    before their partition's clock go to ``{root}/too_late``; an hour is complete when it
    is too late for it in all ``partitions`` of the topic. Partitions must be read in the order of their offsets,
    as Kafka gives them. Every micro-batch leaves the clocks and the hours still open for the next
    one under its own id, so a repeated one starts from the same state.
    """
    cleaned = C.clean_messages(messages, keep=("partition", "offset", "timestamp"), columns=("category", "follower_count"))
    complete_at = later("hour_start", timedelta(hours=1) + allowance)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = lambda table, schema: serving.read_or_empty(spark, f"{root}/{table}/{serving.BATCH_COLUMN}={batch_id - 1}", schema)
        clocks = before("clocks", CLOCKS_SCHEMA)
        seen = max_before(batch, value="timestamp", tail="offset", scope=("partition",), out="seen").join(F.broadcast(clocks), "partition", "left")
        dated = seen.withColumn("hour_start", utc_hour("timestamp")).withColumn(
            "too_late", F.coalesce(F.greatest("seen", "latest") >= complete_at, F.lit(False))
        ).drop("seen", "latest")
        dated.persist()
        try:
            newest = dated.groupBy("partition").agg(F.max("timestamp").alias("latest"))
            serving.write_batch(clocks.unionByName(newest).groupBy("partition").agg(F.max("latest").alias("latest")), f"{root}/clocks", batch_id)
            serving.write_batch(dated.where("too_late").drop("too_late"), f"{root}/too_late", batch_id)
            counts = dated.where("not too_late").groupBy("hour_start", "category").agg(
                F.count(F.lit(1)).alias("count"), F.max("follower_count").alias("max_follower_count")
            )
            still_open = before("open_hours", HOURS_SCHEMA).unionByName(counts).groupBy("hour_start", "category").agg(
                F.sum("count").alias("count"), F.max("max_follower_count").alias("max_follower_count")
            )
            slowest = spark.read.parquet(f"{root}/clocks/{serving.BATCH_COLUMN}={batch_id}").agg(F.count("*").alias("n"), F.min("latest").alias("at")).first()
            complete = F.lit(slowest["at"]) >= complete_at if slowest["n"] >= partitions else F.lit(False)
            serving.write_batch(still_open.where(complete), f"{root}/hours", batch_id)
            serving.write_batch(still_open.where(~complete), f"{root}/open_hours", batch_id)
        finally:
            dated.unpersist()

    run_to_end(cleaned.writeStream.foreachBatch(write), checkpoint)


def stream_hourly_features(
    spark: SparkSession, folder: str, allowance: timedelta = ALLOWANCE, root: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Messages and largest follower count per hour and category, each hour appended once when it is complete.

    Messages that come too late for their hour are in the table ``{root}/too_late``.
    """
    root = root or run_folder(spark, "stream_hourly_features")
    partitions = read_table(spark, folder, "topic_messages").select("partition").distinct().count()
    append_complete_hours(topic_stream(spark, folder, max_files), partitions, f"{root}/checkpoint", root, allowance)
    return serving.read_or_empty(spark, f"{root}/hours", HOURS_SCHEMA).select(*HOURS_SCHEMA.names)
