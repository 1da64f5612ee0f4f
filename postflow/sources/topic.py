"""The post topic: batch replay, streaming reads, publishing and progress.

A topic is either a Kafka topic (``kafka`` options, through Spark's Kafka
connector) or a landing folder of Parquet files with the Kafka source's
columns ``key, value, topic, partition, offset, timestamp, timestampType``.
Both give the same DataFrame, so every job downstream is the same.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.ordered import max_before, number_rows
from postflow.schemas import TOPIC_SCHEMA


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
    starting_offsets: Mapping[int, int] | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Every message of the topic from its earliest offset, as a batch.

    ``starting_offsets`` (partition -> offset) starts partitions later, as a
    consumer resuming from committed progress does; partitions not named
    start at their earliest offset.
    """
    if kafka is not None:
        reader = spark.read.format("kafka").options(**kafka)
        if starting_offsets:
            reader = reader.option("startingOffsets", _offsets_json(topic, starting_offsets))
        else:
            reader = reader.option("startingOffsets", "earliest")
        return reader.load()
    return _from_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(path), starting_offsets)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
    starting_offsets: Mapping[int, int] | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest or the given offsets.

    With a landing folder, each new file is new messages;
    ``max_files_per_trigger`` bounds a micro-batch. ``starting_offsets``
    (partition -> offset) needs the ``topic`` name for Kafka and filters a
    landing folder's messages. Progress is kept by the query's checkpoint.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        reader = reader.option("startingOffsets", _offsets_json(topic, starting_offsets) if starting_offsets else "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _from_offsets(reader.load(path), starting_offsets)


def read_files_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    """A table's Parquet files as a stream, be it one file or a folder of part files."""
    spark.read.schema(schema).parquet(path)  # a stream over a missing table would just be empty
    # as a pattern, the path stands for a single file as well as for a folder
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]")


def _from_offsets(messages: DataFrame, starting_offsets: Mapping[int, int] | None) -> DataFrame:
    if not starting_offsets:
        return messages
    starts = F.create_map(*[F.lit(v) for p, o in starting_offsets.items() for v in (int(p), int(o))])
    return messages.where(F.col("offset") >= F.coalesce(starts[F.col("partition")], F.lit(0)))


def _offsets_json(topic: str | None, offsets: Mapping[int, int]) -> str:
    if not topic:
        raise ValueError("a topic name is needed to start from given offsets")
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Per partition, the offset after the last committed batch.

    The largest ``end_offset`` among committed rows; batches whose output
    never landed (``committed`` false) and repeated log rows do not move it.
    Partitions without a committed batch are absent (they resume at 0).
    """
    return commits.where(F.col("committed")).groupBy("partition").agg(
        F.max("end_offset").alias("committed_offset")
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Per partition, the offset after its last message."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def offsets_since(messages: DataFrame, since: datetime) -> dict[int, int]:
    """Per partition, its lowest offset sent at or after ``since``, else the offset after its last message."""
    first = F.min(F.when(F.col("timestamp") >= F.lit(since), F.col("offset")))
    starts = messages.groupBy("partition").agg(F.coalesce(first, F.max("offset") + 1).alias("start"))
    return {r["partition"]: r["start"] for r in starts.collect()}


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition: end offset, committed offset (0 if none) and lag."""
    ends = end_offsets(messages)
    done = committed_offsets(commits)
    joined = ends.join(done, on="partition", how="left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    return joined.select(
        "partition",
        F.col("end_offset").cast("bigint").alias("end_offset"),
        committed.alias("committed_offset"),
        (F.col("end_offset") - committed).alias("lag"),
    )


def messages_after_commits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages at or after their partition's committed offset.

    This is what a restarted consumer reads when it starts from committed
    progress instead of the earliest offset: the ranges of uncommitted
    batches are read again, committed ones are not.
    """
    done = committed_offsets(commits)
    joined = messages.join(done, on="partition", how="left")
    start = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    return joined.where(F.col("offset") >= start).drop("committed_offset")


def assign_offsets(
    records: DataFrame,
    *,
    order_by: str,
    topic: str,
    partitions: int,
    start_offsets: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give unkeyed payloads a partition and gapless offsets, as a topic does.

    ``records`` has ``value`` and an integral, unique ``order_by`` column
    that fixes the order within a partition, so a rerun assigns the same
    positions. Partitions are picked by a hash of ``order_by``, which spreads
    payloads evenly. ``start_offsets`` (``partition``, ``end_offset``) appends
    after existing messages; without it every partition starts at 0. The
    columns in ``keep`` stay beside the message's own.
    """
    placed = records.withColumn(
        "partition", F.pmod(F.xxhash64(F.col(order_by)), F.lit(partitions)).cast("int")
    )
    numbered = number_rows(placed, tail=order_by, scope=("partition",), out="_pos")
    if start_offsets is not None:
        numbered = numbered.join(start_offsets, on="partition", how="left")
        base = F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint"))
    else:
        base = F.lit(0).cast("bigint")
    return numbered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (base + F.col("_pos")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *keep,
    )


def publish(
    messages: DataFrame,
    *,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    topic: str | None = None,
    replace: bool = False,
) -> None:
    """Append messages to the topic.

    To Kafka only ``key`` and ``value`` are sent (the broker assigns the
    rest); to a landing folder the messages are appended as Parquet files, or take the place of all earlier ones (``replace``).
    """
    if kafka is not None:
        writer = messages.select("key", "value").write.format("kafka").options(**kafka)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    messages.select(*TOPIC_SCHEMA.fieldNames()).write.mode("overwrite" if replace else "append").parquet(path)


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages whose timestamp is older than one at a lower offset of the same partition.

    ``lateness_us`` is how much older, in microseconds.
    """
    seen = max_before(
        messages.select("partition", "offset", "timestamp"),
        value="timestamp",
        tail="offset",
        scope=("partition",),
        out="_seen",
    )
    late = seen.where(F.col("timestamp") < F.col("_seen"))
    lateness = F.unix_micros("_seen") - F.unix_micros("timestamp")
    return late.select("partition", "offset", "timestamp", lateness.alias("lateness_us"))


def number_events(messages: DataFrame) -> DataFrame:
    """Gapless 0-based event number over the topic in partition-then-offset order.

    ``archive_key`` is the object name ``events/<n>.json`` the event is
    archived under.
    """
    keyed = messages.select("partition", "offset", "topic")
    numbered = number_rows(keyed, tail="offset", lead=("partition",), tiebreak=("topic",))
    return numbered.select(
        "partition", "offset", "n", F.concat(F.lit("events/"), F.col("n"), F.lit(".json")).alias("archive_key")
    )

