"""Streaming jobs over the topic's landing folder.

Each job streams ``topic_messages`` from the folder (the landing files of
the topic), runs until it has caught up, and returns its sink table read
back as a batch DataFrame. Checkpoints and sinks live under ``root``
(``checkpoint``, ``sink`` or ``result``); rerunning with the same root
resumes after the last committed batch. Without a root, a new run folder
under the session's checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.schemas import SERVING_SCHEMA, TOPIC_SCHEMA

from postflow.sources import serving
from postflow.sources.tables import read_table, table_path
from postflow.sources.topic import offsets_since, read_topic_stream
from postflow.streaming import jobs as J
from postflow.workspace import run_folder

POSITIONED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *SERVING_SCHEMA.fields]
)

# New files of the topic that one micro-batch reads at most.
MAX_FILES = 1_000


# Offsets per part of a loaded table that is replaced as a whole.
LOADED_BLOCK = 1 << 20

# Where a replay starts unless it is told: the first day that a faulty run may have spoiled.
REPLAY_SINCE = datetime(2026, 3, 20, tzinfo=timezone.utc)


def topic_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES, starting_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """The topic's landing table as a stream, be it one file or a folder of part files."""
    path = table_path(folder, "topic_messages")
    spark.read.schema(TOPIC_SCHEMA).parquet(path)  # a stream over a missing table would just be empty
    # as a pattern, the path stands for a single file as well as for a folder
    return read_topic_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=max_files, starting_offsets=starting_offsets)


def _running(
    spark: SparkSession, folder: str, name: str, build, root: str | None = None, keys: tuple[str, ...] = (),
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Run a running aggregate to the end of the topic and return its current result.

    With ``keys`` only changed groups are written per micro-batch and the
    result is folded by key. If the topic never had any messages, no batch
    has written a result, and it is the same aggregate over no rows.
    """
    root = root or run_folder(spark, name)
    result = f"{root}/result"
    J.running(build(topic_stream(spark, folder, max_files)), f"{root}/checkpoint", result, changed_only=bool(keys))
    try:
        return serving.read_latest_batches(spark, result, keys) if keys else spark.read.parquet(result)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return build(spark.createDataFrame([], TOPIC_SCHEMA))


def stream_category_counts(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Running count of cleaned messages per category."""
    return _running(spark, folder, "stream_category_counts", J.category_counts, root, max_files=max_files)


def stream_max_followers(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Running maximum cleaned follower count."""
    return _running(spark, folder, "stream_max_followers", J.max_followers, root, max_files=max_files)


def stream_category_summary(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Running count and maximum follower count per category."""
    return _running(spark, folder, "stream_category_summary", J.category_summary, root, max_files=max_files)


def stream_hourly_category_counts(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Running count per hour of client time and category."""
    return _running(
        spark, folder, "stream_hourly_category_counts", J.hourly_category_counts, root, ("hour_start", "category"), max_files=max_files
    )


def stream_malformed_counts(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Running count of unreadable and incomplete payloads per partition."""
    return _running(spark, folder, "stream_malformed_counts", J.malformed_counts, root, max_files=max_files)


def stream_latest_post_state(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Table of each post's latest cleaned record, kept current from the stream."""
    return _running(spark, folder, "stream_latest_post_state", J.latest_state, root, ("unique_id",), max_files=max_files)


def stream_load(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Stream, clean and append every message to the streaming serving table."""
    root = root or run_folder(spark, "stream_load")
    J.load(topic_stream(spark, folder, max_files), f"{root}/checkpoint", path=f"{root}/sink")
    return serving.read_batches(spark, f"{root}/sink")


def stream_load_restart(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Resume the stopped load from its progress log, loading only uncovered messages."""
    root = root or run_folder(spark, "stream_load_restart")
    commits = read_table(spark, folder, "offset_commits")
    J.load_from_progress(topic_stream(spark, folder, max_files), commits, f"{root}/checkpoint", f"{root}/sink")
    return serving.read_batches(spark, f"{root}/sink")


def stream_replay_since(
    spark: SparkSession, folder: str, since: datetime = REPLAY_SINCE, root: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Load again every message from each partition's first offset sent at or after ``since``; return those rows.

    In the load's table ``{root}/serving`` they take the place of what the same messages left there before. If
    there is no such table yet, the whole topic is loaded into it first. Each ``since`` has a checkpoint of its own; repeating a
    replay leaves the table as it is.
    """
    root = root or run_folder(spark, "stream_replay_since")
    table = f"{root}/serving"
    if serving.read_or_empty(spark, table, POSITIONED_SCHEMA).isEmpty():
        J.load_positions(topic_stream(spark, folder, max_files), f"{root}/checkpoint", f"{root}/loaded")
        write_loaded(serving.read_or_empty(spark, f"{root}/loaded", POSITIONED_SCHEMA), table)
    starts = offsets_since(read_table(spark, folder, "topic_messages"), since)
    run = f"{root}/since={since.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}"
    J.load_positions(topic_stream(spark, folder, max_files, starts), f"{run}/checkpoint", f"{run}/replayed")
    replayed = serving.read_or_empty(spark, f"{run}/replayed", POSITIONED_SCHEMA)
    first = spark.createDataFrame(list(starts.items()), "partition int, start long")
    # the rest of the blocks in which the replay starts; whole later blocks are replaced, earlier ones stay
    rest = serving.read_or_empty(spark, table, POSITIONED_SCHEMA).join(F.broadcast(first), "partition").where(
        f"offset < start and offset div {LOADED_BLOCK} = start div {LOADED_BLOCK}"
    )
    serving.replace_table(rest.select(*POSITIONED_SCHEMA.names).unionByName(replayed), f"{run}/rows")
    write_loaded(serving.read_or_empty(spark, f"{run}/rows", POSITIONED_SCHEMA), table)
    return replayed


def write_loaded(rows: DataFrame, path: str) -> None:
    """Write loaded rows, with ``partition`` and ``offset``, in place of the blocks of offsets that they belong to."""
    blocked = rows.withColumns({"topic_partition": F.col("partition"), "block": F.expr(f"offset div {LOADED_BLOCK}")})
    serving.replace_partitions(blocked, path, ["topic_partition", "block"])


def stream_post_versions(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Per post, kept from the stream: messages, distinct cleaned versions, first and last client time.

    The state has one small row per version, so a post that is sent all the time is
    counted in parts; they are added up when the table is read.
    """
    versions = _running(
        spark, folder, "stream_post_versions", J.post_versions, root, ("unique_id", "version"), max_files=max_files
    )
    return versions.where("unique_id is not null").groupBy("unique_id").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("versions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def stream_dedup_redeliveries(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Streaming load that lets each distinct payload through once."""
    root = root or run_folder(spark, "stream_dedup_redeliveries")
    J.dedup_load(topic_stream(spark, folder, max_files), f"{root}/checkpoint", f"{root}/sink")
    return serving.read_batches(spark, f"{root}/sink")


def stream_archive_parse_errors(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Side table of payloads the stream could not read, diverted during the load."""
    root = root or run_folder(spark, "stream_archive_parse_errors")
    J.load_with_quarantine(
        topic_stream(spark, folder, max_files), f"{root}/checkpoint", f"{root}/sink", f"{root}/quarantine"
    )
    return serving.read_batches(spark, f"{root}/quarantine")


def topic_archive(spark: SparkSession, folder: str, root: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Archive every raw payload from the earliest offset; return the archive read back."""
    root = root or run_folder(spark, "topic_archive")
    J.archive(topic_stream(spark, folder, max_files), f"{root}/checkpoint", f"{root}/archive")
    return spark.read.schema("partition INT, offset BIGINT, body STRING").json(f"{root}/archive")


