"""Streaming loads and running aggregates of the post topic.

Every job takes the topic as a streaming DataFrame (Kafka or a landing
folder, see ``postflow.sources.topic``) and writes through ``foreachBatch``
so that each micro-batch lands idempotently:

* loads write each batch under its batch id (``serving.write_batch``), so
  a batch replayed after a failure replaces its first attempt; a JDBC sink
  is available and is at-least-once;
* running aggregates use the ``complete`` output mode and replace their
  result table each batch, so the table always holds the whole answer and
  a replay rewrites the same answer.

The checkpoint keeps source progress and aggregation state, so a restart
continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.payload import is_json_object, payload_text
from postflow.functions.text import utc_hour
from postflow.operators import clean as C
from postflow.operators import profile as P
from postflow.operators import state as S
from postflow.schemas import SERVING_COLUMNS
from postflow.sources import serving
from postflow.sources.topic import committed_offsets
from postflow.streaming.runner import run_to_end

Writer = Callable[[DataFrame, int], None]


def batch_writer(path: str | None = None, jdbc: Mapping[str, str] | None = None) -> Writer:
    """A ``foreachBatch`` function appending each micro-batch to a table.

    With ``jdbc`` (``url``, ``dbtable`` and connection properties) rows are
    appended over JDBC; otherwise each batch is written to ``path`` under its
    batch id, replacing an earlier attempt of the same batch.
    """
    if jdbc is not None:
        options = dict(jdbc)
        url, table = options.pop("url"), options.pop("dbtable")

        def to_jdbc(df: DataFrame, batch_id: int) -> None:
            serving.append_jdbc(df, url, table, options)

        return to_jdbc

    def to_files(df: DataFrame, batch_id: int) -> None:
        serving.write_batch(df, path, batch_id)

    return to_files


def snapshot_writer(path: str) -> Writer:
    """A ``foreachBatch`` function replacing ``path`` with the batch (complete output)."""

    def write(df: DataFrame, batch_id: int) -> None:
        serving.replace_table(df, path)

    return write


def load(messages: DataFrame, checkpoint: str, *, path: str | None = None,
         jdbc: Mapping[str, str] | None = None, mode: str = "compat") -> None:
    """Parse, clean and append every message to the serving table."""
    cleaned = C.clean_messages(messages, mode=mode)
    run_to_end(cleaned.writeStream.foreachBatch(batch_writer(path, jdbc)), checkpoint)


def load_from_progress(messages: DataFrame, commits: DataFrame, checkpoint: str, path: str) -> None:
    """Load only messages at or after each partition's committed offset.

    ``commits`` is the (static) progress log of an earlier consumer; a
    stream-static join gives every partition its resume offset, so the
    ranges its committed batches covered are not loaded again. Rows keep
    ``partition`` and ``offset``.
    """
    done = committed_offsets(commits)
    joined = messages.join(F.broadcast(done), on="partition", how="left")
    start_at = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    load_positions(joined.where(F.col("offset") >= start_at).drop("committed_offset"), checkpoint, path)


# Salt buckets for deduplicating copies: the copies of one payload are first
# deduplicated within each bucket, so a payload sent very often is spread over
# this many tasks before the final deduplication sees at most this many copies.
DEDUP_SALT_BUCKETS = 64


def dedup_load(messages: DataFrame, checkpoint: str, path: str, salt_buckets: int = DEDUP_SALT_BUCKETS) -> None:
    """Load each distinct payload once, dropping later copies across batches and restarts.

    Deduplication runs in two steps, both kept in the checkpointed state:
    first per (digest, salt), where the salt is a hash of the message's
    position, then per digest. A payload re-sent a million times is thus
    thinned out across ``salt_buckets`` tasks instead of being shuffled into
    one. The state holds SHA-256 digests, not payloads.
    """
    salt = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(salt_buckets))
    keyed = messages.withColumns({"_digest": S.payload_digest(F.col("value")), "_salt": salt})
    unique = keyed.dropDuplicates(["_digest", "_salt"]).dropDuplicates(["_digest"]).drop("_digest", "_salt")
    cleaned = C.clean_messages(unique)
    run_to_end(cleaned.writeStream.foreachBatch(batch_writer(path)), checkpoint)


def load_with_quarantine(messages: DataFrame, checkpoint: str, path: str, quarantine: str) -> None:
    """Load readable payloads; divert payloads that are not one JSON object.

    Each micro-batch is persisted because it feeds two tables: cleaned rows
    of readable messages go to ``path``, and unreadable messages go, with
    partition, offset and the payload text, to ``quarantine``.
    """
    flagged = messages.withColumn("_readable", is_json_object(payload_text("value")))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            good = C.clean_messages(df.where(F.col("_readable")))
            bad = df.where(~F.col("_readable")).select(
                "partition", "offset", F.col("value").cast("string").alias("body")
            )
            serving.write_batch(good, path, batch_id)
            serving.write_batch(bad, quarantine, batch_id)
        finally:
            df.unpersist()

    run_to_end(flagged.writeStream.foreachBatch(write), checkpoint)


def archive(messages: DataFrame, checkpoint: str, path: str) -> None:
    """Archive every raw payload unchanged as JSON Lines files under ``path``.

    The file sink commits each batch's files in its metadata log together
    with the checkpoint, so readers of ``path`` see every message exactly
    once however often the job was stopped and restarted.
    """
    rows = messages.select("partition", "offset", F.col("value").cast("string").alias("body"))
    writer = rows.writeStream.format("json").option("path", path).outputMode("append")
    run_to_end(writer, checkpoint)


def running(aggregate: DataFrame, checkpoint: str, path: str, changed_only: bool = False) -> None:
    """Keep ``path`` equal to the running aggregate over all messages so far.

    By default each micro-batch replaces ``path`` with the complete result,
    which suits results with few groups (per category, per partition). With
    ``changed_only`` the query runs in update mode and each micro-batch
    writes only the groups it changed, under its batch id; read the current
    result with ``serving.read_latest_batches``. That suits results whose
    groups grow with the data (per post, per hour).
    """
    if changed_only:
        writer = aggregate.writeStream.outputMode("update").foreachBatch(batch_writer(path))
    else:
        writer = aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path))
    run_to_end(writer, checkpoint)


def category_counts(messages: DataFrame) -> DataFrame:
    return P.category_counts(C.clean_messages(messages, columns=("category",)))


def max_followers(messages: DataFrame) -> DataFrame:
    return P.max_followers(C.clean_messages(messages, columns=("follower_count",)))


def category_summary(messages: DataFrame) -> DataFrame:
    return P.category_summary(C.clean_messages(messages, columns=("category", "follower_count")))


def hourly_category_counts(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of client time and category; late messages count in their own hour."""
    cleaned = C.clean_messages(messages, keep=("timestamp",), columns=("category",))
    hour = utc_hour("timestamp").alias("hour_start")
    return cleaned.groupBy(hour, "category").agg(F.count(F.lit(1)).alias("count"))


def malformed_counts(messages: DataFrame) -> DataFrame:
    return P.malformed_by_partition(messages)


def latest_state(messages: DataFrame) -> DataFrame:
    """Latest cleaned record per post, kept as streaming state."""
    cleaned = C.clean_messages(messages, keep=("timestamp", "partition", "offset"))
    rows = cleaned.withColumnRenamed("timestamp", "last_timestamp")
    values = [c for c in SERVING_COLUMNS if c != "unique_id"]
    latest = S.latest_per_key(rows, "unique_id", ("last_timestamp", "partition", "offset"), values)
    return latest.select("unique_id", *values, "last_timestamp")


def post_versions(messages: DataFrame) -> DataFrame:
    """Per post and distinct cleaned version: messages, first and last client time."""
    cleaned = C.clean_messages(messages, keep=("timestamp",))
    return cleaned.groupBy("unique_id", C.record_digest().alias("version")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def load_positions(messages: DataFrame, checkpoint: str, path: str) -> None:
    """Load every message, cleaned, with its ``partition`` and ``offset``."""
    cleaned = C.clean_messages(messages, keep=("partition", "offset"))
    run_to_end(cleaned.writeStream.foreachBatch(batch_writer(path)), checkpoint)


def preview(
    df: DataFrame,
    *,
    fmt: str = "console",
    output_mode: str = "update",
    query_name: str | None = None,
    checkpoint: str | None = None,
):
    """Start a preview of a stream: rows printed (``console``) or kept in memory (``memory``).

    Meant for looking at a stream while developing; the memory sink keeps
    every output row on the driver, so it suits small aggregates only.
    Returns the running ``StreamingQuery``; the caller stops it.
    """
    writer = df.writeStream.format(fmt).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
