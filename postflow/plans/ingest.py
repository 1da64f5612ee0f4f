"""Validation, encoding and publishing of ingest requests.

The request log is shipped at least once, so rows sharing a ``request_id``
are one request (its lines are identical copies); the outcomes are collapsed
to one row per request id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import clean as C
from postflow.operators import validate as V
from postflow.functions.text import utc_hour
from postflow.operators.encode import encode_json as _encode_json
from postflow.schemas import CONTRACT_FIELDS, TOPIC_SCHEMA
from postflow.sources import serving, topic
from postflow.sources.tables import read_table
from postflow.workspace import run_folder

# Topic name used when a job publishes without being told one.
DEFAULT_TOPIC = "post-events"

# Partitions of a topic created by the publishing job.
DEFAULT_PARTITIONS = 4


def validated(spark: SparkSession, folder: str, columns=("request_id", "body")) -> DataFrame:
    """Every distinct request with its outcome, reasons and typed values.

    Bodies are validated where they are scanned, before repeated log lines
    are collapsed: the validation then runs inside the scan's generated code
    and parses each body once, and a repeated line (an identical copy)
    validates to the same row.
    """
    requests = read_table(spark, folder, "ingest_requests").select(*columns)
    return V.validate_bodies(requests).dropDuplicates(["request_id"])


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests with their 11 typed contract values."""
    return V.accepted_records(validated(spark, folder))


def reject_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rejected requests with body and every reason; also kept in a quarantine table."""
    rejected = V.rejected_records(validated(spark, folder))
    path = quarantine or f"{run_folder(spark, 'reject_records')}/quarantine"
    serving.replace_table(rejected, path)
    return spark.read.parquet(path)


def validation_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per reason."""
    rejected = V.rejected_records(validated(spark, folder), keep=("request_id",))
    reasons = rejected.select(F.explode(F.array_distinct("errors")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))


def ingest_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Requests received, accepted and rejected per UTC hour."""
    checked = validated(spark, folder, ("request_id", "received_at", "body"))
    hour = utc_hour("received_at").alias("hour_start")
    return checked.groupBy(hour).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
    )


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted request encoded as the topic's ASCII JSON payload."""
    accepted = validate_records(spark, folder)
    return accepted.select("request_id", _encode_json(CONTRACT_FIELDS).alias("value"))


def publish_topic(
    spark: SparkSession, folder: str, topic_path: str | None = None, topic_name: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish every accepted request to the topic and return the topic's messages.

    Messages are appended after those that the topic already holds. The encoded
    records are staged, so each body is validated once.
    """
    run = run_folder(spark, "publish_topic")
    path = topic_path or f"{run}/topic"
    serving.replace_table(encode_json(spark, folder), f"{run}/encoded")
    held = serving.read_or_empty(spark, path, TOPIC_SCHEMA)
    serving.replace_table(topic.end_offsets(held), f"{run}/end_offsets")
    messages = topic.assign_offsets(
        spark.read.parquet(f"{run}/encoded"), order_by="request_id", topic=topic_name, partitions=DEFAULT_PARTITIONS,
        start_offsets=spark.read.parquet(f"{run}/end_offsets"),
    )
    topic.publish(messages, path=path)
    return topic.read_topic(spark, path)


def clean_accepted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests cleaned into serving columns without going through the topic."""
    accepted = validate_records(spark, folder)
    return C.clean_records(accepted, keep=("request_id",))


def ingest_validate_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate every request, publish accepted ones, quarantine the rest.

    The validation is written once to a staging table so the three outputs
    (topic messages, quarantine, per-request outcomes) read it instead of
    validating again. Returns one outcome row per distinct request. Outputs
    go under ``root`` (``validated``, ``topic``, ``quarantine``) and replace
    those of an earlier run there.
    """
    root = root or run_folder(spark, "ingest_validate_publish")
    serving.replace_table(validated(spark, folder), f"{root}/validated")
    checked = spark.read.parquet(f"{root}/validated")
    accepted = V.accepted_records(checked).select(
        "request_id", _encode_json(CONTRACT_FIELDS).alias("value")
    )
    messages = topic.assign_offsets(
        accepted, order_by="request_id", topic=DEFAULT_TOPIC, partitions=DEFAULT_PARTITIONS
    )
    topic.publish(messages, path=f"{root}/topic", replace=True)
    serving.replace_table(V.rejected_records(checked), f"{root}/quarantine")
    outcomes = checked.select(
        "request_id",
        "accepted",
        F.when(F.col("accepted"), F.array().cast("array<string>")).otherwise(F.col("errors")).alias("errors"),
    )
    return outcomes
