"""Comparing the ingest log with the topic it publishes to, and sending what was lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.payload import payload_text
from postflow.operators import validate as V
from postflow.operators.encode import encode_json
from postflow.plans.ingest import DEFAULT_PARTITIONS, validated
from postflow.schemas import CONTRACT_FIELDS, TOPIC_SCHEMA
from postflow.sources import serving, topic
from postflow.sources.tables import read_table
from postflow.workspace import run_folder

REQUEST_TOPIC = "post-requests"

#: Messages of the request topic carry the request's number from their header.
REQUEST_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("request_id", T.LongType())])


def values_digest() -> Column:
    """Digest of a record's accepted values."""
    return F.sha2(F.to_json(F.struct(*CONTRACT_FIELDS)), 256)


def unmatched(requests: DataFrame, messages: DataFrame, staging: str) -> DataFrame:
    """Accepted ``requests`` that no message delivers, and ``messages`` that deliver none.

    A message delivers a request if it has its number and the same accepted values.
    Numbers and digests are staged, so every body and payload is validated once.
    """
    bodies = messages.select("request_id", "partition", "offset", payload_text("value").alias("body"))
    judged = V.validate_bodies(bodies).select("request_id", "partition", "offset", F.when(F.col("accepted"), values_digest()).alias("digest"))
    serving.replace_table(requests.select("request_id", values_digest().alias("digest")), f"{staging}/requests")
    serving.replace_table(judged, f"{staging}/messages")
    wanted, sent = (requests.sparkSession.read.parquet(f"{staging}/{t}") for t in ("requests", "messages"))
    # messages without a number or accepted values can't match; kept out of the join, they don't pile up on one key
    can_match = F.col("request_id").isNotNull() & F.col("digest").isNotNull()
    key = ["request_id", "digest"]
    foreign = sent.where(can_match).join(wanted, key, "left_anti").unionByName(sent.where(~can_match))
    lost = wanted.join(sent.where(can_match), key, "left_anti")
    return lost.select(
        F.lit("request").alias("side"), "request_id", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")
    ).unionByName(foreign.select(F.lit("message").alias("side"), "request_id", "partition", "offset"))


def ingest_to_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests that never reached the topic, and messages that no accepted request explains."""
    requests = V.accepted_records(validated(spark, folder))
    return unmatched(requests, read_table(spark, folder, "request_messages"), run_folder(spark, "ingest_to_topic_reconcile"))


def republish_lost_requests(
    spark: SparkSession, folder: str, topic_path: str | None = None, topic_name: str = REQUEST_TOPIC
) -> DataFrame:
    """Publish the accepted requests that never reached the topic; return the new messages.

    New messages are appended at ``topic_path``, the part of the topic that this job
    writes, and follow the offsets that the topic already holds. What an earlier run
    appended there counts as delivered, so a rerun publishes nothing twice.
    """
    run = run_folder(spark, "republish_lost_requests")
    path = topic_path or f"{run}/topic"
    held = read_table(spark, folder, "request_messages").select(*REQUEST_SCHEMA.names).unionByName(
        serving.read_or_empty(spark, path, REQUEST_SCHEMA)
    )
    serving.replace_table(V.accepted_records(validated(spark, folder)), f"{run}/accepted")
    accepted = spark.read.parquet(f"{run}/accepted")
    lost = unmatched(accepted, held, run).where("side = 'request'").select("request_id")
    serving.replace_table(topic.end_offsets(held), f"{run}/end_offsets")
    serving.replace_table(
        accepted.join(lost, "request_id", "left_semi").select("request_id", encode_json().alias("value")), f"{run}/lost"
    )
    new = topic.assign_offsets(
        spark.read.parquet(f"{run}/lost"), order_by="request_id", topic=topic_name, partitions=DEFAULT_PARTITIONS,
        start_offsets=spark.read.parquet(f"{run}/end_offsets"), keep=("request_id",),
    )
    serving.replace_table(new, f"{run}/new")
    new = spark.read.parquet(f"{run}/new")
    new.write.mode("append").parquet(path)
    return new.select("request_id", "key", "value", "topic", "partition", "offset")
