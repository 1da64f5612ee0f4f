"""Republishing lost requests and replaying a load, reruns included."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from postflow.plans import repair, state, streams
from postflow.plans.history import post_history
from postflow.operators.validate import validate_bodies
from postflow.plans.ingest import validate_records
from postflow.schemas import CONTRACT_FIELDS, SERVING_COLUMNS
from tests.conftest import data_dir


def small():
    return os.path.join(data_dir(), "sf0.001")


def test_lost_requests_are_published_once(spark, tmp_path):
    path = str(tmp_path / "topic")
    lost = {r["request_id"] for r in repair.ingest_to_topic_reconcile(spark, small()).where("side = 'request'").collect()}
    new = repair.republish_lost_requests(spark, small(), path)
    assert lost and sorted(r["request_id"] for r in new.collect()) == sorted(lost)
    held = spark.read.parquet(f"{small()}/request_messages.parquet").select("partition", "offset")
    everything = held.unionByName(new.select("partition", "offset"))
    assert everything.count() == everything.distinct().count()
    per_partition = everything.groupBy("partition").agg(F.max("offset") + 1 == F.count("*"), F.min("offset") == 0)
    assert all(r[1] and r[2] for r in per_partition.collect())
    sent = validate_bodies(new.select("request_id", F.col("value").cast("string").alias("body"))).select("request_id", *CONTRACT_FIELDS)
    wanted = validate_records(spark, small()).where(F.col("request_id").isin(lost))
    assert sent.exceptAll(wanted).count() == 0 and sent.count() == len(lost)
    assert repair.republish_lost_requests(spark, small(), path).count() == 0


def test_replay_takes_the_place_of_loaded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "LOADED_BLOCK", 64)
    root = str(tmp_path)
    topic = spark.read.parquet(f"{small()}/topic_messages.parquet")
    whole = streams.stream_replay_since(spark, small(), topic.agg(F.min("timestamp")).first()[0], root)
    assert whole.count() == topic.count()
    streams.write_loaded(whole.withColumn("title", F.lit("spoiled by a faulty run")), f"{root}/serving")
    left = topic.count()
    for since in (streams.REPLAY_SINCE, streams.REPLAY_SINCE, streams.REPLAY_SINCE - timedelta(days=5)):
        replayed = streams.stream_replay_since(spark, small(), since, root)
        table = spark.read.parquet(f"{root}/serving")
        assert table.count() == topic.count() == table.select("partition", "offset").distinct().count()
        spoiled = table.where("title = 'spoiled by a faulty run'").count()
        assert 0 < replayed.count() == topic.count() - spoiled and spoiled <= left
        left = spoiled


def test_current_versions_are_the_latest_state(spark):
    current = post_history(spark, small()).where("valid_to is null").select(*SERVING_COLUMNS)
    latest = state.latest_post_state(spark, small()).select(*SERVING_COLUMNS)
    assert current.exceptAll(latest).count() == latest.exceptAll(current).count() == 0
