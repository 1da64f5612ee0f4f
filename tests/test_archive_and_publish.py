"""Archive scans, schema inference, decoding, and publishing to a topic."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from postflow.operators import clean as C
from postflow.plans import ingest, records
from postflow.schemas import RAW_SCHEMA
from postflow.sources.topic import assign_offsets
from tests.conftest import data_dir


def folder(name="sf0.01"):
    return os.path.join(data_dir(), name)


def test_decode_json_keeps_meaning_and_flags_non_json(spark):
    got = records.decode_json(spark, folder()).collect()
    topic = spark.read.parquet(os.path.join(folder(), "topic_messages.parquet"))
    src = {(r.partition, r.offset): r.value for r in topic.collect()}
    for r in got:
        raw = src[(r.partition, r.offset)]
        try:
            expected = json.loads(bytes(raw).decode("utf-8")) if raw is not None else ValueError
        except ValueError:
            expected = ValueError
        if expected is ValueError:
            assert r.malformed and r.json is None
        else:
            assert not r.malformed and json.loads(r.json) == expected


def test_published_topic_has_gapless_offsets_and_all_payloads(spark):
    encoded = ingest.encode_json(spark, folder())
    messages = ingest.publish_topic(spark, folder())
    per_partition = {}
    for r in messages.select("partition", "offset").collect():
        per_partition.setdefault(r.partition, []).append(r.offset)
    for offsets in per_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert Counter(bytes(r.value) for r in messages.collect()) == Counter(bytes(r.value) for r in encoded.collect())
    assert messages.where(F.col("key").isNotNull()).count() == 0


def test_assign_offsets_appends_after_existing_messages(spark):
    records_df = spark.createDataFrame([(i, b"v") for i in range(10)], "request_id bigint, value binary")
    ends = spark.createDataFrame([(p, 100 * (p + 1)) for p in range(3)], "partition int, end_offset bigint")
    out = assign_offsets(records_df, order_by="request_id", topic="t", partitions=3, start_offsets=ends).collect()
    for p in range(3):
        offsets = sorted(r.offset for r in out if r.partition == p)
        assert offsets == list(range(100 * (p + 1), 100 * (p + 1) + len(offsets)))


def test_ingest_validate_publish_outputs_agree(spark):
    outcomes = ingest.ingest_validate_publish(spark, folder())
    accepted = ingest.validate_records(spark, folder())
    assert outcomes.where("accepted").count() == accepted.count()
    assert outcomes.where("accepted AND size(errors) > 0").count() == 0
    assert outcomes.where("NOT accepted AND size(errors) = 0").count() == 0
    assert outcomes.select("request_id").distinct().count() == outcomes.count()


def test_published_messages_parse_back_to_accepted_values(spark):
    messages = ingest.publish_topic(spark, folder())
    parsed = C.parse_bodies(messages.select(F.col("value").cast("string").alias("body")), schema=RAW_SCHEMA)
    accepted = ingest.validate_records(spark, folder()).drop("request_id")
    assert Counter(tuple(r) for r in parsed.collect()) == Counter(tuple(r) for r in accepted.collect())


def test_decode_flags_values_followed_by_more_text(spark, tmp_path):
    from postflow.plans import records as R

    payloads = [b'{"a": 1}', b'{"a": 1}}', b"42 43", b'{"a": 1} {"b": 2}', b'[1, 2]', b'"s"', b"null", b"", None,
                b'{"a": 1} junk', b'  {"a": [1, 2.50, "x"]}  ']
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame([(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)], schema) \
        .write.parquet(str(folder / "topic_messages.parquet"))
    got = {r.offset: (r.malformed, r.json) for r in R.decode_json(spark, str(folder)).collect()}
    assert [got[i][0] for i in range(len(payloads))] == [
        False, True, True, True, False, False, False, True, True, True, False]
    assert json.loads(got[10][1]) == {"a": [1, 2.5, "x"]}
