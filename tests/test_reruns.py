"""Jobs that write: whole topics whatever their layout, repeatable publishing, and window loads."""

import datetime as dt
import json
import os

import pytest

from postflow.plans import ingest, streams
from postflow.sources import topic
from postflow.workspace import checkpoint_root
from tests.conftest import data_dir


def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The topic as a folder of part files, beside the other input tables that streams need."""
    folder = tmp_path_factory.mktemp("parted")
    for table in ("topic_messages", "offset_commits"):
        spark.read.parquet(f"{small()}/{table}.parquet").repartition(4).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


STREAMS = [getattr(streams, n) for n in dir(streams) if n.startswith("stream_")] + [streams.topic_archive]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_streams_read_a_folder_of_part_files_like_one_file(spark, parted, job):
    rows = lambda df: sorted(map(str, df.collect()))
    if job is streams.stream_dedup_redeliveries:  # which copy comes first is open
        assert job(spark, parted, max_files=2).count() == job(spark, small()).count() > 0
        return
    assert rows(job(spark, parted, max_files=2)) == rows(job(spark, small())) != []


def test_publishing_again_appends_at_new_positions(spark, tmp_path):
    path = str(tmp_path / "topic")
    once = ingest.publish_topic(spark, small(), path, "posts").count()
    messages = ingest.publish_topic(spark, small(), path, "posts")
    assert messages.count() == 2 * once == messages.select("partition", "offset").distinct().count()
    assert [r.topic for r in messages.select("topic").distinct().collect()] == ["posts"]


def test_rerun_of_ingest_leaves_one_message_per_request(spark, tmp_path):
    for _ in range(2):
        outcomes = ingest.ingest_validate_publish(spark, small(), str(tmp_path))
    assert topic.read_topic(spark, str(tmp_path / "topic")).count() == outcomes.where("accepted").count()


def objects(spark, folder, rows):
    schema = "object_key string, last_modified timestamp, size_bytes long, body string"
    body = '{"category": "a", "unique_id": "u"}'
    made = [(key, dt.datetime(2026, 3, day, hour), len(body), body) for key, day, hour in rows]
    spark.createDataFrame(made, schema).write.mode("overwrite").parquet(f"{folder}/archive_objects.parquet")


def test_start_offsets_for_kafka_are_spelled_per_topic(spark, parted):
    assert json.loads(topic._offsets_json("posts", {0: 5, 2: 7})) == {"posts": {"0": 5, "2": 7}}
    later = topic.read_topic_stream(spark, f"{parted}/topic_messages.parquet", starting_offsets={0: 10})
    assert later.isStreaming and "offset" in later.columns


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        get = staticmethod(lambda name, default=None: default)

    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        conf, sparkContext = Conf, Context

    with pytest.raises(ValueError):
        checkpoint_root(Session)
