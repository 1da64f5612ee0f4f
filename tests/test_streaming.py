"""Streaming jobs over several micro-batches and restarts equal the batch jobs."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.operators import clean as C
from postflow.operators import profile as P
from postflow.plans import state as state_plans
from postflow.sources import serving
from postflow.sources.topic import read_topic, read_topic_stream
from postflow.streaming import jobs as J
from tests.conftest import data_dir

TOPIC_COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sf0.01 topic split into five landing files, by offset range."""
    src = read_topic(spark, os.path.join(data_dir(), "sf0.01", "topic_messages.parquet"))
    root = tmp_path_factory.mktemp("landing")
    for i in range(5):
        part = src.where(F.col("offset") % 5 == i)
        part.coalesce(1).write.parquet(str(root / f"part{i}"))
    folder = root / "files"
    folder.mkdir()
    for i in range(5):
        (f,) = [p for p in (root / f"part{i}").iterdir() if p.suffix == ".parquet"]
        f.rename(folder / f"m{i}.parquet")
    return str(folder), src


def stream(spark, folder):
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def test_stream_load_equals_batch_over_five_batches(spark, landing, tmp_path):
    folder, src = landing
    J.load(stream(spark, folder), str(tmp_path / "ck"), path=str(tmp_path / "sink"))
    batches = [p for p in os.listdir(tmp_path / "sink") if p.startswith("batch_id=")]
    assert len(batches) == 5
    assert rows(serving.read_batches(spark, str(tmp_path / "sink"))) == rows(C.clean_messages(src))


def test_restart_resumes_after_last_committed_batch(spark, tmp_path):
    src = read_topic(spark, os.path.join(data_dir(), "sf0.01", "topic_messages.parquet"))
    folder = tmp_path / "files"
    src.where("partition = 0").write.parquet(str(folder / "a"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    J.load(read_topic_stream(spark, str(folder / "a")), ck, path=sink)
    J.load(read_topic_stream(spark, str(folder / "a")), ck, path=sink)
    first = rows(serving.read_batches(spark, sink))
    assert first == rows(C.clean_messages(src.where("partition = 0")))
    # New messages land; the restarted query loads only those.
    src.where("partition = 1").write.mode("append").parquet(str(folder / "a"))
    J.load(read_topic_stream(spark, str(folder / "a")), ck, path=sink)
    assert rows(serving.read_batches(spark, sink)) == rows(C.clean_messages(src.where("partition <= 1")))


def test_replayed_batch_replaces_its_first_attempt(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    for _ in range(2):
        serving.write_batch(df, str(tmp_path / "t"), 3)
    assert sorted(r.x for r in serving.read_batches(spark, str(tmp_path / "t")).collect()) == [1, 2]


@pytest.mark.parametrize(
    "build,batch",
    [
        (J.category_counts, lambda s: P.category_counts(C.clean_messages(s))),
        (J.max_followers, lambda s: P.max_followers(C.clean_messages(s))),
        (J.category_summary, lambda s: P.category_summary(C.clean_messages(s))),
        (J.malformed_counts, P.malformed_by_partition),
        (J.latest_state, lambda s: state_plans.latest_state(C.clean_messages(s, keep=("timestamp", "partition", "offset")))),
    ],
)
def test_running_aggregates_equal_batch(spark, landing, tmp_path, build, batch):
    folder, src = landing
    J.running(build(stream(spark, folder)), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(batch(src))


def test_latest_state_ignores_late_message_in_later_batch(spark, tmp_path):
    # Two messages made up for the test: a newer record, then a late, older one.
    t = dt.datetime(2026, 3, 2)
    new = [(None, b'{"unique_id": "p", "title": "new"}', "t", 0, 0, t, 0)]
    late = [(None, b'{"unique_id": "p", "title": "old"}', "t", 0, 1, t - dt.timedelta(days=1), 0)]
    folder = tmp_path / "files"
    spark.createDataFrame(new, TOPIC_COLUMNS).write.parquet(str(folder / "f"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    J.running(J.latest_state(read_topic_stream(spark, str(folder / "f"))), ck, out)
    spark.createDataFrame(late, TOPIC_COLUMNS).write.mode("append").parquet(str(folder / "f"))
    J.running(J.latest_state(read_topic_stream(spark, str(folder / "f"))), ck, out)
    (row,) = spark.read.parquet(out).collect()
    assert (row.unique_id, row.title) == ("p", "new")


def test_dedup_load_passes_each_payload_once_across_batches(spark, landing, tmp_path):
    folder, src = landing
    J.dedup_load(stream(spark, folder), str(tmp_path / "ck"), str(tmp_path / "sink"))
    got = serving.read_batches(spark, str(tmp_path / "sink"))
    distinct_values = src.dropDuplicates(["value"])
    assert got.count() == distinct_values.count()
    assert rows(got) == rows(C.clean_messages(distinct_values))


def test_archive_is_exactly_once_across_restarts(spark, tmp_path):
    src = read_topic(spark, os.path.join(data_dir(), "sf0.01", "topic_messages.parquet"))
    folder = str(tmp_path / "files")
    src.where("partition = 0").write.parquet(folder)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "archive")
    J.archive(read_topic_stream(spark, folder), ck, out)
    J.archive(read_topic_stream(spark, folder), ck, out)
    src.where("partition > 0").write.mode("append").parquet(folder)
    J.archive(read_topic_stream(spark, folder), ck, out)
    got = spark.read.schema("partition INT, offset BIGINT, body STRING").json(out)
    expected = src.select("partition", "offset", F.col("value").cast("string").alias("body"))
    assert rows(got) == rows(expected)


def test_quarantine_split_covers_every_message_once(spark, landing, tmp_path):
    folder, src = landing
    sink, bad = str(tmp_path / "sink"), str(tmp_path / "bad")
    J.load_with_quarantine(stream(spark, folder), str(tmp_path / "ck"), sink, bad)
    good_rows = serving.read_batches(spark, sink).count()
    bad_rows = serving.read_batches(spark, bad)
    assert good_rows + bad_rows.count() == src.count()
    assert bad_rows.where(F.col("body").startswith("{") & F.col("body").endswith("}")).count() == 0


def test_load_from_progress_skips_committed_ranges(spark, tmp_path):
    msgs = [(None, b'{"index": %d}' % i, "t", p, i, dt.datetime(2026, 3, 1), 0) for p in (0, 1, 2) for i in range(6)]
    folder = str(tmp_path / "files")
    spark.createDataFrame(msgs, TOPIC_COLUMNS).write.parquet(folder)
    commits = spark.createDataFrame(
        [(0, 0, 0, 3, dt.datetime(2026, 3, 1), True), (0, 0, 0, 3, dt.datetime(2026, 3, 1), True),
         (1, 0, 3, 5, dt.datetime(2026, 3, 1), False), (2, 1, 0, 2, dt.datetime(2026, 3, 1), True)],
        "batch_id bigint, partition int, start_offset bigint, end_offset bigint, committed_at timestamp, committed boolean",
    )
    J.load_from_progress(read_topic_stream(spark, folder), commits, str(tmp_path / "ck"), str(tmp_path / "sink"))
    got = sorted((r.partition, r.offset) for r in serving.read_batches(spark, str(tmp_path / "sink")).collect())
    expected = [(0, o) for o in range(3, 6)] + [(1, o) for o in range(2, 6)] + [(2, o) for o in range(6)]
    assert got == expected


def test_batch_replayed_after_a_crash_is_not_appended_twice(spark, landing, tmp_path):
    folder, src = landing
    ck, sink = tmp_path / "ck", str(tmp_path / "sink")
    J.load(stream(spark, folder), str(ck), path=sink)
    # Simulate a crash after the last batch reached the sink but before its
    # commit was recorded: the batch's commit entry (and its checksum file)
    # is missing from the log.
    last = max(int(p.name) for p in (ck / "commits").iterdir() if p.name.isdigit())
    (ck / "commits" / str(last)).unlink()
    checksum = ck / "commits" / f".{last}.crc"
    if checksum.exists():
        checksum.unlink()
    J.load(stream(spark, folder), str(ck), path=sink)
    assert (ck / "commits" / str(last)).exists()
    assert rows(serving.read_batches(spark, sink)) == rows(C.clean_messages(src))


def test_batch_resume_reads_from_committed_offsets(spark):
    from postflow.sources.topic import committed_offsets, consumer_lag, messages_after_commits

    msgs = spark.createDataFrame(
        [(p, o) for p in (0, 1, 2) for o in range(5)], "partition int, offset bigint"
    )
    commits = spark.createDataFrame(
        [(0, 0, 0, 2, True), (1, 0, 2, 4, False), (1, 0, 2, 4, False), (2, 1, 0, 1, True), (3, 1, 1, 3, True),
         (4, 9, 0, 7, True)],
        "batch_id bigint, partition int, start_offset bigint, end_offset bigint, committed boolean",
    )
    assert sorted(tuple(r) for r in committed_offsets(commits).collect()) == [(0, 2), (1, 3), (9, 7)]
    fresh = sorted((r.partition, r.offset) for r in messages_after_commits(msgs, commits).collect())
    assert fresh == [(0, 2), (0, 3), (0, 4), (1, 3), (1, 4)] + [(2, o) for o in range(5)]
    lag = sorted(tuple(r) for r in consumer_lag(msgs, commits).collect())
    assert lag == [(0, 5, 2, 3), (1, 5, 3, 2), (2, 5, 0, 5)]


def test_changed_groups_fold_to_the_running_result(spark, landing, tmp_path):
    folder, src = landing
    out = str(tmp_path / "out")
    J.running(J.latest_state(stream(spark, folder)), str(tmp_path / "ck"), out, changed_only=True)
    assert len([p for p in os.listdir(out) if p.startswith("batch_id=")]) == 5
    got = serving.read_latest_batches(spark, out, ("unique_id",))
    expected = state_plans.latest_state(C.clean_messages(src, keep=("timestamp", "partition", "offset")))
    assert rows(got) == rows(expected)
    hourly = str(tmp_path / "hourly")
    J.running(J.hourly_category_counts(stream(spark, folder)), str(tmp_path / "ck2"), hourly, changed_only=True)
    folded = serving.read_latest_batches(spark, hourly, ("hour_start", "category"))
    assert sum(r["count"] for r in folded.collect()) == src.count()


def test_empty_topic_gives_the_aggregate_over_no_rows(spark, tmp_path):
    from postflow.plans import streams

    empty = tmp_path / "empty"
    spark.createDataFrame([], TOPIC_COLUMNS).write.parquet(str(empty / "topic_messages.parquet"))
    (row,) = streams.stream_max_followers(spark, str(empty)).collect()
    assert row.max_follower_count is None
    assert streams.stream_category_counts(spark, str(empty)).count() == 0
    assert streams.stream_latest_post_state(spark, str(empty)).count() == 0


def test_compacting_a_change_table_keeps_the_current_rows(spark, tmp_path):
    changes = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    serving.write_batch(changes, str(tmp_path / "log"), 0)
    serving.write_batch(spark.createDataFrame([("a", 5), (None, 7)], "k string, v int"), str(tmp_path / "log"), 1)
    compacted = serving.compact_batches(spark, str(tmp_path / "log"), ("k",), str(tmp_path / "current"))
    assert sorted(map(tuple, compacted.collect()), key=str) == sorted([("a", 5), ("b", 2), (None, 7)], key=str)


def test_stream_load_with_exact_counts_equals_batch(spark, landing, tmp_path):
    folder, src = landing
    J.load(stream(spark, folder), str(tmp_path / "ck"), path=str(tmp_path / "sink"), mode="exact")
    got = serving.read_batches(spark, str(tmp_path / "sink"))
    assert dict(got.dtypes)["follower_count"] == "bigint"
    assert rows(got) == rows(C.clean_messages(src, mode="exact"))
