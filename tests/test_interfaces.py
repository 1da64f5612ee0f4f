"""Command line, job catalog, ad-hoc SQL, file refresh and stream preview."""

import os

from postflow.__main__ import main
from postflow.plans.catalog import JOBS
from postflow.streaming.jobs import preview
from postflow.sources.topic import read_topic_stream
from postflow.streaming import jobs as J
from tests.conftest import data_dir


def small():
    return os.path.join(data_dir(), "sf0.001")


def test_catalog_lists_every_job_with_a_description():
    assert all(name == fn.__name__ for name, fn in JOBS.items())
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_cli_runs_a_job_and_writes_its_result(spark, tmp_path, capsys):
    assert main(["list"], spark) == 0
    assert "category_summary" in capsys.readouterr().out
    out = str(tmp_path / "summary")
    assert main(["run", "category_summary", small(), "--out", out], spark) == 0
    assert spark.read.parquet(out).columns == ["category", "count", "max_follower_count"]


def test_preview_keeps_a_running_aggregate_in_memory(spark, tmp_path):
    stream = read_topic_stream(spark, f"{small()}/topic_messages.parque[t]")
    query = preview(J.category_counts(stream), fmt="memory", output_mode="complete",
                    query_name="category_preview", checkpoint=str(tmp_path / "ck"))
    try:
        query.processAllAvailable()
        total = spark.sql("SELECT SUM(count) AS n FROM category_preview").first().n
    finally:
        query.stop()
    assert total == spark.read.parquet(os.path.join(small(), "topic_messages.parquet")).count()


def test_utc_buckets_do_not_follow_the_session_time_zone(spark):
    import datetime as dt

    from postflow.functions.text import utc_date, utc_hour

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 40, tzinfo=dt.timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = df.select(utc_hour("ts").alias("h"), utc_date("ts").alias("d"),
                        (utc_hour("ts").cast("long")).alias("epoch")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.epoch == int(dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    assert row.d == dt.date(2026, 3, 1)


def test_replace_table_by_options_only(spark, tmp_path):
    from postflow.sources import serving

    df = spark.createDataFrame([(1,), (2,)], "x int")
    target = str(tmp_path / "t")
    for _ in range(2):
        serving.replace_table(df, fmt="parquet", options={"path": target})
    assert sorted(r.x for r in spark.read.parquet(target).collect()) == [1, 2]


def test_read_topic_from_given_offsets(spark):
    from postflow.sources.topic import read_topic

    path = os.path.join(small(), "topic_messages.parquet")
    everything = read_topic(spark, path)
    later = read_topic(spark, path, starting_offsets={0: 10, 2: 1000})
    expected = everything.where("(partition = 0 AND offset >= 10) OR (partition = 2 AND offset >= 1000) "
                                "OR partition NOT IN (0, 2)")
    assert sorted(map(tuple, later.select("partition", "offset").collect())) == \
        sorted(map(tuple, expected.select("partition", "offset").collect()))
