"""Watching jobs equal their SQL, however the stream is cut into micro-batches and restarted."""

import os

import pyarrow.parquet as pq
import pytest

from postflow.plans import sql_checks as S
from postflow.plans import watch
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir

TABLES = ("topic_messages", "ingest_requests", "request_messages")
WATCHED = {
    "deliveries": (watch.stream_delivery_watch, S.DELIVERIES_SQL),
    "bursts": (watch.stream_resend_bursts, S.RESEND_BURSTS_SQL),
    "hours": (watch.stream_hourly_features, S.COMPLETE_HOURS_SQL),
}


@pytest.fixture(scope="module")
def in_parts(tmp_path_factory):
    """The tables in four files each, with neighbouring offsets or requests in one file."""
    root = tmp_path_factory.mktemp("in_parts")
    for table in TABLES:
        rows = pq.read_table(os.path.join(data_dir(), "sf0.01", f"{table}.parquet"))
        rows = rows.sort_by("offset" if "offset" in rows.column_names else "request_id")
        (root / f"{table}.parquet").mkdir()
        for i in range(4):
            first, end = i * len(rows) // 4, (i + 1) * len(rows) // 4
            pq.write_table(rows.slice(first, end - first), root / f"{table}.parquet" / f"part-{i}.parquet")
            os.utime(root / f"{table}.parquet" / f"part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))  # streams read older files first
    return str(root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WATCHED)
def test_result_equals_sql(spark, name, folder):
    job, sql = WATCHED[name]
    path = os.path.join(data_dir(), folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("name", WATCHED)
def test_micro_batches_and_restarts_change_nothing(spark, name, in_parts, tmp_path):
    job, sql = WATCHED[name]
    whole = job(spark, in_parts, root=str(tmp_path), max_files=1)
    assert_same(whole, duck(os.path.join(data_dir(), "sf0.01")), sql)
    assert rows_of_spark(job(spark, in_parts, root=str(tmp_path), max_files=1)) == rows_of_spark(whole)


def test_messages_that_are_too_late_are_set_aside(spark, in_parts, tmp_path):
    hours = watch.stream_hourly_features(spark, in_parts, root=str(tmp_path), max_files=1)
    tables = {t: spark.read.parquet(f"{tmp_path}/{t}") for t in ("too_late", "hours", "open_hours")}
    still_open = tables["open_hours"].where(f"batch_id = {tables['open_hours'].agg({'batch_id': 'max'}).first()[0]}")
    counted = sum(df.agg({"count": "sum"}).first()[0] for df in (tables["hours"], still_open))
    assert tables["too_late"].count() > 0
    assert counted + tables["too_late"].count() == spark.read.parquet(f"{in_parts}/topic_messages.parquet").count()
    assert hours.count() == hours.select("hour_start", "category").distinct().count()
