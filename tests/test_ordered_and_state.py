"""Order-dependent operators against brute force, and keyed state operators."""

import datetime as dt
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.operators import diff as D
from postflow.operators import profile as P
from postflow.operators import state as S
from postflow.operators.ordered import max_before, number_rows
from postflow.plans import records
from tests.conftest import data_dir

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 1000)), min_size=0, max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, block=st.sampled_from([1, 3, 7, 1 << 20]))
def test_number_rows_matches_sorting(spark, rows, block):
    df = spark.createDataFrame(rows, "p int, o bigint, v int")
    got = {(r.p, r.o): r.n for r in number_rows(df, tail="o", lead=("p",), block_size=block).collect()}
    expected = {key: i for i, key in enumerate(sorted((p, o) for p, o, _ in rows))}
    assert got == expected
    scoped = {(r.p, r.o): r.n for r in number_rows(df, tail="o", scope=("p",), block_size=block).collect()}
    for p in {r[0] for r in rows}:
        offsets = sorted(o for q, o, _ in rows if q == p)
        assert [scoped[(p, o)] for o in offsets] == list(range(len(offsets)))


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, block=st.sampled_from([1, 4, 1 << 20]))
def test_max_before_matches_brute_force(spark, rows, block):
    df = spark.createDataFrame(rows, "p int, o bigint, v int")
    got = {(r.p, r.o): r.m for r in max_before(df, value="v", tail="o", scope=("p",), out="m", block_size=block).collect()}
    for p, o, _ in rows:
        earlier = [v for q, oo, v in rows if q == p and oo < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_hot_partition_is_split_into_blocks(spark):
    # One partition holds most rows; numbering stays exact with small blocks.
    rows = [(0, i) for i in range(500)] + [(1, i) for i in range(7)]
    df = spark.createDataFrame(rows, "p int, o bigint")
    got = sorted((r.p, r.o, r.n) for r in number_rows(df, tail="o", lead=("p",), block_size=16).collect())
    assert [n for _, _, n in got] == list(range(len(rows)))


def test_latest_per_key_breaks_ties_by_partition_then_offset(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("a", t, 0, 5, "x"), ("a", t, 1, 2, "y"), ("a", t, 1, 1, "z"), ("b", t, 0, 1, "late"),
            ("b", t + dt.timedelta(hours=1), 0, 0, "new"), (None, t, 0, 9, "null key")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, partition int, offset bigint, v string")
    got = {r.k: r.v for r in S.latest_per_key(df, "k", ("ts", "partition", "offset"), ("v",)).collect()}
    assert got == {"a": "y", "b": "new"}


def test_merge_by_key_replaces_all_copies_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3), ("c", 4)], "k string, v int"
    )
    updates = spark.createDataFrame([("a", 10), ("d", 40)], "k string, v int")
    once = S.merge_by_key(target, updates, "k")
    twice = S.merge_by_key(once, updates, "k")
    expected = sorted([("a", 10), ("b", 2), (None, 3), (None, 3), ("c", 4), ("d", 40)], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, twice.collect()), key=str) == expected


def test_dedup_identical_payloads_keeps_earliest_copy(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(b"x", t, 1, 5), (b"x", t, 0, 9), (b"x", t + dt.timedelta(1), 0, 0), (b"y", t, 2, 2),
            (None, t, 3, 1), (None, t, 3, 0), (b'{"a": 1}', t, 0, 1), (b'{"a":1}', t, 0, 2)]
    df = spark.createDataFrame(rows, "value binary, timestamp timestamp, partition int, offset bigint")
    got = sorted((r.partition, r.offset, r.copies) for r in S.dedup_identical_payloads(df).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (0, 9, 3), (2, 2, 1), (3, 0, 2)]


def test_refresh_diff_statuses(spark):
    cols = "ind int, unique_id string, title string, description string, follower_count int, tag_list string, " \
           "is_image_or_video string, image_src string, downloaded int, save_location string, category string"
    def r(uid, title, ind=1):
        return (ind, uid, title, None, None, None, None, None, None, None, None)
    old = spark.createDataFrame([r("same", "t"), r("same", None), r("chg", "a"), r("gone", "x"), r(None, "n")], cols)
    new = spark.createDataFrame([r("same", None), r("same", "t"), r("chg", "a"), r("chg", "a"), r("new", "y")], cols)
    got = {row.unique_id: (row.status, row.old_rows, row.new_rows) for row in D.refresh_diff(old, new).collect()}
    assert got == {"same": ("same", 2, 2), "chg": ("changed", 1, 2), "gone": ("removed", 1, 0), "new": ("added", 0, 1)}


def _folders():
    base = data_dir()
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


def test_approx_distinct_within_allowed_error(spark):
    for folder in _folders():
        cleaned = records.cleaned(spark, folder)
        exact = {r.category: r.posts for r in P.distinct_posts_per_category(cleaned).collect()}
        est = {r.category: r.posts_estimate for r in P.approx_distinct_posts_per_category(cleaned).collect()}
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, n, est[k])


def test_quantiles_within_allowed_rank_error(spark):
    for folder in _folders():
        cleaned = records.cleaned(spark, folder)
        values = {}
        for r in cleaned.where(F.col("follower_count").isNotNull()).select("category", "follower_count").collect():
            values.setdefault(r.category, []).append(r.follower_count)
        got = {r.category: r for r in P.follower_quantiles_per_category(cleaned).collect()}
        assert set(got) == set(values)
        for k, vs in values.items():
            n = len(vs)
            assert got[k].counted == n
            for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
                assert v in vs
                assert sum(x < v for x in vs) <= q * n + 0.01 * n
                assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_number_rows_random_skew(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "p int, o bigint")
    got = sorted((r.p, r.o, r.n) for r in number_rows(df, tail="o", lead=("p",), block_size=32).collect())
    assert [n for *_, n in got] == list(range(400))
