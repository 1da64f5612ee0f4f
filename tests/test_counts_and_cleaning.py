"""Case tables for follower counts and text cleanup, under ANSI on and off."""

import pytest
from pyspark.sql import functions as F

from postflow.functions.counts import expand_count_compat, expand_count_exact
from postflow.operators import clean as C
from postflow.schemas import STREAM_SCHEMA

COUNT_CASES = [
    # (raw text, historical 32-bit reading, lossless 64-bit reading)
    ("25k", 25000, 25000),
    ("6M", 6000000, 6000000),
    ("2B", 2000000000, 2000000000),
    ("3B", None, 3000000000),
    ("2147483k", 2147483000, 2147483000),
    ("2147484k", None, 2147484000),
    ("613", None, 613),
    ("0", None, 0),
    ("1.5k", 1, 1500),
    ("2.9M", 2, 2900000),
    (".5k", 0, None),
    ("5K", None, 5000),
    ("-5k", -5000, None),
    (" 5k", 5000, 5000),
    ("5k ", None, 5000),
    ("1,200k", None, None),
    ("1,200", None, None),
    ("k", 0, None),
    ("1kk", 1000000, None),
    ("User Info Error", None, None),
    ("", None, None),
    (None, None, None),
    ("0.9999999999K", None, 999),
    ("0.9999999999k", 0, 999),
    ("99999999999999999999k", None, None),
    ("\t7k", 7000, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_readings(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in COUNT_CASES], "raw string")
        got = df.select(
            "raw", expand_count_compat(F.col("raw")).alias("c"), expand_count_exact(F.col("raw")).alias("e")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [(r.raw, r.c, r.e) for r in got] == COUNT_CASES
    assert dict(df.select(expand_count_compat(F.col("raw")).alias("c")).dtypes)["c"] == "int"


def _parsed(spark, rows):
    return spark.createDataFrame(rows, STREAM_SCHEMA)


def _row(**kw):
    base = {f.name: None for f in STREAM_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in STREAM_SCHEMA.fields)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_records_cases(spark, ansi):
    # Records made up for the test, covering placeholders, paths and odd text.
    rows = [
        _row(index=1, title="No Title Data Available", description="No description available Story format",
             follower_count="User Info Error", image_src="Image src error.", save_location="Local save in /data/view",
             category="", downloaded=1, unique_id="a"),
        _row(index=3000000000, title="Image src error.", description=" ", follower_count="25k",
             save_location="Local save in /a/Local save in b", category="Woodwork ", downloaded=2, tag_list=""),
        _row(index=-5, title="\t", save_location="Local save in ", category="café 🎨", poster_name="p"),
        _row(),
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = C.clean_records(_parsed(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    a, b, c, d = got
    assert (a.title, a.description, a.follower_count, a.image_src, a.save_location, a.category) == (
        None, None, None, None, "/data/view", None)
    assert (a.ind, a.downloaded, a.unique_id) == (1, 1, "a")
    assert (b.ind, b.title, b.description, b.follower_count, b.save_location, b.category, b.downloaded, b.tag_list) == (
        None, "Image src error.", " ", 25000, "/a/b", "Woodwork ", 2, None)
    assert (c.ind, c.title, c.save_location, c.category) == (-5, "\t", None, "café 🎨")
    assert all(v is None for v in d)
    assert list(got[0].asDict()) == [
        "ind", "unique_id", "title", "description", "follower_count", "tag_list",
        "is_image_or_video", "image_src", "downloaded", "save_location", "category",
    ]


def test_strip_keeps_empty_until_empty_to_null(spark):
    df = _parsed(spark, [_row(save_location="Local save in "), _row(save_location="C:\\posts\\x")])
    assert [r.save_location for r in C.strip_save_prefix(df).collect()] == ["", "C:\\posts\\x"]


def test_clean_is_one_stage_without_shuffle_or_python(spark, capsys):
    df = C.clean_messages(
        spark.createDataFrame([(None, b'{"index": 1}', "t", 0, 0, None, 0)],
                              "key binary, value binary, topic string, partition int, offset bigint, "
                              "timestamp timestamp, timestampType int")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # once as the test for one whole object and once as its value, which generated code shares
    assert plan.count("from_json") == 2


def test_parse_payload_damaged_forms(spark):
    payloads = [
        b'{"index": 5, "title": 349, "downloaded": "1", "category": "x", "Category": "y"}',
        b'{"index": 12.0, "title": {"a": [1, true]}, "downloaded": 99999999999999999999}',
        b'{"index": 1, "title": "cut',
        b"",
        b"[1, 2]",
        b'"{\\"index\\": 3}"',
        b"42",
        b"null",
        b'{"title": "caf\xc3\xa9 \xff"}',
        None,
        b'\n  {\n "index": -3, "poster_name": "p", "title": null }\n',
        b'{"index": 1} trailing text',
        b'{"index": 1}}',
    ]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    msgs = spark.createDataFrame([(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)], schema)
    rows = {r.offset: r for r in C.parse_messages(msgs).collect()}
    assert (rows[0]["index"], rows[0].title, rows[0].downloaded, rows[0].category) == (5, "349", None, "x")
    assert (rows[1]["index"], rows[1].title, rows[1].downloaded) == (None, '{"a":[1,true]}', None)
    for i in (2, 3, 4, 5, 6, 7, 8, 9, 11, 12):
        assert all(rows[i][f] is None for f in STREAM_SCHEMA.fieldNames()), i
    assert (rows[10]["index"], rows[10].poster_name, rows[10].title) == (-3, "p", None)
