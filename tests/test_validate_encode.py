"""Validation against the 11-field contract, and ASCII JSON encoding."""

import json

from pyspark.sql import functions as F

from postflow.operators import clean as C
from postflow.operators import validate as V
from postflow.operators.encode import encode_json
from postflow.schemas import CONTRACT_FIELDS, RAW_SCHEMA

# A post record made up for the test.
GOOD = {
    "category": "woodwork", "index": 7, "unique_id": "u1", "title": "", "description": "No description available Story format",
    "follower_count": "25k", "tag_list": "a,b", "is_image_or_video": "image", "image_src": "Image src error.",
    "downloaded": 1, "save_location": "Local save in /x",
}


def body(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (1, body(), []),
    (2, body(index="42"), []),
    (3, body(poster_name="extra"), []),
    (4, body(index="-0042", downloaded="+1"), []),
    (5, body(title=KeyError), ["missing:title"]),
    (6, body(category=None), ["null:category"]),
    (7, body(index="abc"), ["type:index"]),
    (8, body(index=12.0), ["type:index"]),
    (9, body(index=1e3), ["type:index"]),
    (10, body(index=2**63), ["type:index"]),
    (11, body(index=str(2**63)), ["type:index"]),
    (12, body(title=349, downloaded=" 1"), ["type:title", "type:downloaded"]),
    (13, body(category=KeyError, Category="x", save_location=None), ["missing:category", "null:save_location"]),
    (14, body()[:20], ["malformed"]),
    (15, "", ["malformed"]),
    (16, "[" + body() + "]", ["malformed"]),
    (17, json.dumps(body()), ["malformed"]),
    (18, "null", ["malformed"]),
    (19, "42", ["malformed"]),
    (20, body(title={"a": 1}, tag_list=["x"]), ["type:title", "type:tag_list"]),
    (21, body() + "}", ["malformed"]),
    (22, body() + " " + body(), ["malformed"]),
    (23, "\n " + body() + "\n", []),
]


def test_validation_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in CASES], "request_id bigint, body string")
    got = {r.request_id: r for r in V.validate_bodies(df).collect()}
    for i, _, errors in CASES:
        assert got[i].errors == errors, (i, got[i].errors)
        assert got[i].accepted == (errors == [])
    assert (got[2]["index"], got[4]["index"], got[4]["downloaded"]) == (42, -42, 1)
    accepted = V.accepted_records(V.validate_bodies(df))
    rejected = V.rejected_records(V.validate_bodies(df))
    assert accepted.count() + rejected.count() == len(CASES)
    assert accepted.columns == ["request_id", *CONTRACT_FIELDS]


def test_encode_round_trip_is_ascii_and_exact(spark):
    # Made-up text with accents, emoji beyond the basic plane, quotes and control characters.
    rows = [
        ("café-culture", 3000000000, "ü✨ \"q\" \\ \t\n", "🎨🌿", "", None, "x", "y", "z", 2, "Local save in "),
        ("a", -1, "plain", "d", "1.5k", "t", "video", "s", "i", 0, "p"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    encoded = df.select(encode_json().alias("value")).collect()
    for (row, enc) in zip(rows, encoded):
        raw = bytes(enc.value)
        assert all(b < 128 for b in raw)
        assert json.loads(raw.decode("ascii")) == dict(zip(CONTRACT_FIELDS, row))
    back = C.parse_bodies(
        df.select(encode_json().cast("string").alias("body")), schema=RAW_SCHEMA
    ).collect()
    assert [tuple(r) for r in back] == rows


def test_distinct_requests_collapses_repeated_lines(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "request_id bigint, body string")
    assert sorted(r.request_id for r in V.distinct_requests(df).collect()) == [1, 2]


def test_accepted_values_are_typed(spark):
    df = spark.createDataFrame([(1, body(index="5"))], "request_id bigint, body string")
    out = V.accepted_records(V.validate_bodies(df))
    assert dict(out.dtypes)["index"] == "bigint" and dict(out.dtypes)["title"] == "string"
    assert out.select(F.col("index")).first()[0] == 5
