"""Properties of cleaning, encoding and validation on generated records."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.operators import clean as C
from postflow.operators import validate as V
from postflow.operators.encode import encode_json
from postflow.schemas import CONTRACT_FIELDS, RAW_SCHEMA, SERVING_SCHEMA, STREAM_SCHEMA

# Text mixing placeholders, boilerplate, counts, white space and any Unicode.
TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t", "User Info Error", "No Title Data Available", "Image src error.",
                     "No description available Story format", "Local save in ", "25k", "1.5M", "2B", "613"]),
    st.text(max_size=12),
)
INT = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1), st.integers(-5, 5))

RECORDS = st.lists(
    st.tuples(*[INT if f.name in ("index", "downloaded") else TEXT for f in STREAM_SCHEMA.fields]),
    max_size=25,
)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=RECORDS)
def test_cleaning_keeps_rows_and_leaves_no_empty_text(spark, rows):
    df = spark.createDataFrame(rows, STREAM_SCHEMA)
    cleaned = C.clean_records(df)
    assert cleaned.schema == SERVING_SCHEMA
    got = cleaned.collect()
    assert len(got) == len(rows)
    assert all(v != "" for r in got for v in r)
    exact = C.clean_records(df, mode="exact")
    assert exact.count() == len(rows)


CONTRACT_TEXT = st.text(max_size=15)
CONTRACT_ROWS = st.lists(
    st.tuples(*[st.integers(-(2**63), 2**63 - 1) if f in ("index", "downloaded") else CONTRACT_TEXT
                for f in CONTRACT_FIELDS]),
    min_size=1, max_size=15,
)


@SETTINGS
@given(rows=CONTRACT_ROWS)
def test_encoding_then_parsing_is_the_identity(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    values = [bytes(r.value) for r in df.select(encode_json().alias("value")).collect()]
    assert all(b < 128 for v in values for b in v)
    back = C.parse_bodies(df.select(encode_json().cast("string").alias("body")), schema=RAW_SCHEMA).collect()
    assert [tuple(r) for r in back] == rows
    # The encoded payloads also pass validation with the same values.
    bodies = spark.createDataFrame([(i, v.decode("ascii")) for i, v in enumerate(values)], "request_id bigint, body string")
    accepted = V.accepted_records(V.validate_bodies(bodies)).orderBy("request_id").drop("request_id").collect()
    assert [tuple(r) for r in accepted] == rows


JSONISH = st.one_of(
    st.text(max_size=30),
    st.builds(json.dumps, st.dictionaries(st.sampled_from([*CONTRACT_FIELDS, "Category", "x"]),
                                          st.one_of(st.none(), st.integers(), st.floats(allow_nan=False),
                                                    st.text(max_size=5), st.booleans()), max_size=12)),
)


@SETTINGS
@given(bodies=st.lists(JSONISH, max_size=20))
def test_every_request_is_accepted_or_rejected_once(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    checked = V.validate_bodies(df)
    acc = {r.request_id for r in V.accepted_records(checked).collect()}
    rej = {r.request_id for r in V.rejected_records(checked).collect()}
    assert not acc & rej and acc | rej == set(range(len(bodies)))
    assert checked.where(F.col("accepted") != (F.size("errors") == 0)).count() == 0
