"""One strict reading of JSON payloads in every job that reads them."""

import pytest
from pyspark.sql import functions as F

from postflow.functions.counts import expand_count_exact
from postflow.functions.payload import is_json_object, is_one_json_value
from postflow.operators import clean, profile
from postflow.operators.validate import validate_bodies
from postflow.schemas import CONTRACT_FIELDS

# Deliberately damaged payloads made up for the test, and whether each is one JSON object.
PAYLOADS = [
    ('{"index": 1}', True),
    (' \n{"index": 1, "title": "a,{}]"}\t', True),
    ('{"index": 1}}', False),
    ('{"index": 1}{"index": 2}', False),
    ('{"index": 1},{"index": 2}', False),
    ('{"index": 1}] [{"index": 2}', False),
    ('{"index": 1},{}]}', False),
    ('{"index": 1},{"_end_of_text": "1"}]}', False),
    ("{'index': 1}", False),
    ('{"title": "line\nbreak"}', False),
    ('{"title": "tab\there"}', False),
    ('{"index": 1, "title": "cut', False),
    ("[1]", False),
    ("", False),
    (None, False),
]


def payload_rows(spark):
    return spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PAYLOADS)], "i int, body string")


def test_every_reader_agrees_on_what_an_object_is(spark):
    expected = [good for _, good in PAYLOADS]
    df = payload_rows(spark)
    assert [r[0] for r in df.orderBy("i").select(is_json_object("body")).collect()] == expected
    parsed = clean.parse_bodies(df, body="body", keep=("i",)).orderBy("i").collect()
    read = [r["index"] == 1 or r["title"] is not None for r in parsed]
    assert read == expected
    checked = validate_bodies(df).orderBy("i").collect()
    assert [r.errors != ["malformed"] for r in checked] == expected
    not_object, _ = profile.payload_health(F.col("body"))
    assert [r[0] for r in df.orderBy("i").select(~not_object).collect()] == expected


@pytest.mark.parametrize(
    "text, valid",
    [("123456789012345678901234567890123456789012345", True), ('{"a": 1, "a": 2}', True), ("null", True), ('"x"', True),
     ("1,2", False), ("1,0]", False), ('1,"0"]', False), ("1],[2", False), ("", False), ("{'a': 1}", False), ("NaN", False)],
)
def test_one_json_value(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_one_json_value("t")).first()[0] is valid


def test_a_final_newline_is_not_part_of_a_number(spark):
    got = spark.createDataFrame([("5k\n",), ("613\n",), ("5k",)], "c string").select(expand_count_exact("c")).collect()
    assert [r[0] for r in got] == [None, None, 5000]
    # A request body made up for the test.
    fields = ", ".join(f'"{f}": ' + ('"42\\n"' if f == "index" else '"1"') for f in CONTRACT_FIELDS)
    row = validate_bodies(spark.createDataFrame([("{" + fields + "}",)], "body string")).first()
    assert row.errors == ["type:index"]
