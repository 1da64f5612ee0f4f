"""As-of joins, sketches, tag sets and erasure on rows made up for the tests and on the small tables."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from postflow.operators.asof import current_version
from postflow.plans import reach
from postflow.plans import sql_checks as S
from tests.compare import duck
from tests.conftest import data_dir

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_current_version_equals_a_search(spark):
    rng = random.Random(5)
    time = lambda: START + timedelta(minutes=rng.randrange(600))
    keys = ["hot"] * 8 + ["a", "b", None]
    versions = [(rng.choice(keys), time(), i % 3, i, f"v{i}") for i in range(400)]
    events = [(i, rng.choice([*keys, "new"]), time()) for i in range(300)]
    got = current_version(
        spark.createDataFrame(events, "id long, key string, at timestamp"),
        spark.createDataFrame(versions, "key string, sent timestamp, partition int, offset long, value string"),
        "key", at="at", since="sent", order=("partition", "offset"), values=("value",),
    )
    found = {r.id: r.current and r.current.value for r in got.collect()}
    for i, key, at in events:
        earlier = [v[1:] for v in versions if v[0] == key and key and v[1] <= at]
        assert found[i] == (max(earlier)[3] if earlier else None)
    assert len(found) == len(events)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_comes_near_the_exact_numbers(spark, tmp_path, folder):
    path = os.path.join(data_dir(), folder)
    got = {(r.day, r.category): r for r in reach.weekly_category_reach(spark, path, target=str(tmp_path / "daily")).collect()}
    expected = {r[:2]: r[2:] for r in duck(path).execute(S.WEEKLY_REACH_SQL).fetchall()}
    assert got.keys() == expected.keys()
    for key, (rows, posts) in expected.items():
        assert got[key].rows == rows and abs(got[key].posts_estimate - posts) <= max(2, 0.05 * posts)
    one_day = reach.reach_over(spark.read.parquet(str(tmp_path / "daily")), 1)
    assert one_day.agg({"rows": "sum"}).first()[0] == spark.read.parquet(f"{path}/topic_messages.parquet").count()


def test_frequent_tag_sets_equal_a_count_of_all(spark):
    rng = random.Random(6)
    posts = [sorted(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(120)] + [["x", "y", "z"]] * 3 + [["u", "v"]] * 2
    counts = Counter(s for p in posts for k in range(1, len(p) + 1) for s in combinations(p, k))
    expected = {
        (",".join(t for t in s if t != tag), tag, n, n / counts[tuple(t for t in s if t != tag)])
        for s, n in counts.items() if len(s) > 1 and n >= 3 for tag in s
    }
    tagged = spark.createDataFrame([(p,) for p in posts], "items array<string>")
    assert {tuple(r) for r in reach.suggested_tags(tagged).collect()} == expected
    assert reach.suggested_tags(tagged.where("false")).count() == reach.suggested_tags(tagged.limit(2)).count() == 0
