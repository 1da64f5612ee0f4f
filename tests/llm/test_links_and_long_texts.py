"""Pseudonyms of one value in several spellings, texts with very many spans, and packing against every arrangement."""

import datetime as dt
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm import jobs, packing, pii, repeats, secret_scan

KEY = b"k" * 32


@pytest.mark.parametrize("spellings", [  # numbers made up for the test
    ["(979) 555-0123", "979-555-0123", "+1 979 555 0123", "+19795550123"],
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"],
    ["+420 601 234 567", "+420601234567"],
])
def test_a_phone_number_has_one_pseudonym_in_all_spellings(spellings):
    images = [pii.replace(f"call {s} now", KEY) for s in spellings]
    assert all(n == 1 for _, n in images)
    digits = {re.sub(r"[^0-9]", "", t.replace("(0)", "")).removeprefix("1")[-9:] for t, _ in images}
    assert len(digits) == 1 and spellings[0] not in images[0][0]
    assert all(re.sub("[0-9]", "0", t) == re.sub("[0-9]", "0", f"call {s} now") for (t, _), s in zip(images, spellings))


def test_a_day_has_one_pseudonym_in_all_spellings():
    def read(text, form):
        return dt.datetime.strptime(text, form).date()

    images = set()
    for day in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)):
        forms = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"] + ["%d/%m/%Y"] * (day.day > 12)
        found = {read(pii.pseudonym("date", day.strftime(f), KEY), f) for f in forms}
        assert len(found) == 1
        images |= found
    assert len(images) == 366


def test_issued_social_security_numbers_stay_valid():
    rng = random.Random(5)
    values = [f"{rng.randrange(1000):03}-{rng.randrange(100):02}-{rng.randrange(10_000):04}" for _ in range(2000)]  # made up
    number = lambda form: int(form.replace("-", ""))
    assert all(pii.valid_ssn(number(v)) == pii.valid_ssn(number(pii.pseudonym("ssn", v, KEY))) for v in values)
    assert [pii.valid_ssn(v) for v in (1_01_0001, 666_01_0001, 900_01_0001, 123_00_0001, 123_01_0000, 123_45_6789)] == [True, False, False, False, False, True]


def test_default_key_gives_a_warning(spark):
    with pytest.warns(UserWarning, match="can be reversed"):
        assert jobs.pii_key(spark) == jobs.PII_KEY


def test_very_many_secrets_in_one_text_take_linear_time(spark):
    n = 100_000
    made = spark.createDataFrame([(1, "0123456789abcdef " * n)], "doc_id long, text string")  # made up
    started = time.monotonic()
    spans = secret_scan.find_secrets(made).select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).first()
    assert spans["n"] == n and (spans["last"]["start"], spans["last"]["end"]) == (17 * (n - 1), 17 * n - 1)
    assert time.monotonic() - started < 30


def test_joined_ranges_cover_the_same_places(spark):
    rng = np.random.default_rng(4)
    for n in (1, 2, 50):
        starts = rng.integers(0, 300, n)
        ends = starts + rng.integers(1, 12, n)
        joined = list(zip(*map(np.ndarray.tolist, repeats.union(starts, ends))))
        assert {x for a, b in joined for x in range(a, b)} == {x for a, b in zip(starts, ends) for x in range(a, b)}
        assert all(b < c for (_, b), (c, _) in zip(joined, joined[1:]))
    rows = spark.createDataFrame([([(5, 9), (1, 3), (3, 4)],), ([(2, 3)],)], "spans array<struct<start:long,end:long>>")
    assert [[tuple(s) for s in r[0]] for r in rows.select(repeats.merged(F.col("spans"))).collect()] == [[(1, 4), (5, 9)], [(2, 3)]]


def least_cost(sizes, capacities):
    """The least cost of any way to share out ``sizes``, by trying them all."""
    def place(i, bins):
        if i == len(sizes):
            return sum(packing.sequence_cost(min(c for c in capacities if c >= b)) for b in bins)
        tries = [bins[:k] + [b + sizes[i]] + bins[k + 1 :] for k, b in enumerate(bins) if b + sizes[i] <= max(capacities)]
        return min(place(i + 1, t) for t in [*tries, [*bins, sizes[i]]])

    return place(0, [])


def test_packing_costs_little_more_than_the_best_arrangement():
    rng, spent, best = random.Random(6), 0.0, 0.0
    for _ in range(60):
        sizes = [rng.randint(1, 1024) for _ in range(7)]
        packed = packing.pack(sizes, (256, 512, 1024))
        assert sorted(i for _, members in packed for i in members) == list(range(7))
        cost, least = sum(packing.sequence_cost(c) for c, _ in packed), least_cost(sizes, (256, 512, 1024))
        assert least <= cost <= 1.5 * least
        spent, best = spent + cost, best + least
    assert spent <= 1.1 * best
