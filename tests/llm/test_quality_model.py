"""Learned quality scores on documents made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from postflow.llm import quality_model

WORDS = [a + b for a in "ka lo mi tu re so na vi pe du".split() for b in "ran tel mis dor fen lap gus bin".split()]


def made_documents():
    rng = random.Random(21)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)) + "."
    junk = [lambda: prose(60).replace(" ", "### "), lambda: " ".join([rng.choice(WORDS)] * 50), lambda: prose(60).upper()]
    return [(i, prose(rng.randint(5, 90)) if i % 4 else rng.choice(junk)(), int(i % 4 > 0)) for i in range(800)]


def test_held_out_documents_are_told_apart(spark):
    docs = spark.createDataFrame(made_documents(), "doc_id long, text string, quality int")
    weights = quality_model.fit(docs, docs.where("doc_id < 600"))
    scored = docs.where("doc_id >= 600").select("quality", quality_model.scored(F.col("text"), weights, spark).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97
    odd = [(1, None, 1), (1, None, 1), (2, "", None), (None, " \n", 0), (3, "é\U0001f600" * 100_000, 1), (3, "x", 1)]
    rows = spark.createDataFrame(odd, "doc_id long, text string, quality int")
    scores = [r[0] for r in rows.select(quality_model.scored(F.col("text"), weights, spark)).collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert quality_model.draw_examples(rows, rows).count() == 2
    nothing = quality_model.fit(docs.where("false"), docs.where("false"))
    assert docs.limit(1).select(quality_model.scored(F.col("text"), nothing, spark)).first()[0] == 0.5


def test_features_are_words_pairs_and_character_ngrams():
    common = [quality_model.COMMON] * quality_model.COMMON_COUNT
    assert quality_model.features(None).tolist() == quality_model.features(" \t\n").tolist() == common
    one, two = quality_model.features("été"), quality_model.features("\tété  été\n")
    assert len(one) == len(common) + 1 + 4 + 3  # the word, "_é ét té é_" and "_ét été té_"
    assert set(two) == set(one) | {quality_model.REPEATED} and len(two) == len(common) + 2 + 1 + 8 + 6
