"""Quality scores from supervised subword embeddings.

A document is a bag of hashed features: its words, pairs of neighbouring words, and the character n-grams
of each word. Every feature has a learned vector; their mean goes through a softmax layer that
gives the probability of good quality. Vectors and layer are trained together by stochastic
gradient descent on a bounded sample of labelled documents, whose features are counted in
Spark. The layer is linear, so one number per feature is enough to score a document: its vector's
share in the difference of the two outputs.

Defined results: NULL and empty texts have only the feature that all documents share, and so does their
score; without labelled examples every score is 0.5; repeated rows give equal results, and
repeated ids are one example; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most, drawn by a hash of their id.
MAX_EXAMPLES = 5_000
#: Number of different features; others share a number by their hash.
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 5
LEARNING_RATE = 1.0
#: Lengths of the character n-grams, which include the white space at either end of a word.
NGRAMS = (2, 3)
#: Every document has a first feature that counts this often, so that a few words alone don't decide.
COMMON, COMMON_COUNT = 0, 50
#: A word that follows itself is one feature, whatever the word.
REPEATED = 1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(1024, _MIX))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of hashes; the first few are taken by common features."""
    return (((hashes ^ (hashes >> np.uint64(31))) * _MIX) >> np.uint64(32)).astype(np.int64) % (BUCKETS - 2) + 2


def features(text: str | None) -> np.ndarray:
    """The features of a text: its words, pairs of neighbouring words, and n-grams within words."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = (codes == 32) | (codes - np.uint64(9) < 5)
    codes[space] = 32
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    found = [np.full(COMMON_COUNT, COMMON)]
    if len(first):
        place = np.arange(len(codes)) - np.repeat(np.concatenate(([0], first)), np.diff(np.concatenate(([0], first, [len(codes)]))))
        words = np.add.reduceat(np.where(space, 0, (codes + np.uint64(1)) * _POWERS[place % len(_POWERS)]), first)
        pairs = np.where(words[:-1] == words[1:], REPEATED, _buckets(words[:-1] * np.uint64(3) + words[1:]))
        found += [_buckets(words), pairs]
        for n in NGRAMS:
            grams = codes[: len(codes) - n + 1]
            for k in range(1, n):
                grams = grams * np.uint64(1 << 21) ^ codes[k : len(codes) - n + 1 + k] + np.uint64(n)
            inside = ~(space[:-1] & space[1:]) if n == 2 else ~np.any([space[k : len(codes) - n + 1 + k] for k in range(1, n - 1)], axis=0)
            found.append(_buckets(grams[inside]))
    return np.concatenate(found)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """What each feature adds to the difference of the outputs, from (buckets, shares, label) examples."""
    rng = np.random.default_rng(13)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])):
        buckets, shares, label = examples[i]
        mean = shares @ vectors[buckets]
        outputs = mean @ layer
        outputs = np.exp(outputs - outputs.max())
        error = outputs / outputs.sum() - np.eye(2, dtype=np.float32)[label]
        rate = LEARNING_RATE * (1 - step / (EPOCHS * len(examples)))
        change = layer @ error
        layer -= rate * np.outer(mean, error)
        vectors[buckets] -= rate * np.outer(shares, change)
    return vectors @ (layer[:, 1] - layer[:, 0])


def draw_examples(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, label and text of at most MAX_EXAMPLES labelled documents, one row for each id."""
    labels = labelled.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def fit(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """The weight of each feature, learned from ``docs`` (doc_id, text) that ``labelled`` (doc_id, quality) names.

    Documents are turned into features where they are; only those, about 8 KB for each example, come to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(features(t), return_counts=True) for t in batch["text"]]
            yield batch[["doc_id", "label"]].assign(
                buckets=[b.astype(np.uint16).tobytes() for b, _ in found], shares=[(n / n.sum()).astype(np.float32).tobytes() for _, n in found]
            )

    examples = draw_examples(docs, labelled).mapInPandas(count, "doc_id long, label int, buckets binary, shares binary")
    rows = examples.toArrow().sort_by("doc_id").to_pydict()
    return train([
        (np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32), y) for b, s, y in zip(rows["buckets"], rows["shares"], rows["label"])
    ])


def scored(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """Probability of good quality of each text."""
    shared = spark.sparkContext.broadcast(weights.astype(float))

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return 1 / (1 + np.exp(-pd.Series([shared.value[features(t)].mean() for t in texts], dtype=float)))

    return of(text)
