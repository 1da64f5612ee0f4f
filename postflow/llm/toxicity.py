"""Toxicity scores from the nearest labelled examples.

A bounded sample of each label's documents are the examples, one for each id. Documents are
vectors of TF-IDF weights over all terms (words and word beginnings) of the examples. Rarity counts
squared, so that common words don't make documents alike, and terms that surely occur more often in toxic
examples weigh more. A document's nearest examples by exact cosine vote, each with its
similarity and with the number of labelled documents that it stands for, and a share of the
base rate calibrates the result. The neighbours are given as evidence.

The inverted index keeps examples in blocks. For terms of many examples it has each block's largest weight. With
what an example's other terms add, these bounds say how near it can be at most. The examples with the highest bounds are
compared first, then all others that can be nearer than what was found.

Defined results: documents without a term of the examples, NULL and empty texts included, score
the rate of toxic labels among such examples; without labelled examples every score is
0; repeated rows give equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Labelled documents used as examples, at most; either label has a right to half of them.
MAX_EXAMPLES = 10_000
NEIGHBOURS = 15
#: Weight of the base rate in the vote, in neighbours of similarity 1.
PRIOR_WEIGHT = 0.5

#: Length of the word beginnings that count as terms.
STEM = 5

#: Examples per block, and of a term whose blocks' largest weights are kept.
BLOCK = 32
LONG = 1_000
#: Postings of terms of more than SHORT examples are kept in rows of this many.
ROW = 32
SHORT = 64
#: Examples compared first, for each neighbour wanted.
FIRST = 4

_LETTER = r"[^\W\d_]"
#: Runs of letters. Those of the basic plane are listed, which matches them in half the time.
_TERM = re.compile(f"(?:[{''.join(re.findall(_LETTER, ''.join(map(chr, range(0x10000)))))}]++|{_LETTER})++")


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a text, and how often each occurs: words and their beginnings, which inflected forms share."""
    found = dict(Counter(_TERM.findall((text or "").lower())))
    for word, n in list(found.items()):
        if len(word) > STEM:
            found[word[:STEM]] = found.get(word[:STEM], 0) + n
    return np.array([xxh3_64_intdigest(t) for t in found], dtype=np.uint64).view(np.int64), np.array(list(found.values()), dtype=np.int32)


def emphasis(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Weights of terms, 1 or more, from the number of toxic and other examples with them.

    They grow with the lower end of the 95 % interval of the logarithm of how many times as
    often the term is in toxic examples as in others, so rare terms need to be purer.
    """
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
    return 1 + np.maximum(0.0, ratio - 1.96 * np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))) ** 2


class Lists:
    """For each key from 0 to ``n`` - 1 the members that it has and their weights, in rows of ``width``.

    The last row of a key is filled up with members of weight 0, so that whole rows are copied.
    """

    def __init__(self, keys: np.ndarray, members: np.ndarray, weights: np.ndarray, n: int, width: int = 1):
        order, lengths = np.argsort(keys, kind="stable"), np.bincount(keys, minlength=n)
        self.starts = np.append(0, np.cumsum(-(-lengths // width)))
        at = np.arange(len(keys)) + np.repeat(self.starts[:-1] * width - np.cumsum(lengths) + lengths, lengths)
        self.members = np.zeros((self.starts[-1], width), dtype=np.min_scalar_type(members.max(initial=0)))
        self.weights = np.zeros(self.members.shape, dtype=np.float32)
        self.members.reshape(-1)[at], self.weights.reshape(-1)[at] = members[order], weights[order]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many rows each of ``keys`` has, and the members and weights in these rows."""
        first, lengths = self.starts[keys], self.starts[keys + 1] - self.starts[keys]
        at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        return lengths, self.members.take(at, axis=0), self.weights.take(at, axis=0)


class Index:
    """Examples and their postings by term.

    ``examples`` has doc_id, toxic, and lists of hashed terms and their counts; they are drawn from ``labelled`` other and toxic
    documents. ``base`` is the rate of toxic labels, ``unknown`` what a document without any known term scores.
    """

    def __init__(self, examples: pa.Table, labelled: tuple[int, int] | None = None):
        ids, labels = examples["doc_id"].to_numpy(), examples["toxic"].to_numpy().astype(np.int64)
        lengths = pc.list_value_length(examples["terms"]).to_numpy()
        drawn = np.bincount(labels, minlength=2)
        labelled = np.array(labelled or drawn)
        self.stands_for = np.where(drawn > 0, drawn.sum() / max(1, labelled.sum()) * labelled / np.maximum(1, drawn), 1.0)
        self.base = labelled[1] / max(1, labelled.sum())
        silent = self.stands_for * np.bincount(labels[lengths == 0], minlength=2)
        self.unknown = float((silent[1] + self.base) / (silent.sum() + 1))

        counts = pc.list_flatten(examples["counts"]).to_numpy()
        hashes = pc.list_flatten(examples["terms"]).to_numpy()
        del examples
        self.terms, columns = np.unique(hashes, return_inverse=True)
        del hashes
        rows, n = np.repeat(np.arange(len(labels), dtype=np.int32), lengths), len(self.terms)
        toxic, other = (np.bincount(columns[labels[rows] == y], minlength=n) for y in (1, 0))
        self.rarity = emphasis(toxic, other, drawn[1], drawn[0]) * (np.log((1 + len(labels)) / (1 + toxic + other)) + 1e-3) ** 2
        weights = (1 + np.log(counts)) * self.rarity[columns]
        weights /= np.sqrt(np.bincount(rows, weights**2, len(labels)))[rows]

        # neighbours share common words and weigh them alike, which keeps bounds low; examples without terms are left out
        bits = np.zeros(n)
        common = np.argsort(-(toxic + other), kind="stable")[:8]
        bits[common] = 1 << np.arange(len(common))
        least = np.full(len(labels), np.inf)
        np.minimum.at(least, rows, weights)
        order = np.lexsort((ids, least, np.bincount(rows, bits[columns], len(labels)), lengths == 0))[: np.count_nonzero(lengths)]
        place = np.zeros(len(labels), dtype=np.int32)
        place[order] = np.arange(len(order))
        self.ids, self.labels = ids[order], labels[order]
        self._index(place[rows], columns, weights.astype(np.float32), len(order))

    def _index(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_examples: int) -> None:
        frequency = np.bincount(columns, minlength=len(self.terms))
        many = frequency > LONG
        self.long = np.where(many, np.cumsum(many) - 1, -1)
        often = many[columns]
        few = frequency[columns] <= SHORT
        self.postings = [
            Lists(columns[part], rows[part], weights[part], len(self.terms), width)
            for part, width in ((~often & few, 1), (~often & ~few, ROW))
        ]
        rows, columns, weights = rows[often], self.long[columns[often]], weights[often]
        self.common = Lists(rows, columns, weights, n_examples, ROW)
        self.largest = np.zeros((int(many.sum()), -(-n_examples // BLOCK)))
        np.maximum.at(self.largest, (columns, rows // BLOCK), weights)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of terms, -1 for unknown ones."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        numbers = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[numbers] == hashes, numbers, -1)

    def weighted(self, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms and their weights, normalised."""
        numbers, counts = numbers[numbers >= 0], counts[numbers >= 0]
        weights = (1 + np.log(counts)) * self.rarity[numbers]
        return numbers, weights / math.sqrt(weights @ weights) if len(weights) else weights

    def vector(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of the known terms from what ``terms`` gives."""
        order = np.argsort(hashes)
        return self.weighted(self.find(hashes[order]), counts[order])

    def vectors(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``vector`` gives for the terms of each text; a word of several texts is looked up once."""
        codes = defaultdict()
        codes.default_factory = codes.__len__
        coded = [np.fromiter(map(codes.__getitem__, _TERM.findall((text or "").lower())), np.int32) for text in texts]
        hashed = lambda words: np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)
        numbers = np.full((len(codes), 2), -1)
        numbers[:, 0] = self.find(hashed(codes))
        numbers[[len(word) > STEM for word in codes], 1] = self.find(hashed(word[:STEM] for word in codes if len(word) > STEM))
        for words in coded:
            yield self.weighted(*np.unique(numbers[words], return_counts=True))

    def nearest(self, numbers: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples with a common term, ties to the smaller id."""
        n = len(self.ids)
        if not n or not len(numbers):
            return np.zeros(0, np.int64), np.zeros(0)
        often = self.long[numbers] >= 0
        scores = np.zeros(n)
        for postings in self.postings:
            lengths, places, values = postings.of(numbers)
            scores += np.bincount(places.reshape(-1), (values * np.repeat(weights, lengths)[:, None]).reshape(-1), n)
        columns, weights = self.long[numbers[often]], weights[often]
        query = np.zeros(len(self.largest))
        query[columns] = weights

        def cosines(places: np.ndarray) -> np.ndarray:
            lengths, columns, values = self.common.of(places)
            return scores[places] + np.bincount(np.repeat(np.arange(len(places)), lengths), (values * query.take(columns)).sum(axis=1), len(places))

        # no weight is negative, so a bound is too low by rounding only
        bounds = (scores + np.repeat(weights @ self.largest[columns], BLOCK)[:n]) * (1 + 1e-9)
        least = 0.0
        if n > FIRST * k:
            first = np.flatnonzero(bounds >= np.partition(bounds, -FIRST * k)[-FIRST * k])
            least = np.partition(cosines(first), -k)[-k]
        near = np.flatnonzero((bounds >= least) & (bounds > 0))
        exact = cosines(near)
        best = np.lexsort((self.ids[near], -exact))[:k]
        best = best[exact[best] > 0]
        return near[best], exact[best]

    def score(self, text: str | None) -> tuple[float, list[tuple[int, float, int]]]:
        return self.vote(*self.vector(*terms(text)))

    def vote(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[float, list[tuple[int, float, int]]]:
        """The score of a document and its nearest examples: id, cosine and label."""
        places, cosines = self.nearest(numbers, weights)
        if not len(places):
            return self.unknown, []
        labels = self.labels[places]
        votes = cosines * self.stands_for[labels]
        score = (votes @ labels + PRIOR_WEIGHT * self.base) / (votes.sum() + PRIOR_WEIGHT)
        return min(1.0, float(score)), list(zip(self.ids[places].tolist(), cosines.tolist(), labels.tolist()))


def draw_examples(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """doc_id, toxic and text of the examples, one row for each id, and how many others and toxic ones are labelled."""
    labels = labelled.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = lambda y: labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max(MAX_EXAMPLES // 2, MAX_EXAMPLES - n.get(1 - y, 0))
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(draw(0).unionByName(draw(1))), "doc_id")
    return rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), (n.get(0, 0), n.get(1, 0))


def fit(docs: DataFrame, labelled: DataFrame) -> Index:
    """The index of a sample of ``labelled`` (doc_id, toxic), whose texts are in ``docs`` (doc_id, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, counts = zip(*(terms(t) for t in batch["text"])) if len(batch) else ([], [])
            yield batch[["doc_id", "toxic"]].assign(terms=hashes, counts=counts)

    examples, n_labelled = draw_examples(docs, labelled)
    counted = examples.mapInPandas(count, "doc_id long, toxic int, terms array<long>, counts array<int>")
    none = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(pa.Table.from_batches(batches, none), n_labelled)
        yield pa.RecordBatch.from_pydict({"index": [pickle.dumps(index)]})

    # the examples are bounded, so one task can hold them; the driver gets only the finished index
    built = counted.repartition(1).mapInArrow(build, "index binary").toArrow()["index"]
    return pickle.loads(built[0].as_buffer()) if len(built) else Index(none.empty_table(), n_labelled)


def scored(text: Column, index: Index, spark) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence``, the nearest examples."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.vote(*vector) for vector in shared.value.vectors(texts)]
        evidence = [[{"doc_id": i, "similarity": s, "toxic": y} for i, s, y in e] for _, e in found]
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": evidence})

    return of(text)
