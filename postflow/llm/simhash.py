"""Near duplicates by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few
bits are linked. All links are found exactly: distinct fingerprints are dealt
into shards by a vantage-point tree (a node splits them by their Hamming
distance to a vantage point), and a fingerprint that lies within the radius of a
border also visits the shard across it, so every linked pair meets in some
shard. Within a shard, the triangle inequality limits each search to the
fingerprints whose distance to the shard's vantage point is close enough.

The vantage points are fixed pseudo-random numbers, so no sample is needed and
the tree has as many levels as the number of fingerprints asks for. Equal
fingerprints are one node, however many documents share them; shards pass on a
spanning forest instead of all pairs.

Defined results: NULL, empty and blank texts have fingerprint 0 and are linked
like any other; documents with a NULL id take part, but a component is named by
its smallest id that is not NULL; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import meet_in_blocks, staged
from postflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Aim for fingerprints per shard, and the most that one side of a task holds.
SHARD_ROWS = 4096
BLOCK_ROWS = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    Words are lower-cased (A-Z only) and joined to shingles with single spaces; a
    text with fewer words has one shingle of all of them. A bit is set if it is
    set in over half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[min(shingle_words, len(words)) - 1 :] - 1
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    spans = list(zip(starts[:n].tolist(), stops.tolist()))
    for at in range(0, n, 65_536):  # bounds the bit matrix of a very long text
        hashes = np.array([hashed(joined[i:j], 42) for i, j in spans[at : at + 65_536]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64).reshape(-1)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _vantage(level: int, nodes: np.ndarray) -> np.ndarray:
    """The vantage points of tree nodes: fixed numbers with well mixed bits."""
    with np.errstate(over="ignore"):
        x = (nodes.astype(np.uint64) + np.uint64(level << 48)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shard_visits(values: np.ndarray, levels: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each fingerprint must visit, as (row, shard) arrays.

    At each node the near side holds distances of up to 31 bits, about half of
    all. A fingerprint just beyond that border visits the near side too: of two
    linked ones on different sides, the farther is at most ``radius`` beyond it.
    """
    rows, nodes = np.arange(len(values)), np.zeros(len(values), dtype=np.int64)
    for level in range(levels):
        distance = np.bitwise_count(values[rows] ^ _vantage(level, nodes)).astype(np.int64)
        far, both = distance > 31, (distance > 31) & (distance <= 31 + radius)
        rows = np.concatenate((rows, rows[both]))
        nodes = np.concatenate((2 * nodes + far, 2 * nodes[both]))
    return rows, nodes


def forest(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``radius`` do.

    ``values`` are distinct. Each group is explored from one of its members;
    a search only looks at fingerprints whose distance to the vantage point
    differs by at most ``radius``, as the triangle inequality allows.
    """
    distance = np.bitwise_count(values ^ values[0]).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    values, distance = values[order], distance[order]
    first = np.searchsorted(distance, np.arange(65) - radius, "left")
    last = np.searchsorted(distance, np.arange(65) + radius, "right")
    unseen = np.ones(len(values), dtype=bool)
    parents, children = [], []
    for start in range(len(values)):
        if not unseen[start]:
            continue
        unseen[start], queue = False, [start]
        while queue:
            i = queue.pop()
            a, b = first[distance[i]], last[distance[i]]
            near = np.flatnonzero((np.bitwise_count(values[a:b] ^ values[i]) <= radius) & unseen[a:b]) + a
            if len(near):
                unseen[near] = False
                queue.extend(near.tolist())
                parents.append(np.full(len(near), values[i]))
                children.append(values[near])
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate([none, *parents]), np.concatenate([none, *children])


def links(distinct: DataFrame, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``, ``count`` rows) that keep them connected."""
    levels = max(0, math.ceil(math.log2(max(count, 1) / SHARD_ROWS)))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, shards = shard_visits(batch["fp"].to_numpy().view(np.uint64), levels, max_bits)
            yield pd.DataFrame({"fp": batch["fp"].to_numpy()[rows], "shard": shards})

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = forest(np.unique(shard["fp"].to_numpy()).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    visits = distinct.select("fp").mapInPandas(visit, "fp long, shard long")
    sizes = visits.groupBy("shard").agg(F.count("*").alias("shard_rows"))
    dealt = meet_in_blocks(visits.join(sizes, "shard"), F.col("shard_rows"), F.xxhash64("fp"), BLOCK_ROWS)
    return dealt.groupBy("shard", "block_a", "block_b").applyInPandas(join, "a long, b long")


def components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (with columns doc_id and fp) and the ``component_id`` of each row.

    ``prints`` is read more than once; stage it first.
    """
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "simhash_distinct")
    roots = connected_components(links(distinct, distinct.count(), max_bits))
    named = (
        distinct.join(roots, distinct["fp"] == roots["node"], "left")
        .select("fp", "smallest", F.coalesce("root", "fp").alias("root"))
    )
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(named.join(smallest, "root").select("fp", "component_id"), "fp")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, columns unchanged.

    The row with the smallest id stays; of repeated rows, one.
    """
    key = F.xxhash64(docs[doc_id], docs[text])
    prints = staged(
        docs.select(docs[doc_id].alias("doc_id"), key.alias("key"), fingerprints(docs[text], shingle_words).alias("fp")),
        "simhash_prints",
    )
    grouped = components(prints, max_bits).withColumn("component", F.coalesce("component_id", "fp"))
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))
    stay = grouped.groupBy("component", F.col("component_id").isNull()).agg(F.min(first)["key"].alias("_key")).select("_key")
    rows = docs.select(F.struct("*").alias("row"), key.alias("_key")).join(stay.distinct(), "_key", "left_semi")
    one = Window.partitionBy("_key").orderBy("_key")
    return rows.withColumn("_n", F.row_number().over(one)).where("_n = 1").select("row.*")
