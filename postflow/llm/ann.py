"""Approximate nearest neighbours with a forest of random-projection trees.

A tree splits space by hyperplanes halfway between two random vectors of a
sample, until a leaf holds few sample vectors. Every vector of the table is sent
to its leaf of each tree. A query searches all trees at once with one priority
queue: the next node opened, in whichever tree, is the one whose region is nearest
to the query, until enough leaves are open. The vectors in those leaves are the
candidates, and their exact distances decide.

The forest is fitted on a bounded sample (``SAMPLE_ROWS``) and has a fixed size,
so it can be broadcast; all vectors are indexed. Equal vectors are indexed once
with their smallest ids, as no query can use more of them than neighbours asked
for. Leaves that hold too many vectors are cut into blocks.

Defined results: vectors that are NULL, zero, of another length than most of the
sample, or hold NULL or non-finite components are neither queries nor candidates;
ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import staged

#: Rows that the forest is fitted on, sample rows per leaf, and number of trees.
SAMPLE_ROWS = 16_384
LEAF_ROWS = 64
TREES = 8
#: Share of all leaves that a query opens, and how many at least.
OPENED = 0.12
OPENED_AT_LEAST = 64
#: Vectors of one leaf that meet a query in one task.
BLOCK_ROWS = 50_000


@dataclass
class Tree:
    """Inner nodes have a hyperplane and two children; a child below 0 is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.full(len(vectors), 0 if len(self.offsets) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            nodes = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[nodes]) > self.offsets[nodes]
            at[inner] = self.children[nodes, side.astype(int)]
        return -1 - at


def fit_tree(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """Split ``sample`` at medians along random differences of its vectors."""
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        node = None
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a - b
            if norm := np.linalg.norm(normal):
                along = sample[rows] @ (normal := normal / norm)
                offset = float(np.median(along))
                far = along > offset
                if far.any() and not far.all():
                    node = len(offsets)
                    normals.append(normal), offsets.append(offset), children.append([0, 0])
                    todo += [(rows[~far], node, 0), (rows[far], node, 1)]
        if node is None:
            node, leaves = -1 - leaves, leaves + 1
        if parent is not None:
            children[parent][side] = node
    width = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, dtype=int).reshape(-1, 2), leaves)


def search(forest: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` (tree, leaf) pairs nearest to ``query``, over all trees together."""
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.offsets) else -1) for t, tree in enumerate(forest)]
    found: list[tuple[int, int]] = []
    while queue and len(found) < count:
        away, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -1 - node))
            continue
        margin, (near, far) = margins[t][node], forest[t].children[node]
        if margin > 0:
            near, far = far, near
        heapq.heappush(queue, (away, t, int(near)))
        heapq.heappush(queue, (away + margin * margin, t, int(far)))
    return found


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has the given length, no NULL or non-finite component, and isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == width) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest_in_leaf(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query, the ``k`` nearest of one leaf's vectors by exact distance."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(members):
        ids, owner = np.concatenate(members["ids"].to_numpy()), np.repeat(np.arange(len(members)), members["ids"].map(len))
        vectors = np.stack(members["vector"].to_numpy()).astype(float)
        last = min(k, len(vectors) - 1)
        for query_id, query in zip(queries["query_id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(float)):
            away = np.sqrt(((vectors - query) ** 2).sum(axis=1))
            rows = np.flatnonzero((away <= np.partition(away, last)[last])[owner] & (ids != query_id))
            scores = away[owner[rows]]
            order = np.lexsort((ids[rows], scores))[:k]
            found.append((np.full(len(order), query_id), ids[rows[order]], scores[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
            seed: int = 7) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vectors``; every other usable row is a candidate.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[vector].alias("vector"), is_query.alias("is_query"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").where("width > 0").first()
    width = widths["width"] if widths else 1
    rows = rows.where(usable(F.col("vector"), width) & F.col("vec_id").isNotNull())
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    distinct = staged(
        rows.select("vector", "vec_id").distinct()
        .withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct_vectors",
    )
    sample = [r["vector"] for r in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()]
    rng = np.random.default_rng(seed)
    forest = [fit_tree(np.array(sample, dtype=float).reshape(-1, width), LEAF_ROWS, rng) for _ in range(TREES)]
    opened = max(OPENED_AT_LEAST, int(OPENED * sum(tree.leaves for tree in forest)))
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                stacked = np.stack(batch["vector"].to_numpy()).astype(float)
                for t, tree in enumerate(shared.value):
                    yield batch.assign(tree=t, leaf=tree.route(stacked))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, query in zip(batch["vec_id"], batch["vector"]):
                found = search(shared.value, np.asarray(query, dtype=float), opened)
                yield pd.DataFrame(found, columns=["tree", "leaf"]).assign(query_id=query_id, vector=[query] * len(found))

    kind = dict(rows.dtypes)["vector"]
    blocks = max(1, -(-distinct.count() * 4 // (BLOCK_ROWS * max(1, forest[0].leaves))))
    members = distinct.mapInPandas(place, f"vector {kind}, ids array<bigint>, tree int, leaf int").withColumn(
        "block", F.pmod(F.xxhash64("ids"), F.lit(blocks))
    )
    visits = (
        rows.where("is_query").select("vec_id", "vector").distinct()
        .mapInPandas(visit, f"tree int, leaf int, query_id long, vector {kind}")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )

    def compare(queries: pd.DataFrame, leaf: pd.DataFrame) -> pd.DataFrame:
        return _nearest_in_leaf(queries, leaf, k)

    keys = ("tree", "leaf", "block")
    found = visits.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
