"""Prefix trie of conversations.

Conversations that start with the same turns share a node for each of them. The trie says how
far conversations agree, which ones are copies, and how many words of context could be kept
from one conversation to the next instead of being read again.

1. Every turn gets its depth and the *path* up to it, a 128-bit hash of all turns so far.
   Long conversations are numbered and hashed in blocks, so none has to fit into one task.
2. Turns are dealt out in order of conversation and depth. Each Arrow batch is a shard with
   vertical bitmaps: for every (depth, turn) the set of the shard's conversations that say it
   there, as one bitset. A depth-first walk intersects the set of a node with those of the
   next turns, which gives its children, their sizes, and who ends there.
3. Nodes of the same path from different shards are added up.

Sums over subtrees need no walk from leaf to root: a node belongs to its smallest member, whose
own turns lead to it, so what a conversation owns counts once for each turn before it.

Defined results: rows without a conversation id are left out; turns without a number come first; turns
with equal numbers are ordered by hash; a NULL role or text is an empty one; repeated
rows are turns of their own; without conversations there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import n_words, staged
from postflow.operators.ordered import number_rows

#: Turns of one conversation that are numbered and hashed in one piece.
BLOCK = 1_024

PATH = ["path_a", "path_b"]
LOCAL_NODES = (
    "path_a long, path_b long, above_a long, above_b long, depth long, conv_id long, n_convs long, words long, first_end long, ends string"
)


def steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per turn and, at depth 0, per conversation.

    ``turn_a`` and ``turn_b`` are hashes of the turn and its depth, ``path_a`` and ``path_b`` of all
    turns up to it, ``ends`` marks a conversation's last row. ``conversations`` (conv_id) may name
    further ones that have no turns.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("placed"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("second"), *said).alias("b"), n_words(F.col("text")).alias("words"),
    )
    numbered = number_rows(known, scope=("conv_id",), lead=("placed",), tail="turn", tiebreak=("a", "b"), out="at", block_size=BLOCK)
    depth = F.col("at") + 1
    placed = staged(
        numbered.select("conv_id", depth.alias("depth"), "words", F.xxhash64(depth, "a").alias("turn_a"), F.xxhash64("b", depth).alias("turn_b")),
        "numbered_turns",
    ).withColumn("block", F.expr(f"depth div {BLOCK}"))
    whole = Window.partitionBy("conv_id").orderBy("block")
    before = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"turn_{x}").alias(x) for x in "ab"]).select(
        "conv_id", "block", F.lead("block").over(whole).isNull().alias("last_block"),
        *[F.coalesce(F.bit_xor(x).over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before_{x}") for x in "ab"],
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    said_so_far = placed.withColumns({"last": F.lead("depth").over(inside).isNull(), **{x: F.bit_xor(f"turn_{x}").over(so_far) for x in "ab"}})
    below = said_so_far.join(before, ["conv_id", "block"]).select(
        "conv_id", "depth", "turn_a", "turn_b", *[F.col(x).bitwiseXOR(F.col(f"before_{x}")).alias(f"path_{x}") for x in "ab"],
        "words", (F.col("last") & F.col("last_block")).alias("ends"),
    )
    everyone = placed.select("conv_id", F.lit(1).alias("turns"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).alias("turns")))
    none = F.lit(0).cast("long")
    roots = everyone.groupBy("conv_id").agg((F.max("turns") == 0).alias("ends")).select(
        "conv_id", *[none.alias(c) for c in ("depth", "turn_a", "turn_b", *PATH, "words")], "ends"
    )
    return roots.unionByName(below)


def shard_nodes(conv: np.ndarray, depth: np.ndarray, turn: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """(row of its smallest member, members, positions in ``conv`` of those that end) of each node of a shard.

    Rows are in order of conversation and depth; conversations whose first row isn't at depth 0 go on from
    another shard. ``turn`` has a number for each different turn, or path for a first row.
    """
    first = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
    local = np.repeat(np.arange(len(first)), np.diff(np.concatenate((first, [len(conv)]))))
    said: dict[tuple[int, int], int] = {}
    there: dict[int, int] = {}
    ending: dict[int, int] = {}
    for i, d, t, e in zip(local.tolist(), depth.tolist(), turn.tolist(), ends.tolist()):
        bit = 1 << i
        said[d, t] = said.get((d, t), 0) | bit
        there[d] = there.get(d, 0) | bit
        if e:
            ending[d] = ending.get(d, 0) | bit
    row_at_0 = (first - depth[first]).tolist()  # where the row of depth 0 would be
    turns = turn.tolist()
    begin: dict[int, int] = {}
    for i, d in enumerate(depth[first].tolist()):
        begin[d] = begin.get(d, 0) | 1 << i
    stack = [(d, members) for d, members in begin.items()]
    while stack:
        d, rest = stack.pop()
        while rest:
            row = row_at_0[(rest & -rest).bit_length() - 1] + d
            node = rest & said[d, turns[row]]
            rest ^= node
            done = node & ending.get(d, 0)
            yield row, node.bit_count(), [row_at_0[i] + d for i in _bits(done)]
            if onward := (node ^ done) & there.get(d + 1, 0):
                stack.append((d + 1, onward))


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def _shard_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for shard in batches:
        if shard.empty:
            continue
        conv = shard["conv_id"].to_numpy()
        begins = np.concatenate(([True], conv[1:] != conv[:-1]))
        # conversations that go on from another shard share a node only if all turns so far are the same
        turn = np.where(begins, shard["path_a"], shard["turn_a"])
        found = list(shard_nodes(conv, shard["depth"].to_numpy(), turn, shard["ends"].to_numpy()))
        ended = [conv[e].tolist() for _, _, e in found]
        nodes = shard.iloc[[row for row, _, _ in found]].reset_index(drop=True)
        yield pd.DataFrame({
            "path_a": nodes["path_a"], "path_b": nodes["path_b"],
            "above_a": nodes["path_a"] ^ nodes["turn_a"], "above_b": nodes["path_b"] ^ nodes["turn_b"],
            "depth": nodes["depth"], "conv_id": nodes["conv_id"], "n_convs": [n for _, n, _ in found], "words": nodes["words"],
            "first_end": pd.array([e[0] if e else None for e in ended], dtype="Int64"),
            "ends": [",".join(map(str, e)) if e else None for e in ended],
        })


def _end_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 per path over its lists of ids, which come in order; only the hash's state is held."""
    path, so_far = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ends in zip(batch["path_a"].tolist(), batch["path_b"].tolist(), batch["ends"]):
            if (a, b) == path:
                so_far.update(b",")
            else:
                if path:
                    done.append((*path, so_far.hexdigest()))
                path, so_far = (a, b), hashlib.sha256()
            so_far.update(ends.encode())
        yield pd.DataFrame(done, columns=[*PATH, "ends_sha256"])
    if path:
        yield pd.DataFrame([(*path, so_far.hexdigest())], columns=[*PATH, "ends_sha256"])


def owned_sums(nodes: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """What each node's owner owns from there on, and in all.

    The first table has the nodes' paths and, for each of ``values``, the sum over the owner's nodes from
    this one on; the second has, per owner, the depth ``owns_from`` and the whole sums.
    """
    blocked = nodes.select(*PATH, "conv_id", "depth", *values, F.expr(f"depth div {BLOCK}").alias("block"))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocked.groupBy("conv_id", "block").agg(F.min("depth").alias("from"), *[F.sum(v).alias(v) for v in values])
    after = blocks.select("conv_id", "block", *[F.coalesce(F.sum(v).over(later), F.lit(0)).alias(f"{v}_later") for v in values])
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    onward = blocked.withColumns({v: F.sum(v).over(inside) for v in values}).join(after, ["conv_id", "block"])
    owners = blocks.groupBy("conv_id").agg(F.min("from").alias("owns_from"), *[F.sum(v).alias(v) for v in values])
    return onward.select(*PATH, *[(F.col(v) + F.col(f"{v}_later")).alias(v) for v in values]), owners


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: a sequence of turns with which conversations start.

    ``turns`` has conv_id, turn, role and text. A node is named by its smallest member ``conv_id`` and its
    ``depth``; ``parent_conv_id`` is its parent's name. ``n_leaves`` counts the ends of the subtree,
    ``saved_tokens`` the words in it that are said again by further members, and ``ends_sha256``
    is a hash of the ids of the conversations that end at the node.
    """
    walked = staged(steps(turns, conversations), "conversation_steps")
    in_order = walked.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    local = staged(in_order.mapInPandas(_shard_tries, LOCAL_NODES), "shard_tries")
    merged = staged(
        local.groupBy(*PATH).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            *[F.first(c).alias(c) for c in ("above_a", "above_b", "depth", "words")],
        ), "trie_nodes",
    )
    children = merged.where("depth > 0").groupBy(F.col("above_a").alias("path_a"), F.col("above_b").alias("path_b")).agg(F.count("*").alias("n_children"))
    nodes = staged(
        merged.join(children, PATH, "left").withColumns({
            "n_leaves": F.col("n_children").isNull().cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")
        }), "counted_nodes",
    )
    sums = ["n_leaves", "saved_tokens"]
    owned, owners = owned_sums(nodes, sums)
    # what a conversation owns also counts at each of its turns that another one owns
    inherited = owners.where("owns_from > 0").withColumn("block", F.explode(F.expr(f"sequence(0L, (owns_from - 1) div {BLOCK})")))
    given = walked.withColumn("block", F.expr(f"depth div {BLOCK}")).join(inherited, ["conv_id", "block"]).where("depth < owns_from")
    subtree = owned.unionByName(given.select(*PATH, *sums)).groupBy(*PATH).agg(*[F.sum(s).alias(s) for s in sums])
    ends = (
        local.where("ends is not null").select(*PATH, "first_end", "ends").repartition(*PATH)
        .sortWithinPartitions(*PATH, "first_end").mapInPandas(_end_hashes, "path_a long, path_b long, ends_sha256 string")
    )
    above = merged.select(F.col("path_a").alias("above_a"), F.col("path_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.drop(*sums).join(subtree, PATH).join(ends, PATH, "left").join(above, ["above_a", "above_b"], "left")
    return named.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
