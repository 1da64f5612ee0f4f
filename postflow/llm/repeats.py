"""Exact removal of long passages that occur more than once in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere else, in
the same document or another, is removed. Nothing is sampled: the result is that of
one suffix array over all documents, built in pieces that Spark can deal out.

1. *Anchors.* In each window of LENGTH bytes, the short string (gram) with the smallest
   hash is its anchor. Equal windows have equal anchors, so repeats can only be found
   between occurrences of one gram. An anchor comes with its context: all windows
   that it belongs to, about one anchor per 170 bytes.
2. *Equal contexts* are repeats as a whole and need no further look, however many there are.
3. *Different contexts of one gram* are compared in an enhanced suffix array: the suffixes
   that start at the anchors are sorted, and a stack scan over the common prefixes of
   neighbours gives the tree of common-prefix intervals. An interval holds all occurrences
   of a common string, not just neighbours; where its members can be extended to the left
   alike until LENGTH bytes are reached, they are repeats.
4. What each context has in common with others goes back to all its occurrences.

Defined results: NULL and empty texts have no bytes; repeated rows are repeats of each
other; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import broadcast_if_small, meet_in_blocks, staged

LENGTH = 400
GRAM = 64
#: Bytes that are hashed at once, and contexts per group and per block of a very frequent gram.
CHUNK = 1 << 20
GROUP_ROWS = 8_192
BLOCK_ROWS = 16_384
#: Documents or contexts (narrow rows) that may be broadcast after counting.
BROADCAST = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of an odd number, modulo 2**64."""
    powers = np.full(n, base % 2**64, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, CHUNK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), CHUNK + 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well mixed hash of the GRAM bytes that start at each position."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _UP[: len(data)], dtype=np.uint64)))
    hashes = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(data) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from running minima of blocks."""
    n = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, values.max(), dtype=values.dtype)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, position, context start, context end) of the anchors in ``data``.

    ``data`` holds texts one after another that end at ``ends``; no window crosses an end.
    """
    none = np.empty(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    hashes = gram_hashes(np.frombuffer(data, dtype=np.uint8))
    low = np.uint64(2 * CHUNK - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first
    best = (sliding_minimum(ranked, LENGTH - GRAM + 1) & low).astype(np.int64)
    starts = np.arange(len(best))
    inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, side="right")]
    starts, best = starts[inside], best[inside]
    if not len(starts):
        return none.astype(np.uint64), none, none, none
    new = np.flatnonzero(np.concatenate(([True], (np.diff(best) != 0) | (np.diff(starts) != 1))))
    last = np.concatenate((new[1:], [len(starts)])) - 1
    return hashes[best[new]], best[new], starts[new], starts[last] + LENGTH


def _chunks(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text number, offset, bytes) of up to CHUNK bytes; long texts are cut with overlap."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), CHUNK - LENGTH):
            part = text[at : at + CHUNK - 1]
            if size + len(part) >= CHUNK and held:
                yield held
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield held


def find_anchors(keyed: DataFrame) -> DataFrame:
    """gram, context (hashes), at, low and high (byte positions) of every anchor of every text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            for parts in _chunks(texts):
                data = b"".join(p[2] for p in parts)
                ends = np.cumsum([len(p[2]) for p in parts])
                gram, at, low, high = anchors(data, ends)
                part = np.searchsorted(ends, low, side="right")
                shift = np.array([p[1] for p in parts]) - np.concatenate(([0], ends[:-1]))
                context = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(low.tolist(), high.tolist())]
                yield pd.DataFrame({
                    "key": keys[np.array([p[0] for p in parts])[part]], "gram": gram.view(np.int64),
                    "context": np.array(context, dtype=np.uint64).view(np.int64),
                    "at": at + shift[part], "low": low + shift[part], "high": high + shift[part],
                })

    return keyed.mapInPandas(find, "key long, gram long, context long, at long, low long, high long")


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of the common-prefix intervals of at least GRAM bytes.

    ``prefixes[i]`` is what the suffixes i and i + 1 have in common. Intervals come out
    of the stack when a shorter common prefix ends them, inner ones first.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            yield deeper, first, i
        if length >= GRAM and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def shared_extents(before: list[bytes], after: list[bytes]) -> tuple[list[int], list[int]]:
    """How many bytes before and after each anchor belong to strings of LENGTH that recur.

    ``before`` are the reversed bytes up to the anchors, ``after`` the suffixes from there.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    by_left = {j: rank for rank, j in enumerate(sorted(range(len(before)), key=before.__getitem__))}
    left, right = [0] * len(after), [0] * len(after)
    prefixes = [common(after[i], after[j]) for i, j in zip(order, order[1:])]
    for length, first, last in intervals(prefixes):
        members = sorted(order[first : last + 1], key=by_left.__getitem__)
        for i, j in zip(members, members[1:]):
            extension = common(before[i], before[j])
            if extension + length >= LENGTH:
                for k in (i, j):
                    left[k], right[k] = max(left[k], extension), max(right[k], length)
    return left, right


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    left, right = shared_extents([b[::-1] for b in group["before"]], list(group["after"]))
    found = group[["gram", "context"]].assign(before=left, after=right)
    return found[found["after"] > 0]


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of ranges with overlapping and touching ones joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def merged(spans: Column) -> Column:
    """An array of (start, end) ranges with overlapping and touching ones joined, in order."""

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def of(starts: pd.Series, ends: pd.Series) -> pd.Series:
        joined = (union(a, b) for a, b in zip(starts, ends))
        return pd.Series([[{"start": s, "end": e} for s, e in zip(a.tolist(), b.tolist())] for a, b in joined], dtype=object)

    return of(spans["start"], spans["end"])


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """key and ``spans``, an array of (start, end) byte ranges that recur elsewhere.

    ``keyed`` has a ``key`` per different document and its ``text``.
    """
    found = staged(find_anchors(keyed), "anchors")
    contexts = staged(
        found.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "low", "high")).alias("one")),
        "contexts",
    )
    several = contexts.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    unclear = staged(contexts.join(several, "gram").select("gram", "context", "rows", "one.*"), "unclear_contexts")
    groups = max(1, math.ceil(unclear.count() / GROUP_ROWS))
    wanted = unclear.groupBy("key").agg(F.collect_list(F.struct("gram", "context", "rows", "at", "low", "high")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, rows in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "surrogatepass")
                yield pd.DataFrame([
                    (r["gram"], r["context"], r["rows"], data[r["low"] : r["at"]], data[r["at"] : r["high"]]) for r in rows
                ], columns=["gram", "context", "rows", "before", "after"])

    texts = (
        keyed.join(broadcast_if_small(staged(wanted, "wanted_contexts"), BROADCAST, F.size("wanted")), "key")
        .select("text", "wanted").mapInPandas(cut, "gram long, context long, rows long, before binary, after binary")
    )
    dealt = meet_in_blocks(texts, F.col("rows"), F.col("context"), BLOCK_ROWS).withColumn("group", F.pmod("gram", F.lit(groups)))
    partly = (
        dealt.groupBy("group", "block_a", "block_b").applyInPandas(_compare, "gram long, context long, before long, after long")
        .groupBy("gram", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    whole = contexts.where("n > 1").select(
        "gram", "context", (F.col("one.at") - F.col("one.low")).alias("before"), (F.col("one.high") - F.col("one.at")).alias("after")
    )
    shared = staged(
        whole.unionByName(partly).groupBy("gram", "context").agg(F.max("before").alias("before"), F.max("after").alias("after")),
        "shared_contexts",
    )
    span = F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))
    spans = found.join(broadcast_if_small(shared, BROADCAST), ["gram", "context"]).groupBy("key").agg(F.collect_set(span).alias("spans"))
    return spans.select("key", merged(F.col("spans")).alias("spans"))


def without(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes that ``spans`` cover, and the number of runs removed."""
    kept, done, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every row of ``docs``."""
    keyed = docs.select(
        docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"),
        F.xxhash64(docs[doc_id], docs[text]).alias("key"),
    )
    spans = staged(repeated_spans(keyed.select("key", "text")), "repeated_spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data = text.encode("utf-8", "surrogatepass")
            kept, runs = (data, 0) if spans is None else without(data, [(s["start"], s["end"]) for s in spans])
            rows.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(broadcast_if_small(spans, BROADCAST, F.size("spans")), "key", "left")
    return joined.select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*")
