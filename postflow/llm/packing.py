"""Best-fit packing of documents into training sequences of several lengths.

Sequences may have one of several permitted lengths (capacities, in words).
Documents are packed window by window, where a window is one batch of rows that
a task reads: the longest piece first, each into the open sequence that it fills
best. If none has room, a new one is opened in the size that costs least for the
whole window, and in the end every sequence is cut down to the smallest
permitted length that holds its contents.

Whole documents are kept: one that is longer than the largest length is cut into
pieces that joined together give its text again. Packing happens where the rows
are read, so nothing is shuffled and a task holds one batch at a time.

Defined results: NULL and empty texts are pieces of length 0 and take no room;
repeated rows are packed as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: A sequence costs its length and this much more for being one.
SEQUENCE_COST = 32

PACKED = "sequence_id long, capacity int, start int, doc_id {id}, piece int, length int, text string"
PACKED_COLUMNS = [c.split()[0] for c in PACKED.split(", ")]
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sequence_cost(capacity: int) -> float:
    return capacity + SEQUENCE_COST


def pieces(text: str | None, longest: int) -> list[tuple[int, str]]:
    """(words, text) pieces of at most ``longest`` words that joined give ``text``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = len(data.split())
    if n <= longest:
        return [(n, text or "")]
    cuts = [m.start() for i, m in enumerate(_WORD.finditer(data)) if i and i % longest == 0]
    parts = [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip([0, *cuts], [*cuts, len(data)])]
    return [(min(longest, n - i * longest), part) for i, part in enumerate(parts)]


def best_fit(sizes: Sequence[int], capacities: Sequence[int], opened: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``sizes``, which are in descending order.

    New sequences have the size ``opened``, or the smallest one that holds the item.
    """
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free words, bin) in ascending order
    for i, size in enumerate(sizes):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
            bins[k].append(i)
        else:
            free, k = max(opened, capacities[bisect_left(capacities, size)]), len(bins)
            bins.append([i])
        if free > size:
            insort(room, (free - size, k))
    return bins


def pack(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """(capacity, indexes) of the sequences that hold all ``sizes`` at the least cost.

    Every permitted length is tried as the one to open; sequences are cut down
    to their contents before the costs are compared.
    """
    capacities = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ordered = [sizes[i] for i in order]
    best: list[tuple[int, list[int]]] = []
    least = float("inf")
    for opened in capacities:
        bins = best_fit(ordered, capacities, opened)
        held = [capacities[bisect_left(capacities, sum(ordered[i] for i in b))] for b in bins]
        if (total := sum(map(cost, held))) < least:
            least, best = total, [(c, [order[i] for i in b]) for c, b in zip(held, bins)]
    return best


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row per piece: its sequence, that one's capacity, where it starts there, and its text."""

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            parts = [
                (i, k, n, part)
                for i, whole in zip(batch.column("doc_id"), batch.column("text").to_pylist())
                for k, (n, part) in enumerate(pieces(whole, max(capacities)))
            ]
            rows = []
            for capacity, members in pack([p[2] for p in parts], capacities):
                start = 0
                for m in members:
                    i, k, n, part = parts[m]
                    rows.append((next_id, capacity, start, i.as_py(), k, n, part))
                    start += n
                next_id += 1
            ids = batch.schema.field("doc_id").type
            types = [pa.int64(), pa.int32(), pa.int32(), ids, pa.int32(), pa.int32(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PACKED_COLUMNS)

    chosen = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return chosen.mapInArrow(window, PACKED.format(id=dict(chosen.dtypes)["doc_id"]))
