"""Repair of the structure of conversations.

Training needs conversations of the form ``system? (user assistant)+``. The cheapest edits
that give a conversation this form are found by dynamic programming over its turns:

* *keep* a turn (free), give it the role that the form needs (``REROLE``), or *delete* it (``DELETE``);
  blank turns and repeats of an earlier turn must go, and keeping a turn that is cut off costs ``TRUNCATED`` more;
* *insert* an empty turn of the role that the form needs (``INSERT``).

Conversations are dealt out by id once; the rest runs in the same task on sorted rows, batch by
batch. The first pass goes through a conversation backwards, carries what the rest of it costs from
each of the form's four states, and leaves one byte on every turn: the best edit per state. The second
one goes forwards and follows these bytes from the start. A conversation of any length thus needs four
numbers of memory; its bytes are spilled to disk with the sorted rows.

Defined results: rows without a conversation id are left out; turns without a number come first, equal
numbers are ordered by role and text; a NULL role or text is an empty one; repeated rows are
repeats of each other; a conversation without turns is complete as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet; after the system's turn; after a user's turn; after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that the form needs, and that role.
ONWARD = (USER, USER, ASSISTANT, USER)
NEEDED = ("user", "user", "assistant", "user")
#: Where a turn may be kept as it is: by its role's first letter, state to next state.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Edits in the order that decides between equally cheap ones.
EDITS = "DIKR"
#: What is still to be inserted after the last turn, from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

_SPACE = " \t\n\v\f\r"
_TURNS = "conv_id long, turn long, role string, text string, fault string"


@lru_cache(maxsize=100_000)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, given those after it, and the best edits, two bits per state."""
    extra = TRUNCATED * (fault == "truncated")
    best = []
    for state in range(4):
        choices = [(after[state] + DELETE, "D")]
        if fault in (None, "truncated"):
            choices.append((after[ONWARD[state]] + REROLE + extra, "R"))
            if state in (keep := KEPT.get(initial, {})):
                choices.append((after[keep[state]] + extra, "K"))
        best.append(min(choices))
    # two insertions in a row lead from a user's turn to the next, so one is enough to look at there
    for state in (USER, ASSISTANT, START, SYSTEM):
        following = best[ONWARD[state]][0]
        if state == USER:
            user = min(best[USER], (following + INSERT, "I"))
        elif state == ASSISTANT:
            best[ASSISTANT] = min(best[ASSISTANT], (following + INSERT, "I"))
            best[USER] = user
        else:
            best[state] = min(best[state], (following + INSERT, "I"))
    return tuple(c for c, _ in best), sum(EDITS.index(e) << 2 * i for i, (_, e) in enumerate(best))


def _look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the best edit per state to turns that come last first."""
    conv, costs = None, AT_END
    for batch in batches:
        edits = []
        for c, role, fault in zip(batch["conv_id"].tolist(), batch["role"], batch["fault"]):
            if c != conv:
                conv, costs = c, AT_END
            least = min(costs)  # differences decide; small numbers are looked up again more often
            costs, edit = best_edits(tuple(x - least for x in costs), role[:1], fault)
            edits.append(edit)
        yield batch.assign(edits=pd.Series(edits, index=batch.index, dtype="int16"))


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edited turns in order, from turns with the best edit per state."""
    conv, state = None, START

    def insertions(until: int | None = None) -> Iterator[tuple]:
        """Empty turns up to the end of a conversation, or while the best edit is to insert."""
        nonlocal state
        while AT_END[state] if until is None else EDITS[until >> 2 * state & 3] == "I":
            yield conv, None, None, None, None, "I", NEEDED[state], INSERT
            state = ONWARD[state]

    for batch in batches:
        rows = []
        for c, turn, role, text, fault, edits in batch.itertuples(index=False, name=None):
            if c != conv:
                rows += insertions()
                conv, state = c, START
            rows += insertions(edits)
            edit = EDITS[edits >> 2 * state & 3]
            cost, new = {"D": DELETE, "K": 0, "R": REROLE}[edit], None
            if edit != "D":
                cost += TRUNCATED * (fault == "truncated")
                new, state = (role, KEPT[role[:1]][state]) if edit == "K" else (NEEDED[state], ONWARD[state])
            rows.append((conv, turn, role, text, fault, edit, new, cost))
        yield _edited(rows)
    yield _edited(list(insertions()))


def _edited(rows: list[tuple]) -> pd.DataFrame:
    edited = pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text", "fault", "edit", "new_role", "cost"])
    return edited.astype({"turn": "Int64"})


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault`` and ``edit`` (D, I, K or R), in order of conversation and turn.

    ``turns`` has conv_id, turn, role and text. ``fault`` is blank, duplicate, truncated or NULL; ``new_role`` is the
    role after the edit, NULL if deleted. Inserted turns (I) have no number, role or text.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    said = [F.xxhash64("role", "text"), F.xxhash64("text", "role")]
    earlier = Window.partitionBy("conv_id", *said).orderBy(F.asc_nulls_first("turn"))
    core = F.btrim("text", F.lit(_SPACE))
    faulty = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier)).withColumn(
        "fault",
        F.when(core == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(core, -1, 1).isin(*".!?"), "truncated"),
    )
    order = ("turn", "role", "text", "copy")
    judged = faulty.sortWithinPartitions("conv_id", *[F.desc_nulls_last(c) for c in order]).select("conv_id", "turn", "role", "text", "fault", "copy")
    ahead = judged.mapInPandas(_look_ahead, f"{_TURNS}, copy int, edits short")
    # still in the same partition: only the order within it changes
    forwards = ahead.sortWithinPartitions("conv_id", *[F.asc_nulls_first(c) for c in order]).drop("copy")
    return forwards.mapInPandas(_follow, f"{_TURNS}, edit string, new_role string, cost long")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role and text of the repaired conversations, in order within each partition."""
    return edited_turns(turns).where("edit != 'D'").select("conv_id", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Summary:
    """What is known of one conversation so far."""

    COLUMNS = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )

    def __init__(self, conv_id: int):
        self.conv_id, self.lowest, self.last, self.numbers = conv_id, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.audit, self.repaired = bytearray(), None

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not pd.NA and turn != self.last:
                self.lowest = turn if self.lowest is None else self.lowest
                self.last, self.numbers = turn, self.numbers + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if edit != "D":
            if self.repaired is None:
                self.repaired = hashlib.sha256()
            else:
                self.repaired.update(b"\n")
            self.repaired.update(f"{new_role}:{text or ''}".encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        gaps = self.last - self.lowest + 1 - self.numbers if self.numbers else 0
        repaired = self.repaired or hashlib.sha256()
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), repaired.hexdigest()


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _Summary.COLUMNS.split(", ")]
    seen = None
    for batch in batches:
        done = []
        for conv, turn, *rest in zip(batch["conv_id"].tolist(), batch["turn"].astype("Int64"), *[batch[c] for c in batch.columns[2:]]):
            if seen is None or conv != seen.conv_id:
                if seen:
                    done.append(seen.row())
                seen = _Summary(conv)
            seen.add(turn, *rest)
        yield pd.DataFrame(done, columns=columns)
    if seen:
        yield pd.DataFrame([seen.row()], columns=columns)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and edits of its repair, and a hash of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each other.
    ``conversations`` (conv_id) may name further ones that have no turns.
    """
    # the edited turns of a conversation lie next to each other in one partition
    report = edited_turns(turns).mapInPandas(_summarise, _Summary.COLUMNS)
    if conversations is None:
        return report
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return everyone.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
