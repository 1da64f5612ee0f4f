"""Trie and repair of conversations against plain versions, on small chats made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from postflow.llm import turn_repair, turn_trie

#: Extra columns have names that the operators might use themselves.
SCHEMA = "conv_id long, turn long, role string, text string, depth long, words long, copy int, fault string"
TEXTS = ["One two.", "One two.", "Cut off", "", " \n", "Why?", "A b c d!", None]


def made_turns():
    rng = random.Random(12)
    rows = []
    for c in range(-1, 60):
        turns = [(i if rng.random() < 0.9 else None, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(TEXTS))
                 for i in range(rng.choice([1, 2, 3, 5, 8]))]
        if c % 3 == 0 and rows:
            turns = [r[1:4] for r in rows if r[0] == c - 1] + turns[:1]
        rows += [(c, *t, 1, 2, 3, "x") for t in turns]
    rows += [(70, i, ("user", "assistant")[i % 2], f"Turn {i % 900}.", 1, 2, 3, "x") for i in range(2500)]
    rows += [(71, i, ("user", "assistant")[i % 2], f"Turn {i % 900}.", 1, 2, 3, "x") for i in range(2300)]
    return rows + [rows[5], rows[5], (None, 1, "user", "Lost.", 1, 2, 3, "x")]


ROWS = made_turns()
words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def in_order(rows, key=lambda r: r):
    held = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(v, key=key) for c, v in held.items()}


def plain_trie(conversations):
    """Every node by its sequence of turns, named by hashes of hashes."""
    members, parent, depth = defaultdict(list), {(): None}, {(): 0}
    for c in sorted(conversations):
        node = ()
        members[node].append(c)
        for turn in conversations[c]:
            above, node = node, (hashlib.sha256(repr((node, turn)).encode()).hexdigest(), turn)
            parent[node], depth[node] = above, depth[above] + 1
            members[node].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(depth, key=depth.get, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(words(node[1][1])) if node else 0
        if node:
            children[parent[node]] += 1
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
    ends = lambda n: ",".join(str(c) for c in members[n] if len(conversations[c]) == depth[n])
    return sorted(
        (members[n][0], depth[n], members[parent[n]][0] if n else -10, len(members[n]), children[n], leaves[n], saved[n],
         hashlib.sha256(ends(n).encode()).hexdigest()) for n in depth
    )


def nodes(df):
    return sorted((r[0], r[1], -10 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_trie_equals_a_plain_one(spark, turns, monkeypatch):
    # turns without a number, or with the same one, have no stated order: only numbered ones are compared
    numbered = turns.where("turn is not null and conv_id is not null").dropDuplicates(["conv_id", "turn"])
    conversations = {c: [t[2:] for t in v] for c, v in in_order(numbered.collect()).items()}
    idle = spark.createDataFrame([(500,), (501,), (70,), (None,)], "conv_id long")
    expected = plain_trie(conversations | {500: [], 501: []})
    numbered = spark.createDataFrame(numbered.collect(), SCHEMA)
    assert nodes(turn_trie.prefix_trie(numbered, idle)) == expected
    monkeypatch.setattr(turn_trie, "BLOCK", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # conversations reach over several shards
    try:
        assert nodes(turn_trie.prefix_trie(numbered, idle)) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_trie_of_odd_rows(turns):
    found = turn_trie.prefix_trie(turns).collect()
    root = next(r for r in found if r.depth == 0)
    assert (root.conv_id, root.n_convs, root.parent_conv_id) == (-1, len({r[0] for r in ROWS} - {None}), None)
    assert sum(r.depth for r in found if r.n_children == 0) >= 2500
    assert turn_trie.prefix_trie(turns.where("false")).count() == 0


def plain_repair(turns):
    """(cost, edits, repaired turns) by comparing whole edit sequences."""
    following = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    needed = {"u": "user", "a": "assistant"}
    faults, seen = [], set()
    for turn in turns:
        w = words(turn[1])
        faults.append("blank" if not w else "duplicate" if turn in seen else "truncated" if w[-1][-1] not in ".!?" else None)
        seen.add(turn)
    best = {"": (0, "", ()), "a": (0, "", ())}
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            (role, text), fault, after, best = turns[i], faults[i], best, {}
            extra = 3 * (fault == "truncated")
            for state, onward in following.items():
                choices = [(after[state][0] + 4, "D" + after[state][1], after[state][2])]
                if fault in (None, "truncated"):
                    for initial, to in onward.items():
                        cost, edits, rest = after[to]
                        if role[:1] == initial:
                            choices.append((cost + extra, "K" + edits, (f"{role}:{text}", *rest)))
                        if initial in needed:
                            choices.append((cost + 3 + extra, "R" + edits, (f"{needed[initial]}:{text}", *rest)))
                best[state] = min(choices)
        for _ in range(4):
            for state, onward in following.items():
                for initial in onward.keys() & needed.keys():
                    if initial in best:
                        cost, edits, rest = best[initial]
                        inserted = (cost + 3, "I" + edits, (f"{needed[initial]}:", *rest))
                        best[state] = min(best.get(state, inserted), inserted)
    return (*best[""], faults)


def test_repair_equals_a_search_of_all_edits(spark, turns):
    short = turns.where("conv_id < 70")
    idle = spark.createDataFrame([(500,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(short, idle.unionByName(short.select("conv_id"))).collect()}
    conversations = in_order(r for r in ROWS if r[0] is None or r[0] < 70)
    assert found.keys() == conversations.keys() | {500}
    for c, rows in conversations.items():
        cost, edits, repaired, faults = plain_repair([r[2:] for r in rows])
        r, numbers = found[c], {n for known, n, *_ in rows if known}
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    assert tuple(found[500]) == (500, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair_report(turns.where("false")).count() == 0


def test_a_long_conversation_is_repaired_over_many_batches(spark, turns):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        repaired = turn_repair.repaired_turns(turns.where("conv_id = 70")).collect()
        report = turn_repair.repair_report(turns.where("conv_id = 70")).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.text for r in repaired] == [f"Turn {i}." for i in range(900)]
    assert (report.cost, report.duplicate, report.audit) == (4 * 1600, 1600, "K" * 900 + "D" * 1600)
