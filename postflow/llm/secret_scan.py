"""Secret scan with a trigram inverted index.

Every rule is a regular expression. From each one, a Boolean query over trigrams is
derived: three-character strings that any match must contain. The postings of these
trigrams (which documents contain them) are intersected per rule, and only the
documents left are searched with the expression. Rules without a mandatory trigram,
such as runs of hexadecimal digits, are searched in every document.

Runs on Spark's built-in functions alone.

Defined results: a NULL text is searched like an empty one; repeated rows give equal
results; an empty table gives an empty result. Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import broadcast_if_small, staged

#: Alternatives followed per expression before an element counts as unknown.
MOST_ALTERNATIVES = 64
UNKNOWN = "\0"
#: Matches whose lengths are added up together.
RUN = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def _outlines(parsed) -> set[str]:
    """Lower-case outlines of an expression's matches, with UNKNOWN where anything may stand."""
    c = re._constants
    outlines = {""}
    for kind, value in parsed:
        if kind is c.LITERAL:
            part = {chr(value).lower()}
        elif kind is c.IN and all(k is c.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is c.SUBPATTERN:
            part = _outlines(value[3])
        elif kind is c.BRANCH:
            part = set().union(*map(_outlines, value[1]))
        elif kind in (c.MAX_REPEAT, c.MIN_REPEAT):
            least, most, inner = value
            once = _outlines(inner)
            if least == 0:
                part = once | {""} if most == 1 else {UNKNOWN}
            elif least == most and len(once) == 1:
                part = {once.pop() * least}
            else:
                part = {o + UNKNOWN for o in once}
        elif kind is c.AT:
            part = {""}
        else:
            part = {UNKNOWN}
        if len(outlines) * len(part) > MOST_ALTERNATIVES:
            part = {UNKNOWN}
        outlines = {a + b for a in outlines for b in part}
    return outlines


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of trigrams of which a match contains all of at least one.

    Trigrams are in lower case. The list is empty if some match needs no trigram.
    """
    alternatives = [
        {run[i : i + 3] for run in outline.split(UNKNOWN) for i in range(len(run) - 2)}
        for outline in sorted(_outlines(re._parser.parse(pattern)))
    ]
    if not all(alternatives):
        return []
    return [a for i, a in enumerate(alternatives) if not any(b < a or b == a and j < i for j, b in enumerate(alternatives))]


def postings(keyed: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: one row per trigram (its place in ``trigrams``) and document containing it."""
    lower = F.lower("text")
    held = F.array_compact(F.array(*[F.when(lower.contains(t), F.lit(i)) for i, t in enumerate(trigrams)]))
    return keyed.select("key", F.explode(held).alias("trigram"))


def candidates(keyed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """key and the names of the ``rules`` whose trigram query the document satisfies."""
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    terms = [
        (trigrams.index(t), name, i, len(alternative))
        for name, query in queries.items() for i, alternative in enumerate(query) for t in alternative
    ]
    wanted = keyed.sparkSession.createDataFrame(terms, "trigram int, rule string, alternative int, needed int")
    return (
        postings(keyed, trigrams).join(F.broadcast(wanted), "trigram")
        .groupBy("key", "rule", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = needed")
        .groupBy("key").agg(F.collect_set("rule").alias("rules"))
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of the rule's leftmost non-overlapping matches.

    What lies between matches comes from splitting the text at them; adding up
    lengths gives the positions. Every step of an aggregate copies what it has gathered, so
    lengths are added up within runs of matches first, and the runs are then moved to their places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(seen: Column, x: Column) -> Column:
        start = seen["length"] + x["gap"]
        end = start + F.coalesce(x["whole"], F.lit(0))
        longer = F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("length"), F.when(x["secret"] >= rule.min_length, longer).otherwise(seen["spans"]).alias("spans"))

    def in_runs(found: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(found), F.lit(RUN))
        return F.transform(first, lambda i: F.aggregate(F.slice(found, i, F.lit(RUN)), F.struct(F.lit(0).alias("length"), none.alias("spans")), add))

    def in_text(runs: Column) -> Column:
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda seen, run: F.concat(seen, F.array(F.element_at(seen, -1) + run["length"])))
        span = lambda s, at: F.struct(
            (s["start"] + at).alias("start"), F.lit(order).alias("order"), F.lit(rule.name).alias("kind"), (s["end"] + at).alias("end")
        )
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), lambda run, at: F.transform(run["spans"], lambda s: span(s, at))))

    return _with(_with(found, in_runs), in_text)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and ``spans``, an array of (start, order, kind, end), for every row of ``docs``."""
    whole = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(docs[doc_id].alias("doc_id"), whole.alias("text"), F.xxhash64(docs[doc_id], docs[text]).alias("key"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    likely = staged(candidates(keyed, indexed), "secret_candidates")
    searched = keyed.join(broadcast_if_small(likely), "key", "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        if rule in indexed:
            worth = F.array_contains("rules", rule.name)
        else:  # no match is shorter than its least length, which is quick to look for
            worth = F.col("text").rlike(f"(?:{rule.pattern.removesuffix('+')}){{{rule.min_length}}}" if rule.pattern.endswith("]+") and rule.pattern.startswith("[") else rule.pattern)
        found.append(F.when(worth, matches(F.col("text"), rule, order)).otherwise(none))
    return searched.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
