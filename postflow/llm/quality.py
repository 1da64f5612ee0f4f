"""Quality rules judged per document and per host.

Every document is measured over its whole text and held against simple rules.
How often the rules fail on a host says more about its next document than that
document alone, so failures are aggregated by host and each host's rate is shrunk
towards the rate of all hosts with a beta prior fitted to them. Documents that fail a
rule are rejected, but where only the softer ones fail (symbols, repeated lines) they
stay if their host's rate is far below the usual one. Hosts whose shrunk rate is too
high are rejected with all their documents.

Defined results: a NULL or empty text has no words and fails; documents
without a host (NULL) are judged on their own; repeated rows count as often as
they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import broadcast_if_small, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES_PER_WORD = 0.05
#: A host is rejected when its shrunk failure rate reaches this.
MAX_HOST_RATE = 0.6
#: A host is trusted when its shrunk failure rate is at most this share of the rate of all documents.
TRUSTED_SHARE = 0.25

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def _measure(text: str | None) -> tuple[int, int, int, int, int]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def text_measures(text: Column) -> Column:
    """A struct of words, their characters, symbols, repeated lines and words in repeated windows.

    It is declared nondeterministic so that Spark measures a text once, not again for every filter on its measures.
    """

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return of.asNondeterministic()(text)


def rules(m: Column) -> dict[str, Column]:
    """Whether each rule fails, by its name."""
    return {
        "too_short": m["n_words"] < MIN_WORDS,
        "repeated_words": 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
        "symbols": m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"],
        "duplicate_lines": m["n_dup_lines"] > MAX_DUPLICATE_LINES_PER_WORD * m["n_words"],
    }


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return rules(m)["too_short"] | rules(m)["repeated_words"]


def rule_failed(m: Column) -> Column:
    """Whether any rule fails, the softer ones that a trusted host outweighs included."""
    return reduce(Column.__or__, rules(m).values())


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is rejected or trusted.

    ``measured`` has the columns ``host`` and ``m`` (the measures). The beta
    prior comes from the mean and variance of the hosts' rates (method of
    moments), less the variance that counting alone explains.
    """
    hosts = (
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("docs"), F.sum(rule_failed(F.col("m")).cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("docs")
    fit = hosts.agg(
        F.sum("failures").alias("failures"),
        F.sum("docs").alias("docs"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("docs")).alias("per_doc"),
    ).first()
    mean = (fit["failures"] or 0) / fit["docs"] if fit["docs"] else 0.0
    noise = mean * (1 - mean) * (fit["per_doc"] or 0.0)
    between = max((fit["variance"] or 0.0) - noise, 1e-4)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    return (
        hosts.withColumn("rate", shrunk)
        .withColumn("rejected", shrunk >= max_rate)
        .withColumn("trusted", ~F.col("rejected") & (shrunk <= TRUSTED_SHARE * mean))
    )


def judge(measured: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    Only hosts that change a verdict are joined back: rejected ones, and trusted ones with
    failures. They are broadcast when counted to be few.
    """
    decisive = broadcast_if_small(
        verdicts.where("rejected or (trusted and failures > 0)").select("host", F.col("trusted").alias("_trusted"))
    )
    passed = ~rule_failed(F.col("m")) & F.coalesce("_trusted", F.lit(True))
    return (
        measured.join(decisive, "host", "left")
        .withColumn("base_failed", base_failed(F.col("m")))
        .withColumn("kept", ~F.col("base_failed") & (passed | F.coalesce("_trusted", F.lit(False))))
        .drop("_trusted")
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    measured = docs.select(F.struct("*").alias("row"), docs[host].alias("host"), text_measures(docs[text]).alias("m"))
    verdicts = host_verdicts(staged(measured.select("host", "m"), "quality_measures"))
    return judge(measured, verdicts).where("kept").select("row.*")
