"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document first gets the whole
copies that its source's target allows; what remains of the target is filled by
a sample. Documents are ranked by their random odds divided by their odds of
inclusion (Pareto order sampling), and taken in that order while they fit into the
words that remain, so the size of the sample is fixed while probabilities
differ: longer documents, which carry more context, have higher odds. Where the next one
is too long for the words that remain, it is passed over and the sample goes on with
the documents that still fit, until none does or next to nothing remains.

The random number of a document comes from a hash of its id and text, so reruns
agree. No source is sorted in one task: ranks are counted in narrow bands, and
only the band in which a source's words run out is put in order.

Defined results: NULL and empty texts have size 0 and take 0 words; NULL is a
source of its own, ordered last; repeated rows share their random number, and as many of
them are taken as fit; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import broadcast_if_small, n_words, staged

#: Bands per unit of the rank's logarithm.
BANDS = 512
#: Share of the words to sample that may stay open where shorter documents would still fit.
NEGLIGIBLE = 1e-4


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
          keep_row: bool = False) -> DataFrame:
    """doc_id, source, size in words and a uniform random number ``u`` per document, and ``row`` if asked for."""
    u = (F.pmod(F.xxhash64(docs[doc_id], docs[text], F.lit("mix")), F.lit(2**52)) + 0.5) / float(2**52)
    return docs.select(
        docs[doc_id].alias("doc_id"), docs[source].alias("source"), n_words(docs[text]).alias("size"), u.alias("u"),
        *([F.struct("*").alias("row")] if keep_row else []),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Words wanted of each source: source, source_size, docs, target.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share all words by them. No target exceeds ``max_copies`` times its source;
    the excess goes to the others by weight. The windows run over one row per
    source, never over documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .withColumn("_n", F.row_number().over(order))
        .withColumn("_weight", weight)
        .withColumn("_cap", max_copies * F.col("source_size").cast("double"))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    )
    # Sources fill up in the order of cap per weight. The level at which the rest
    # share what is left is right at the first source that it does not fill.
    by_level = Window.orderBy("_full_at", "_n")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("_level", left / F.sum("_weight").over(after))
        .withColumn("_level", F.first(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")), True).over(everything))
        .select(
            "source", "source_size", "docs",
            F.least("_cap", F.coalesce("_level", F.lit(0.0)) * F.col("_weight")).alias("target"),
        )
    )


def _rank(size: Column, u: Column, left: Column, source_size: Column, docs: Column) -> Column:
    """Logarithm of random odds over odds of inclusion."""
    share = F.greatest(F.least(left / source_size, F.lit(1 - 1e-9)), F.lit(1e-9))
    longer = F.sqrt((size + 1) / (source_size / docs + 1))
    return F.log(u / (1 - u)) - F.log(share / (1 - share) * longer)


def _next_cut(sizes: DataFrame, unfilled: DataFrame) -> DataFrame:
    """Where each source's documents that still fit, taken in order of rank, exceed its ``gap``.

    Gives the ``_last`` rank taken whole, the words ``_open`` after it, and the repeated
    rows that are taken in ``part``: their random number and how many of them fit.
    """
    unfilled = broadcast_if_small(unfilled.withColumnRenamed("source", "_source"))
    fitting = (
        sizes.join(unfilled, sizes["source"].eqNullSafe(F.col("_source")))
        .withColumn("rank", _rank(F.col("size"), F.col("u"), F.col("_left"), F.col("source_size"), F.col("docs")))
        .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("rank") > F.col("after") + 1e-12))
        .select("_source", "size", "u", "gap", "rank", F.floor(F.col("rank") * BANDS).alias("band"))
    )
    so_far = Window.partitionBy("_source").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    band = F.struct("band", (F.col("until") - F.col("words")).alias("words"))
    last_band = (
        fitting.groupBy("_source", "band")
        .agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
        .withColumn("until", F.sum("words").over(so_far))
        .groupBy(F.col("_source").alias("_of"))
        .agg(F.coalesce(F.min_by(band, F.when(F.col("until") > F.col("gap"), F.col("band"))), F.max_by(band, "band")).alias("last"))
    )
    in_order = Window.partitionBy("_source").orderBy("rank")
    fits = F.col("until") <= F.col("gap")
    return (
        fitting.join(broadcast_if_small(last_band), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("band") == F.col("last.band")))
        .groupBy("_source", "rank", "u", "size")
        .agg(F.count("*").alias("n"), F.first("gap").alias("gap"), F.first("last.words").alias("before"))
        .withColumn("until", F.col("before") + F.sum(F.col("n") * F.col("size")).over(in_order))
        .groupBy("_source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("rank") - 1e-9).alias("_last"),
            (F.first("gap") - F.coalesce(F.max(F.when(fits, F.col("until"))), F.first("before"))).alias("_open"),
            F.min_by(F.struct("u", "size"), F.when(~fits, F.col("rank"))).alias("_next"),
        )
        .withColumn("_n", F.coalesce(F.floor(F.col("_open") / F.col("_next.size")), F.lit(0)))
        .select(
            "_source", "_last", (F.col("_open") - F.col("_n") * F.coalesce("_next.size", F.lit(0))).alias("_open"),
            F.when(F.col("_n") > 0, F.struct(F.col("_next.u").alias("u"), F.col("_n").alias("n"))).alias("part"),
        )
    )


def mix_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` copies for every document and what the sample takes.

    The sample takes the documents of each of the ``cuts``, which are ranks ``after`` one
    and up to another of documents no longer than a ``gap``, and ``n`` rows of each of the ``parts``.

    ``sizes`` and ``targets`` are read more than once; stage them first.
    """
    plan = (
        targets.withColumn(
            "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
        )
        .withColumn("_left", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("gap", F.col("_left"))
        .withColumn("after", F.lit(float("-inf")))
        .withColumn("cuts", F.array().cast("array<struct<after:double,last:double,gap:double>>"))
        .withColumn("parts", F.array().cast("array<struct<u:double,n:bigint>>"))
    )
    while True:
        unfilled = plan.where((F.col("gap") >= 1) & (F.col("gap") > NEGLIGIBLE * F.col("_left")))
        cut = staged(_next_cut(sizes, unfilled.select("source", "source_size", "docs", "_left", "gap", "after")), "mix_cuts")
        if cut.isEmpty():
            return plan.drop("gap", "after")
        taken = F.struct("after", F.col("_last").alias("last"), "gap")
        plan = staged(
            plan.join(broadcast_if_small(cut), plan["source"].eqNullSafe(cut["_source"]), "left").select(
                *targets.columns, "whole", "_left",
                F.coalesce("_open", F.lit(0.0)).alias("gap"),
                F.coalesce("_last", "after").alias("after"),
                F.when(F.col("_last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(taken))).alias("cuts"),
                F.when(F.col("part").isNull(), F.col("parts")).otherwise(F.concat("parts", F.array("part"))).alias("parts"),
            ),
            "mix_plan",
        )


def copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``sizes`` with its source's figures and the ``copies`` that the mix takes of each document."""
    plan = plan.withColumnRenamed("source", "_source")
    rank = _rank(F.col("size"), F.col("u"), F.col("_left"), F.col("source_size"), F.col("docs"))
    in_cut = lambda c: (F.col("size") <= c["gap"]) & (F.col("_rank") > c["after"] + 1e-12) & (F.col("_rank") <= c["last"] + 1e-12)
    sampled = (F.col("size") > 0) & F.exists("cuts", in_cut)
    some = F.get(F.filter("parts", lambda p: p["u"] == F.col("u")), F.lit(0))["n"]
    found = (
        sizes.join(broadcast_if_small(plan), sizes["source"].eqNullSafe(F.col("_source")))
        .withColumn("_rank", F.when(F.col("_left") >= 1, rank))
        .withColumn("copies", (F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int"))
        .withColumn("_some", some)
        .drop("_source", "_left", "_rank", "cuts", "parts", "whole", "docs")
    )
    if not plan.where(F.size("parts") > 0).isEmpty():
        rest = found.where("_some is null")
        found = rest.unionByName(_one_more(found.where("_some is not null")).select(rest.columns))
    return found.drop("_some", "u")


def _one_more(repeated: DataFrame) -> DataFrame:
    """``repeated`` with one more copy for ``_some`` rows of each ``source`` and ``u``.

    Rows are counted off in the tasks that wrote them, so that no task gets all repeats of a document.
    """
    repeated = staged(repeated.withColumn("_task", F.spark_partition_id()), "mix_repeated")
    earlier = Window.partitionBy("source", "u").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (
        repeated.groupBy("source", "u", "_task").agg(F.count("*").alias("n"), F.first("_some").alias("some"))
        .select(
            F.col("source").alias("_of"), F.col("u").alias("_u"), F.col("_task").alias("_in"),
            (F.col("some") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("_wanted"),
        )
    )
    same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("u") == F.col("_u")) & (F.col("_task") == F.col("_in"))
    nth = F.row_number().over(Window.partitionBy("source", "u", "_task").orderBy(F.lit(0)))
    return (
        repeated.withColumn("_nth", nth)
        .join(broadcast_if_small(wanted), same)
        .withColumn("copies", F.col("copies") + (F.col("_nth") <= F.col("_wanted")).cast("int"))
    )


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them, columns unchanged."""
    sizes = staged(sized(docs, doc_id, text, source), "mix_sizes")
    plan = mix_plan(sizes, staged(source_targets(sizes, weights, max_copies), "mix_targets"))
    taken = copies(sized(docs, doc_id, text, source, keep_row=True), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
