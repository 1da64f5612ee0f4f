"""The corpus operators applied to whole tables of a folder.

Each job takes a Spark session and the folder that holds the tables, and returns its
result for every row.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import ann, html_text, mixing, packing, pii, quality, quality_model, repeats, secret_scan, simhash, toxicity
from postflow.llm.common import staged
from postflow.sources.tables import read_table

#: Key of the pseudonyms unless the session names another one.
PII_KEY_CONF = "spark.postflow.pii.key"
PII_KEY = "postflow"

#: Documents of at least this probability of good quality count as good.
GOOD_QUALITY = 0.3


def pii_key(spark: SparkSession) -> str:
    """The session's key of the pseudonyms; without one, a public key and a warning."""
    key = spark.conf.get(PII_KEY_CONF, None)
    if key is None:
        warnings.warn(f"{PII_KEY_CONF} is not set: pseudonyms made with the public default key can be reversed", stacklevel=2)
    return key or PII_KEY


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 by source takes."""
    sizes = staged(mixing.sized(read_table(spark, folder, "documents")), "mix_sizes")
    targets = staged(mixing.source_targets(sizes), "mix_targets")
    mixed = mixing.copies(sizes, mixing.mix_plan(sizes, targets))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by basic kind, a digest of the basic spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.spelled(base), 256).alias("base_sha256"), secret_scan.spelled(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings of 400 bytes that occur elsewhere."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    # a repeat may end within a character, whose other bytes are then replaced
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it is in."""
    docs = read_table(spark, folder, "documents")
    prints = staged(docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("fp")), "simhash_prints")
    return simhash.components(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def held_out() -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    index = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.scored(F.col("text"), index, spark).alias("r"))
    return scored.select(
        "doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.evidence"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return ann.nearest(vectors, F.col("vec_id") % 100 == 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, its host's record included."""
    docs = read_table(spark, folder, "documents")
    measured = staged(
        docs.select("doc_id", F.col("source").alias("host"), quality.text_measures(F.col("text")).alias("m")), "quality_measures"
    )
    return quality.judge(measured, quality.host_verdicts(measured)).select("doc_id", "m.*", "base_failed", "kept", "host")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    weights = quality_model.fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.scored(F.col("text"), weights, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def host_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per host of the web pages: pages, failures of each quality rule, and the shrunk failure rate that may reject the host.

    The rules judge the pages' main texts. Pages without a host in their address count under NULL, which has no rate.
    """
    pages = read_table(spark, folder, "pages")
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    measured = staged(pages.select(host.alias("host"), quality.text_measures(html_text.extracted(F.col("html"))).alias("m")), "page_measures")
    failures = measured.groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count_if(failed).alias(f"failed_{rule}") for rule, failed in quality.rules(F.col("m")).items()]
    )
    verdicts = quality.host_verdicts(measured).select("host", F.col("failures").alias("failed_pages"), "rate", "rejected", "trusted")
    return failures.join(verdicts, "host", "left")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and addresses."""
    docs = read_table(spark, folder, "documents")
    replaced = docs.select("doc_id", pii.pseudonymised(F.col("text"), pii_key(spark)).alias("r"))
    return replaced.select("doc_id", "r.text", F.col("r.n").alias("n_replaced"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in the training sequences."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "length", "sequence_id", "capacity", "start")
