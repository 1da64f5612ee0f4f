"""Latest state per key, merges into keyed tables, and payload deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    drop_null_key: bool = True,
) -> DataFrame:
    """One row per ``key``: the ``values`` of the row that is greatest by ``order``.

    ``order`` is compared left to right (for example timestamp, then
    partition, then offset), so ties are broken deterministically. The pick
    is one ``max`` over a struct, which Spark pre-aggregates on the map side;
    a key that holds a large share of the rows is reduced inside each task
    before anything is shuffled.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    picked = df.groupBy(key).agg(best.alias("_best"))
    if drop_null_key:
        picked = picked.where(non_null_group(key, "_best"))
    return picked.select(key, *[F.col("_best").getField(c).alias(c) for c in [*order, *values]])


def non_null_group(key: str, aggregate: str) -> Column:
    """Keep groups whose ``key`` is not NULL, tested after the grouping.

    A filter on a grouping key alone is moved below the aggregate by the
    optimizer, where it would re-evaluate the key's expression (for a key
    parsed from JSON, a second parse of every payload). Reading an aggregate
    column in the same condition keeps the test after the grouping, where it
    costs one check per group.
    """
    return F.when(F.col(aggregate).isNotNull(), F.col(key).isNotNull()).otherwise(F.lit(False))


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` (one row per key) into ``target`` by ``key``.

    Target rows whose key is NULL or absent from the updates stay as they
    are, repeats included; every target row with an updated key is replaced
    by the single update row; new keys are added. Merging the same updates
    again gives the same rows.
    """
    cols = target.columns
    kept = target.join(updates.select(key), on=key, how="left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def payload_digest(value: Column) -> Column:
    """SHA-256 of the payload bytes; NULL payloads keep a NULL digest.

    Identical bytes give identical digests, so grouping and streaming state
    can use 32 bytes per payload instead of the payload itself.
    """
    return F.sha2(value, 256)


def dedup_identical_payloads(messages: DataFrame) -> DataFrame:
    """One row per distinct payload: the earliest copy and the number of copies.

    The kept copy has the earliest timestamp, then the lowest partition,
    then the lowest offset. NULL payloads form one group.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    grouped = messages.groupBy(payload_digest(F.col("value")).alias("_digest")).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"),
        "copies",
    )
