"""As-of joins: for each event, the version of its key that was current at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds per block. Each block of a key is ordered by itself, so a key with a large share of the rows is spread over time.
BLOCK_SECONDS = 3_600


def current_version(
    events: DataFrame, versions: DataFrame, key: str, *, at: str, since: str, order: Sequence[str], values: Sequence[str], out: str = "current",
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """``events`` with ``out``, a struct of ``since`` and ``values`` of the key's latest version at or before ``at``.

    Versions with equal times are compared by ``order``, the greatest counts. ``out`` is NULL for events whose key has no
    version yet or is NULL.

    The latest version inside each block of time comes from a window over the block; what was
    current when a block began comes from a window over one row per block.
    """
    version, event = F.struct(since, *order, *values), F.struct(*events.columns)
    both = (
        versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), version.alias("_version"))
        .unionByName(events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), event.alias("_event")), allowMissingColumns=True)
        .where("_key is not null")
        .withColumn("_block", F.floor(F.unix_micros("_at") / (block_seconds * 1_000_000)))
    )
    in_block = Window.partitionBy("_key", "_block").orderBy("_at", F.col("_event").isNotNull(), "_version")
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = both.groupBy("_key", "_block").agg(F.max("_version").alias("_latest")).select(
        "_key", "_block", F.last("_latest", ignorenulls=True).over(earlier).alias("_before")
    )
    inside = both.withColumn("_inside", F.last("_version", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    found = inside.where("_event is not null").join(begins, ["_key", "_block"])
    current = F.coalesce("_inside", "_before")
    picked = F.when(current.isNotNull(), F.struct(*[current.getField(c).alias(c) for c in (since, *values)])).alias(out)
    matched = found.select("_event.*", picked)
    return matched.unionByName(events.where(F.col(key).isNull()).select("*", F.lit(None).cast(matched.schema[out].dataType).alias(out)))

