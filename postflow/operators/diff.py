"""Comparisons between two versions or two paths of the serving data.

Both are written as one union followed by grouping, which needs no join:
each side's rows are tagged, counted per key, and compared per key. The
first grouping is on the whole row, so a post with many distinct rows is
spread over tasks, and partial aggregation shrinks repeats before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.state import non_null_group
from postflow.schemas import SERVING_COLUMNS


def refresh_diff(old: DataFrame, new: DataFrame, key: str = "unique_id") -> DataFrame:
    """Per non-NULL key: rows on each side and ``added``/``removed``/``same``/``changed``.

    ``same`` means the multisets of whole rows with that key are equal (NULL
    equals NULL).
    """
    row = F.struct(*[F.col(c) for c in SERVING_COLUMNS]).alias("_row")

    def tagged(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.col(key).alias("_key"), row, F.lit(side).alias("_side"))

    both = tagged(old, 0).unionByName(tagged(new, 1))
    per_row = both.groupBy("_key", "_row").agg(
        F.count(F.when(F.col("_side") == 0, F.lit(1))).alias("_old"),
        F.count(F.when(F.col("_side") == 1, F.lit(1))).alias("_new"),
    )
    per_key = per_row.groupBy("_key").agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.max((F.col("_old") != F.col("_new")).cast("int")).alias("_differs"),
    )
    per_key = per_key.where(non_null_group("_key", "old_rows"))
    status = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("_differs") == 1, "changed")
        .otherwise("same")
    )
    return per_key.select(
        F.col("_key").alias(key),
        status.alias("status"),
        F.col("old_rows").cast("bigint").alias("old_rows"),
        F.col("new_rows").cast("bigint").alias("new_rows"),
    )


def count_mismatch(batch: DataFrame, stream: DataFrame, key: str = "unique_id") -> DataFrame:
    """Per non-NULL key whose row counts differ: rows on the batch and stream side."""
    both = batch.select(key, F.lit(0).alias("_side")).unionByName(stream.select(key, F.lit(1).alias("_side")))
    counted = both.groupBy(key).agg(
        F.count(F.when(F.col("_side") == 0, F.lit(1))).alias("batch_rows"),
        F.count(F.when(F.col("_side") == 1, F.lit(1))).alias("stream_rows"),
    )
    differs = F.when(F.col("batch_rows") != F.col("stream_rows"), F.col(key).isNotNull()).otherwise(F.lit(False))
    return counted.where(differs)
