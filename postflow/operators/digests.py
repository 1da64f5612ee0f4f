"""Finding where a copy of a log differs from the log, by digests of offset ranges.

Each row is reduced to a hash. The hashes of a range of offsets are combined into one digest, and
so are larger ranges, like the levels of a hash tree. Two logs are compared from the top: only
inside ranges whose digests differ are smaller ones compared, and rows last. Ranges are
combined where the rows are read, so a log of which little differs is compared without moving its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets per range, from the top of the tree down.
WIDTHS = (1 << 20, 1 << 13, 1 << 6)

FAULTS = ("missing", "changed", "repeated")


def row_digests(rows: DataFrame, value: str) -> DataFrame:
    """partition, offset and a hash of ``value``, NULL being a value of its own."""
    return rows.select("partition", "offset", F.xxhash64("partition", "offset", value, F.col(value).isNull()).alias("digest"))


def range_digests(rows: DataFrame, width: int) -> DataFrame:
    """Rows and combined digest of each range of ``width`` offsets."""
    return rows.groupBy("partition", F.expr(f"offset div {width}").alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("digest").alias("digest")
    )


def differing_rows(
    log: DataFrame, copy: DataFrame, keep: Callable[[DataFrame, str], DataFrame], widths: Sequence[int] = WIDTHS
) -> DataFrame:
    """partition, offset and fault of the rows of ``log`` that ``copy`` lacks, holds changed or holds more than once.

    Both have what ``row_digests`` gives. ``keep`` stores an intermediate table under a name and
    returns it. Rows that only the copy has (the log may have forgotten them) are no faults.
    """
    for width in widths:
        copied = range_digests(copy, width).withColumnsRenamed({"rows": "copied_rows", "digest": "copied_digest"})
        same = F.col("rows").eqNullSafe(F.col("copied_rows")) & F.col("digest").eqNullSafe(F.col("copied_digest"))
        unequal = range_digests(log, width).join(copied, ["partition", "range"], "left").where(~same).select("partition", "range")
        unequal = keep(unequal, f"ranges_{width}")
        log, copy = (
            side.withColumn("range", F.expr(f"offset div {width}")).join(unequal, ["partition", "range"], "left_semi").drop("range")
            for side in (log, copy)
        )
    copies = copy.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"), F.collect_set("digest").alias("digests"))
    missing, changed, repeated = FAULTS
    fault = F.when(F.col("copies").isNull(), missing).when(~F.array_contains("digests", F.col("digest")), changed).when(F.col("copies") > 1, repeated)
    return log.join(copies, ["partition", "offset"], "left").select("partition", "offset", fault.alias("fault")).where("fault is not null")
