"""Order-dependent operators that stay parallel under skew.

Numbering rows in order, or comparing a row with everything before it, is
usually written as a window over the whole ordered key. That puts a whole
key (for example one topic partition holding a third of the messages) into
one task. Here the order is cut into blocks of at most ``block_size``
consecutive values of an integral column:

1. a small per-block summary (row count, maximum) is aggregated,
2. a window over that small table gives each block the summary of all
   earlier blocks,
3. a window inside each block handles the rows before a row in its block,
4. the two parts are combined after a join on the block key.

A block holds at most ``block_size`` rows when the integral column is
unique within its key, so no task sees more than that, whatever the skew.
The block table has one row per block, so it stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20

_BLOCK = "_block"


def _with_block(df: DataFrame, tail: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.floor(F.col(tail) / F.lit(block_size)).cast("bigint"))


def number_rows(
    df: DataFrame,
    *,
    tail: str,
    scope: Sequence[str] = (),
    lead: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    out: str = "n",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the 0-based, gapless position of each row.

    Rows are ordered by ``lead`` columns, then the integral ``tail`` column,
    then ``tiebreak`` columns; numbering restarts for each value of the
    ``scope`` columns (an empty scope numbers the whole DataFrame).
    """
    blocked = _with_block(df, tail, block_size)
    block_key = [*scope, *lead, _BLOCK]
    counts = blocked.groupBy(*block_key).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*scope).orderBy(*lead, _BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = counts.select(
        *block_key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_base")
    )
    inside = Window.partitionBy(*block_key).orderBy(tail, *tiebreak)
    ranked = blocked.withColumn("_in_block", F.row_number().over(inside) - 1)
    joined = ranked.join(bases, on=block_key, how="inner")
    return joined.withColumn(out, (F.col("_base") + F.col("_in_block")).cast("bigint")).drop(
        _BLOCK, "_base", "_in_block"
    )


def max_before(
    df: DataFrame,
    *,
    value: str,
    tail: str,
    scope: Sequence[str] = (),
    out: str = "max_before",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same scope with a lower ``tail``.

    NULL for the first row of a scope. Rows with an equal ``tail`` do not see
    each other.
    """
    blocked = _with_block(df, tail, block_size)
    block_key = [*scope, _BLOCK]
    maxima = blocked.groupBy(*block_key).agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.partitionBy(*scope).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = maxima.select(*block_key, F.max("_block_max").over(earlier_blocks).alias("_prefix"))
    earlier_rows = Window.partitionBy(*block_key).orderBy(tail).rangeBetween(
        Window.unboundedPreceding, -1
    )
    inside = blocked.withColumn("_inside", F.max(value).over(earlier_rows))
    joined = inside.join(prefix, on=block_key, how="inner")
    return joined.withColumn(out, F.greatest("_prefix", "_inside")).drop(
        _BLOCK, "_prefix", "_inside"
    )
