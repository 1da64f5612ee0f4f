"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import run_folder

#: A word is a run of characters other than space, tab, newline, vertical tab,
#: form feed and carriage return. ``bytes.split()`` splits at the same six.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables up to this many (narrow) rows are broadcast after they were counted.
BROADCAST_ROWS = 100_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts lineage like a checkpoint, survives lost executors, and stops later
    steps from computing ``df`` again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``rows`` rows, else as it is.

    A row with an array counts by its ``weight``, the array's size.
    """
    total = df.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return F.broadcast(df) if total <= rows else df


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def meet_in_blocks(df: DataFrame, group_rows: Column, member: Column, block_rows: int) -> DataFrame:
    """Deal the members of large groups into tasks in which every two of them still meet.

    ``group_rows`` is the size of a row's group. A group of more than
    ``block_rows`` rows is cut into blocks by the hash ``member``, and a row is
    sent to one task per pair of blocks that includes its own. The columns
    ``block_a`` and ``block_b`` name the pair; small groups have one pair only.
    """
    blocks = F.ceil(group_rows / F.lit(block_rows)).cast("int")
    return (
        df.withColumn("_blocks", F.greatest(blocks, F.lit(1)))
        .withColumn("_own", F.pmod(member, F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("block_a", F.least("_own", "_other"))
        .withColumn("block_b", F.greatest("_own", "_other"))
        .drop("_blocks", "_own", "_other")
    )
