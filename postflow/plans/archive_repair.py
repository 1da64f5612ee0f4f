"""Checking the raw archive against the topic, and repairing it in place.

The archive that can be repaired is a table of payload texts in blocks of neighbouring offsets.
Only blocks with a fault are written again; a rerun on a sound archive writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.digests import differing_rows, row_digests
from postflow.sources import serving
from postflow.workspace import run_folder

#: Messages per block, the part of the archive that is rewritten as a whole.
BLOCK = 1 << 19

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("body", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("block", T.LongType()),
])


def archived_text(value: str) -> Column:
    """A payload as the archive holds it: as text, with damaged characters replaced."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def write_blocks(rows: DataFrame, path: str) -> None:
    """Write archived messages (partition, offset, body) in place of the blocks that they belong to."""
    blocked = rows.select("offset", "body", "partition", F.expr(f"offset div {BLOCK}").alias("block"))
    serving.replace_partitions(blocked.repartition("partition", "block"), path, ["partition", "block"])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """partition, offset and body of every archived message."""
    return serving.read_or_empty(spark, path, ARCHIVE_SCHEMA).select("partition", "offset", "body")


def repair_archive(messages: DataFrame, path: str) -> DataFrame:
    """Make the archive at ``path`` equal to the topic's ``messages``; return what was wrong.

    One row per message that was missing, changed or repeated: partition, offset and fault. Older
    messages that the topic no longer holds stay in the archive.
    """
    spark = messages.sparkSession
    run = run_folder(spark, "repair_archive")

    def keep(df: DataFrame, name: str) -> DataFrame:
        serving.replace_table(df, f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    payloads = messages.select("partition", "offset", archived_text("value").alias("body"))
    archive = read_blocks(spark, path)
    log, copy = keep(row_digests(payloads, "body"), "topic_digests"), keep(row_digests(archive, "body"), "archive_digests")
    faults = keep(differing_rows(log, copy, keep), "faults")
    if not faults.isEmpty():
        place = ["partition", "offset"]
        block = F.expr(f"offset div {BLOCK}")
        touched = faults.select("partition", block.alias("block")).distinct()
        sound = archive.withColumn("block", block).join(touched, ["partition", "block"], "left_semi").join(faults, place, "left_anti")
        again = payloads.join(faults, place, "left_semi")
        # blocks are read and replaced, so their new rows are stored first
        write_blocks(keep(sound.select(*place, "body").unionByName(again), "blocks"), path)
    return faults
