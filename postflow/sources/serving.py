"""Writing serving tables.

* ``replace_table``: the whole table is rewritten (full refresh).
* ``replace_partitions``: only the partitions present in the new rows are
  rewritten (a rerun of a daily window replaces that window).
* ``write_batch``: one micro-batch is written under its batch id, replacing
  an earlier attempt of the same batch, so a replayed batch never adds a
  second copy.
* ``read_latest_batches``: the current table of a stream that writes only
  changed groups per batch.
* ``append_jdbc``: rows are appended to a relational table over JDBC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def replace_table(
    df: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace the table at ``path`` (or the one named by ``options``) with ``df``.

    Connectors that address tables by options, such as Cassandra
    (``keyspace``, ``table``, ``confirm.truncate``), take no path. The
    source must not be the same table: a job cannot overwrite what it is
    reading.
    """
    writer = df.write.format(fmt).options(**(options or {})).mode("overwrite")
    if path is None:
        writer.save()
    else:
        writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Rewrite only the partitions ``df`` has rows for; other partitions stay."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or one without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch``, without the batch column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).drop(BATCH_COLUMN)


def read_latest_batches(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Fold a table of per-batch changes: for each key, its row from the latest batch.

    Streaming jobs in update mode write only the groups a micro-batch
    changed, under that batch's id; this gives the current table. The fold is
    one partial aggregate per key.
    """
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in (*keys, BATCH_COLUMN)]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])


def read_latest_or_empty(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """``read_latest_batches``, or no rows if no batch was ever written."""
    try:
        return read_latest_batches(spark, path, keys)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def compact_batches(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> DataFrame:
    """Write the folded current table of a per-batch change table to ``target``.

    Run it from time to time (to a new location, then point readers at it)
    so that reads no longer fold the whole history of batches.
    """
    replace_table(read_latest_batches(spark, path, keys), target)
    return spark.read.parquet(target)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC (driver, user, password in ``properties``).

    JDBC appends are at-least-once: a replayed micro-batch is inserted again
    unless the table has a key that rejects it.
    """
    df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {})).mode("append").save()
