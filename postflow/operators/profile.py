"""Feature aggregates and data-quality profiles over cleaned records.

All of these are single ``groupBy`` aggregations whose functions Spark
combines partially on the map side, so a category or post holding a large
share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.counts import expand_count_compat, expand_count_exact
from postflow.functions.payload import parse_payload_struct, payload_text
from postflow.schemas import CONTRACT_FIELDS, SERVING_COLUMNS


def category_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per category; NULL is a group, repeats count."""
    return cleaned.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def max_followers(cleaned: DataFrame) -> DataFrame:
    """Largest follower count; one row, NULL when there is none."""
    return cleaned.agg(F.max("follower_count").alias("max_follower_count"))


def category_summary(cleaned: DataFrame) -> DataFrame:
    """Rows and largest follower count per category."""
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"), F.max("follower_count").alias("max_follower_count")
    )


def distinct_posts_per_category(cleaned: DataFrame) -> DataFrame:
    """Rows and exact number of distinct non-NULL posts per category."""
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("posts")
    )


def approx_distinct_posts_per_category(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL posts per category.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    within a few percent while each group's sketch stays a few kilobytes.
    Below the sketch's sparse threshold small groups are counted exactly.
    """
    return cleaned.groupBy("category").agg(
        F.approx_count_distinct("unique_id", rsd).alias("posts_estimate")
    )


def follower_quantiles_per_category(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of follower counts per category.

    ``percentile_approx`` keeps a bounded sketch per group; with the given
    accuracy the rank error is at most ``1 / accuracy`` of the group size.
    """
    # NULL counts are skipped by both aggregates; groups without any count
    # are dropped after grouping, so no filter re-reads the parsed column.
    q = F.percentile_approx("follower_count", [0.5, 0.9], accuracy)
    return cleaned.groupBy("category").agg(
        F.count("follower_count").alias("counted"), q.alias("_q")
    ).where(F.col("counted") > 0).select(
        "category",
        "counted",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def category_download_share(cleaned: DataFrame) -> DataFrame:
    """Rows, rows with ``downloaded = 1`` and their share, per category."""
    downloaded = F.count(F.when(F.col("downloaded") == 1, F.lit(1)))
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), downloaded.alias("downloaded_rows")
    ).withColumn("share", F.col("downloaded_rows").cast("double") / F.col("rows"))


def tags(tag_list: str = "tag_list") -> Column:
    """The distinct tags of a comma-separated list, trimmed of spaces, without empty ones."""
    return F.array_distinct(
        F.filter(F.transform(F.split(tag_list, ",", -1), lambda t: F.trim(t)), lambda t: t != "")
    )


def tag_counts(cleaned: DataFrame) -> DataFrame:
    """Rows carrying each tag; a tag repeated within one list counts once for that row."""
    # A NULL list explodes to no rows, so no filter is needed.
    exploded = cleaned.select(F.explode(tags()).alias("tag"))
    return exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))


def null_counts(cleaned: DataFrame, columns=SERVING_COLUMNS) -> DataFrame:
    """NULLs per column in one pass, returned as one row per column."""
    totals = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return totals.select(stacked.alias("_c"), "rows").select(
        "_c.column_name", "_c.nulls", "rows"
    )


def follower_count_stats(raw_counts: DataFrame) -> DataFrame:
    """Values, maximum and total of both count readings, one row per mode.

    ``raw_counts`` has columns ``compat`` (INT) and ``exact`` (BIGINT).
    """
    compat = F.col("compat").cast("bigint")
    exact = F.col("exact")
    agg = raw_counts.agg(
        F.count(compat).alias("c_n"),
        F.max(compat).alias("c_max"),
        F.try_sum(compat).alias("c_sum"),
        F.count(exact).alias("e_n"),
        F.max(exact).alias("e_max"),
        F.try_sum(exact).alias("e_sum"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("compat").alias("mode"), F.col("c_n").alias("non_null"),
                     F.col("c_max").alias("max_count"), F.col("c_sum").alias("sum_count")),
            F.struct(F.lit("exact").alias("mode"), F.col("e_n").alias("non_null"),
                     F.col("e_max").alias("max_count"), F.col("e_sum").alias("sum_count")),
        )
    )
    return agg.select(rows.alias("_r")).select("_r.*")


def follower_parse_diff(raw: DataFrame) -> DataFrame:
    """Raw follower-count texts whose two readings differ, with message counts.

    ``raw`` has a ``raw`` text column. Both readings are functions of the
    text, so they are computed after grouping, once per distinct text.
    """
    grouped = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("messages")).select(
        "raw",
        expand_count_compat(F.col("raw")).alias("compat_count"),
        expand_count_exact(F.col("raw")).alias("exact_count"),
        "messages",
    )
    same = F.col("compat_count").cast("bigint").eqNullSafe(F.col("exact_count"))
    # The test also reads the message count so that it stays after the
    # grouping: on the grouping key alone the optimizer would move it below
    # the aggregate and evaluate (and parse) it once per message.
    differs = F.when(F.col("messages") > 0, ~same).otherwise(F.lit(False))
    return grouped.where(differs)


def payload_health(text: Column) -> tuple[Column, Column]:
    """(not_object, incomplete) flags for one payload text.

    ``not_object``: NULL, undecodable, or not one JSON object.
    ``incomplete``: an object that lacks a contract field under its exact
    name or holds JSON null in one. Wrong value types do not count.
    """
    as_text = T.StructType([T.StructField(f, T.StringType()) for f in CONTRACT_FIELDS])
    members = parse_payload_struct(text, as_text)
    obj = members.isNotNull()
    missing = F.array(*[members.getField(f).isNull() for f in CONTRACT_FIELDS])
    incomplete = obj & F.array_contains(missing, True)
    return ~obj, incomplete


def malformed_by_partition(messages: DataFrame) -> DataFrame:
    """Messages, non-object payloads and incomplete objects per topic partition."""
    not_object, incomplete = payload_health(payload_text("value"))
    flagged = messages.select(
        "partition", not_object.alias("_bad"), incomplete.alias("_incomplete")
    )
    return flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("not_object"),
        F.count(F.when(F.col("_incomplete"), F.lit(1))).alias("incomplete"),
    )
