"""Reach of categories and tags, from small tables that are kept or built once."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import utc_date
from postflow.operators.profile import tags
from postflow.plans.records import cleaned
from postflow.plans.state import latest_post_state
from postflow.sources import serving
from postflow.workspace import run_folder

#: Base-2 logarithm of a sketch's registers: estimates are off by 0.8 % (one standard deviation) in at most 16 KB.
SKETCH_SIZE = 14

#: A tag set is frequent if it is on at least this many posts and on this share of those with tags.
LEAST_POSTS, LEAST_SHARE = 3, 1_000


def daily_reach(rows: DataFrame) -> DataFrame:
    """Per day and category: rows, and a sketch of the distinct posts, from rows with ``timestamp``."""
    return rows.groupBy(utc_date("timestamp").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("unique_id", F.lit(SKETCH_SIZE)).alias("posts")
    )


def reach_over(daily: DataFrame, days: int) -> DataFrame:
    """Per day and category: rows and estimated distinct posts of that day and the ``days - 1`` before it.

    ``daily`` is what ``daily_reach`` gave. Only its sketches are merged; no message is read again.
    """
    last = daily.agg(F.max("day")).first()[0]
    counted_on = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last)))).alias("day")
    return daily.select(counted_on, "category", "rows", "posts").groupBy("day", "category").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("posts")), F.lit(0)).alias("posts_estimate")
    )


def weekly_category_reach(spark: SparkSession, folder: str, days: int = 7, target: str | None = None) -> DataFrame:
    """Rows and estimated distinct posts of each category in the last seven days, for every day.

    The daily summaries stay at ``target``, where ``reach_over`` answers any other period from them.
    """
    path = target or f"{run_folder(spark, 'weekly_category_reach')}/daily_reach"
    serving.replace_table(daily_reach(cleaned(spark, folder, keep=("timestamp",), columns=("unique_id", "category"))), path)
    return reach_over(spark.read.parquet(path), days)


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and largest follower count per day, category and kind of media, with all subtotals.

    ``level`` names the columns that a row is about, ``total`` for the whole topic. Subtotals are added up from the
    finest groups, so messages are grouped once and not once per level.
    """
    rows = cleaned(spark, folder, keep=("timestamp",), columns=("category", "is_image_or_video", "follower_count"))
    keys = ("day", "category", "media")
    finest = rows.groupBy(utc_date("timestamp").alias("day"), "category", F.col("is_image_or_video").alias("media")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("follower_count").alias("max_follower_count")
    )
    level = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in keys])
    return finest.cube(*keys).agg(
        F.when(level == "", "total").otherwise(level).alias("level"), F.sum("rows").alias("rows"), F.max("max_follower_count").alias("max_follower_count")
    ).select("level", *keys, "rows", "max_follower_count")


def suggested_tags(posts: DataFrame) -> DataFrame:
    """given, suggested, posts and confidence for every frequent set of tags; ``posts`` has an array ``items`` per post."""
    n = posts.count()
    least = max(LEAST_POSTS, -(-n // LEAST_SHARE))
    # half a post less keeps the rounding of shares from losing sets that are just frequent enough
    rules = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=0.0).fit(posts).associationRules
    return rules.where(F.round(F.col("support") * n) >= least).select(
        F.array_join(F.array_sort("antecedent"), ",").alias("given"), F.col("consequent")[0].alias("suggested"),
        F.round(F.col("support") * n).cast("long").alias("posts"), "confidence",
    )


def tag_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that posts use together: for each frequent set, every tag in it as a suggestion to who has chosen the others.

    ``confidence`` is the share of the posts with the given tags that also have the suggested one. Posts count once, as they are now.
    """
    path = f"{run_folder(spark, 'tag_suggestions')}/tagged_posts"
    serving.replace_table(latest_post_state(spark, folder).select(tags().alias("items")).where("size(items) > 0"), path)
    return suggested_tags(spark.read.parquet(path))
