"""Activity metrics for trainers' news posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.times import month_of
from coachlake.operators.joins import lookup
from coachlake.sources.database import Source, open_database


def news_channel_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return post, trainer and character counts and the most frequent title per channel and month.

    Ties between titles are broken by ascending code point order.
    """
    group_cols = ["source", "month"]
    posts = open_database(spark, source)["news"].withColumn(
        "month", month_of("date_news")
    )
    has_title = F.isnotnull("title")
    title_sort_key = F.when(has_title, F.struct(-F.col("posts"), "title"))
    post_stats = (
        posts.groupBy(*group_cols, "title")
        .agg(F.count("*").alias("posts"), F.sum(F.length("text_news")).alias("chars"))
        .groupBy(*group_cols)
        .agg(
            F.sum("posts").alias("posts"),
            coalesce_zero(F.sum("chars")).alias("total_chars"),
            F.min_by("title", title_sort_key).alias("top_title"),
            coalesce_zero(F.max(F.when(has_title, F.col("posts")))).alias(
                "top_title_posts"
            ),
        )
    )
    trainer_counts = posts.groupBy(*group_cols).agg(
        F.count_distinct("trainer_id").alias("trainers")
    )
    return lookup(post_stats, trainer_counts, group_cols, match_nulls=True).select(
        *group_cols, "posts", "trainers", "total_chars", "top_title", "top_title_posts"
    )
