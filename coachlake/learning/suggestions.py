"""Recommendations for session types that a client has not tried."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.defaults import LEARNING_CUTOFF
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage
from coachlake.reports.facts import visits
from coachlake.sources.database import Source, open_database


def recommend_session_types(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LEARNING_CUTOFF,
    count: int = 3,
) -> DataFrame:
    """Recommend up to `count` untried session types per client, based on visits before the cutoff.

    Clients with the same most-visited type form a cohort. Candidates are ranked by popularity
    within the client's cohort, falling back to global popularity.

    For a client who has tried n types, the best candidates are in the top n + `count` of these two
    rankings. Looking up only those ranks avoids a cross join of clients and session types.
    """
    tried_types = stage(
        visits(open_database(spark, source))
        .filter(F.isnotnull("type_session") & (F.col("day") < cutoff))
        .groupBy("client_phone", "type_session")
        .agg(F.count("*").alias("visits"))
    )
    # Each client maps to two rankings: their cohort's and the global one, where `chart` is null.
    memberships = (
        tried_types.groupBy("client_phone")
        .agg(
            F.expr("min_by(type_session, (-visits, type_session)) AS favourite"),
            F.count("*").alias("types_tried"),
        )
        .selectExpr(
            "client_phone", "types_tried", "explode(array(favourite, NULL)) AS chart"
        )
    )
    popularity = (
        tried_types.join(memberships, "client_phone")
        .groupBy("chart", "type_session")
        .count()
    )
    sort_keys = [-F.col("count"), "type_session"]
    rankings = (
        order_groups(popularity, ["chart"], sort_keys).scan(place=position()).rows
    )

    ranks = F.explode(F.sequence(F.lit(1), F.col("types_tried") + count))
    candidate_ranks = memberships.withColumn("place", ranks)
    rank_window = Window.partitionBy("client_phone").orderBy("standing")
    return (
        lookup(candidate_ranks, rankings, ["chart", "place"], "inner", match_nulls=True)
        .join(tried_types, ["client_phone", "type_session"], "anti")
        .groupBy("client_phone", "type_session")
        .agg(F.min(F.struct(F.isnull("chart"), "place")).alias("standing"))
        .withColumn("suggestion_no", F.row_number().over(rank_window))
        .filter(F.col("suggestion_no") <= count)
        .select("client_phone", "suggestion_no", "type_session")
    )
