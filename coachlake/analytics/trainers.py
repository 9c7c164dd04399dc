"""Trainer performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.money import exact_mean, total
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import order_groups, running_sum
from coachlake.operators.staging import stage
from coachlake.reports.facts import clients, priced_sessions
from coachlake.sources.database import Source, open_database


def trainer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank trainers by realized revenue, with client, slot, post and rating metrics.

    Covers every trainer in the `trainer` table. Only ratings from 1 to 5 by the trainer's assigned
    clients are counted. Trainers with equal revenue share a rank.
    """
    db = open_database(spark, source)
    ratings = (
        db["review"].filter("rating BETWEEN 1 AND 5").select("client_phone", "rating")
    )
    sessions = priced_sessions(db).filter("status = 'Completed'")
    # Union the inputs so that all per-trainer metrics share one aggregation and one shuffle.
    metric_inputs = [
        db["trainer"].selectExpr("trainer_id", "true AS stored"),
        clients(db, "trainer_id").join(ratings, "client_phone", "left"),
        db["schedule_trainer"].select("trainer_id", "schedule_id"),
        db["news"].select("trainer_id", "news_id"),
        sessions.select("trainer_id", "session_id", "price_per_session"),
    ]
    scorecards = stage(
        union_all(metric_inputs)
        .groupBy("trainer_id")
        .agg(
            F.count("client_phone").alias("assigned_clients"),
            F.count("schedule_id").alias("slots"),
            F.count("news_id").alias("posts"),
            F.count("session_id").alias("completed_sessions"),
            total("price_per_session").alias("realized_revenue"),
            F.count("rating").alias("ratings"),
            exact_mean("rating").alias("avg_rating"),
            F.bool_or("stored").alias("stored"),
        )
        .filter("stored")
        .drop("stored")
    )
    ranks = (
        order_groups(
            scorecards.groupBy("realized_revenue").count(),
            [],
            [-F.col("realized_revenue")],
        )
        .scan(at_least=running_sum("count"))
        .rows.selectExpr("realized_revenue", "at_least - count + 1 AS revenue_rank")
    )
    return lookup(scorecards, ranks, "realized_revenue")
