"""Client lapse (churn) prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import LEARNING_CUTOFF
from coachlake.learning.logistic import fit_logistic
from coachlake.operators.staging import stage
from coachlake.reports.facts import visits
from coachlake.sources.database import Source, open_database

_PERIOD_DAYS = 90
# Training snapshots are taken this many days before the cutoff.
_LOOKBACKS = (90, 180, 270)

_FEATURES = {
    "silence": "ln(silent_days)",
    "missed_visits": "ln(1 + silent_days * visits / (known_days - silent_days + 30))",
    "recent_visits": "ln(visits_90d)",
    "latest_visits": "ln(1 + visits_30d)",
    "tenure": "ln(known_days) / 3",
}


def predict_client_lapse(
    spark: SparkSession, source: Source, *, cutoff: date = LEARNING_CUTOFF
) -> DataFrame:
    """Predict each active client's probability of having no visits in the 90 days from the cutoff.

    Active clients have a visit in the 90 days before the cutoff. A logistic regression is trained
    on recency and frequency features at earlier cutoffs, where the labels are already known.
    """
    cutoffs = [cutoff - timedelta(days=days) for days in (0, *_LOOKBACKS)]
    snapshots = stage(
        visits(open_database(spark, source))
        .filter(F.col("day") < cutoff)
        .select("client_phone", "day", F.explode(F.lit(cutoffs)).alias("cutoff"))
        .withColumn("ago", F.datediff("cutoff", "day"))
        .groupBy("client_phone", "cutoff")
        .agg(
            F.expr("min(ago) FILTER (WHERE ago > 0) AS silent_days"),
            F.expr("max(ago) AS known_days"),
            F.expr("count_if(ago > 0) AS visits"),
            F.expr("count_if(ago BETWEEN 1 AND 30) AS visits_30d"),
            F.expr(f"count_if(ago BETWEEN 1 AND {_PERIOD_DAYS}) AS visits_90d"),
            F.expr(f"count_if(-ago BETWEEN 0 AND {_PERIOD_DAYS - 1}) = 0 AS lapsed"),
        )
        .filter("visits_90d > 0")
    )
    features = {name: F.expr(sql_expr) for name, sql_expr in _FEATURES.items()}
    model = fit_logistic(
        snapshots.filter(F.col("cutoff") < cutoff), features, F.col("lapsed")
    )
    return snapshots.filter(F.col("cutoff") == cutoff).select(
        "client_phone",
        F.date_sub("cutoff", "silent_days").alias("last_visit"),
        "visits_90d",
        model.probability(features).alias("lapse_probability"),
    )
