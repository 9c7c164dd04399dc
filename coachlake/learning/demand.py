"""Weekly session demand forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import FORECAST_START
from coachlake.functions.columns import coalesce_zero
from coachlake.functions.times import weeks_between
from coachlake.operators.staging import stage
from coachlake.reports.facts import active_sessions
from coachlake.sources.database import Database, Source, open_database

# Exponential decay factor: the weight of each week relative to the following week.
_DECAY = 0.9
# The maximum fraction of the fitted slope to apply, and the weeks of history needed to reach it.
_DAMPING = 0.6
_TREND_CONFIDENCE_WEEKS = 12


def forecast_weekly_demand(
    spark: SparkSession, source: Source, *, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Forecast weekly session counts per session type and return them alongside the actuals.

    Fits an exponentially weighted linear trend to each type's weekly counts since its first
    session, then extrapolates with a damped slope. Only data before `start` is used for fitting.
    """
    series = stage(_weekly_series(open_database(spark, source), start, weeks))
    trends = _fit_linear_trends(series.filter("week < 0"))
    return (
        series.filter("week >= 0")
        .join(trends, "type_session")
        .select(
            "type_session",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            F.expr(
                "greatest(level + slope * (week - mean_week), 0) AS forecast_sessions"
            ),
            F.col("sessions").alias("actual_sessions"),
        )
    )


def _weekly_series(db: Database, start: date, weeks: int) -> DataFrame:
    """Return zero-filled weekly counts from each type's first session. Week 0 begins at `start`."""
    # Each type's map has one entry per week, so its size is bounded by the date range.
    return (
        active_sessions(db)
        .filter(
            F.isnotnull("type_session")
            & (F.col("day") < start + timedelta(weeks=weeks))
        )
        .groupBy("type_session", weeks_between(F.lit(start), "day").alias("week"))
        .count()
        .groupBy("type_session")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "counts"
            ),
        )
        .withColumn("week", F.explode(F.sequence("first_week", F.lit(weeks - 1))))
        .withColumn("sessions", coalesce_zero(F.try_element_at("counts", "week")))
        .select("type_session", "week", "sessions")
    )


def _fit_linear_trends(history: DataFrame) -> DataFrame:
    """Fit weighted least squares per type, giving `level` at `mean_week` and a damped `slope`."""
    weight = F.pow(F.lit(_DECAY), -F.col("week"))
    mean_week, mean_square, level, mean_product = (
        F.sum(weight * F.expr(term)) / F.sum(weight)
        for term in ("week", "pow(week, 2)", "sessions", "week * sessions")
    )
    slope = coalesce_zero(
        F.try_divide(mean_product - mean_week * level, mean_square - mean_week**2)
    )
    damping = _DAMPING * F.least((F.count("*") - 1) / _TREND_CONFIDENCE_WEEKS, F.lit(1))
    return history.groupBy("type_session").agg(
        level.alias("level"),
        mean_week.alias("mean_week"),
        (slope * damping).alias("slope"),
    )
