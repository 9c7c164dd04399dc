"""Aggregate reports on revenue and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    exact_mean,
    percentage,
    ratio,
)
from coachlake.reports.facts import (
    OTHER_PLACE,
    PLACE_KEYWORDS,
    active_sessions,
    clients,
    priced_sessions,
    sales,
)
from coachlake.sources.database import Source, open_database


def discount_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross and net revenue, total discounts and discounts as a percentage of gross.

    Always returns one row. All values are null if no payment has a price.
    """
    totals_df = sales(open_database(spark, source)).agg(
        F.sum("gross_amount").cast(TOTAL_TYPE).alias("gross_revenue"),
        F.sum("discount_amount").cast(TOTAL_TYPE).alias("total_discounts"),
        F.sum("net_amount").cast(TOTAL_TYPE).alias("net_revenue"),
    )
    discount_share = F.when(F.col("gross_revenue") == 0, 0).otherwise(
        percentage("total_discounts", "gross_revenue")
    )
    return totals_df.withColumn("discount_share_pct", discount_share.cast(AMOUNT_TYPE))


def revenue_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return payer and payment counts, net revenue and revenue per payer for each country.

    Uses the payer's country, not the package owner's, and excludes payments by unknown clients.
    Rows are sorted by revenue, descending.
    """
    db = open_database(spark, source)
    # Pre-aggregate by payer to reduce each hot key to one row and avoid a distinct count.
    payers_df = (
        sales(db)
        .groupBy("client_phone")
        .agg(F.count("*").alias("payments"), F.sum("net_amount").alias("revenue"))
    )
    return (
        payers_df.join(clients(db, "country_name"), "client_phone")
        .groupBy("country_name")
        .agg(
            F.count("*").alias("unique_payers"),
            F.sum("payments").alias("payments_count"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        )
        .withColumn(
            "revenue_per_payer", ratio("total_revenue", "unique_payers", TOTAL_TYPE)
        )
        .orderBy(F.desc_nulls_first("total_revenue"), "country_name")
    )


def session_type_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts, averages and realized revenue per session type, highest revenue first.

    Averages include sessions of every status. Only completed sessions count toward revenue.
    """
    is_completed = F.col("status") == "Completed"
    realized_revenue = F.when(is_completed, F.col("price_per_session")).otherwise(0)
    return (
        priced_sessions(open_database(spark, source))
        .groupBy("type_session")
        .agg(
            F.count("*").alias("total_sessions"),
            F.count_if(is_completed).alias("completed_sessions"),
            exact_mean("duration").alias("avg_duration_min"),
            exact_mean("price_per_session").alias("avg_price_per_session"),
            F.sum(realized_revenue).cast(TOTAL_TYPE).alias("total_realized_revenue"),
        )
        .orderBy(F.desc_nulls_first("total_realized_revenue"), "type_session")
    )


def location_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of planned and completed sessions per place type."""
    place_types = [*PLACE_KEYWORDS, OTHER_PLACE]
    count_exprs = [
        F.count_if(F.col("place_type") == place).alias(place) for place in place_types
    ]
    return (
        active_sessions(open_database(spark, source))
        .agg(F.count("*").alias("all_sessions"), *count_exprs)
        .unpivot("all_sessions", place_types, "place_type", "total_sessions")
        .filter("total_sessions > 0")
        .select(
            "place_type",
            "total_sessions",
            percentage("total_sessions", "all_sessions").alias("percent_sessions"),
        )
        .orderBy(F.desc("percent_sessions"), "place_type")
    )
