"""Revenue by month, promotion and client. Payments without a price contribute 0 to all amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.functions.money import TOTAL_TYPE, percentage, total
from coachlake.functions.times import day_of, month_number, month_of
from coachlake.operators.joins import lookup, union_all
from coachlake.reports.facts import clients, priced_sessions, sales
from coachlake.sources.database import Source, open_database


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly net revenue per country, with a running total and month-over-month growth.

    Growth is relative to the previous calendar month, and is null if that month had no revenue.
    """
    db = open_database(spark, source)
    monthly_totals = (
        sales(db)
        .filter("date_payment IS NOT NULL")
        .groupBy("client_phone", month_of("date_payment").alias("month"))
        .agg(F.count("*").alias("payments"), F.sum("net_amount").alias("net"))
        .join(clients(db, "country_name"), "client_phone")
        .groupBy("country_name", "month")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("payers"),
            total("net").alias("net_revenue"),
        )
    )
    country_window = Window.partitionBy("country_name").orderBy(month_number("month"))
    prev_revenue = F.max("net_revenue").over(country_window.rangeBetween(-1, -1))
    return monthly_totals.withColumns(
        {
            "running_revenue": F.sum("net_revenue")
            .over(country_window)
            .cast(TOTAL_TYPE),
            "growth_pct": percentage(
                F.col("net_revenue") - prev_revenue, prev_revenue, TOTAL_TYPE
            ),
        }
    )


def deferred_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compare collected and realized revenue by month, with the running deferred balance."""
    db = open_database(spark, source)
    collected = (
        sales(db)
        .filter("date_payment IS NOT NULL")
        .select(month_of("date_payment").alias("month"), "net_amount")
    )
    realized = (
        priced_sessions(db)
        .filter("status = 'Completed'")
        .select(month_of("day").alias("month"), "price_per_session")
    )
    # The unpartitioned window is safe at any scale: its input is one row per calendar month.
    balance = F.sum(F.col("collected") - F.col("realized")).over(
        Window.orderBy("month")
    )
    return (
        union_all([collected, realized])
        .groupBy("month")
        .agg(
            total("net_amount").alias("collected"),
            total("price_per_session").alias("realized"),
        )
        .withColumn("balance", balance.cast(TOTAL_TYPE))
    )


def promotion_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each promotion's revenue, discounts and usage outside its validity period."""
    db = open_database(spark, source)
    payment_date = day_of("date_payment")
    is_out_of_period = (payment_date < F.col("valid_from")) | (
        payment_date > F.col("valid_to")
    )
    usage_stats = (
        sales(db)
        .groupBy("discount_id")
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct("client_phone").alias("payers"),
            total("gross_amount").alias("gross_revenue"),
            total("discount_amount").alias("total_discounts"),
            F.count_if(is_out_of_period).alias("out_of_period_uses"),
            total(F.when(is_out_of_period, F.col("discount_amount"))).alias(
                "out_of_period_discounts"
            ),
        )
    )
    promotions = db["discount"].select("discount_id", "discount_type")
    return promotions.join(usage_stats, "discount_id", "left").fillna(0)


def top_clients_by_country(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return each country's top clients by net revenue, with their share of the country's total."""
    db = open_database(spark, source)
    client_totals = (
        sales(db)
        .groupBy("client_phone")
        .agg(total("net_amount").alias("net_revenue"))
        .join(clients(db, "country_name"), "client_phone")
    )
    country_totals = client_totals.groupBy("country_name").agg(
        total("net_revenue").alias("country_revenue")
    )
    # Spark pushes the rank limit down to each task before the shuffle, so only each task's top
    # rows are shuffled, regardless of country size.
    rank_window = Window.partitionBy("country_name").orderBy(
        F.desc("net_revenue"), "client_phone"
    )
    top_clients = client_totals.withColumn(
        "country_rank", F.row_number().over(rank_window)
    ).filter(F.col("country_rank") <= top)
    return lookup(top_clients, country_totals, "country_name", match_nulls=True).select(
        "country_name",
        "country_rank",
        "client_phone",
        "net_revenue",
        percentage("net_revenue", "country_revenue").alias("share_pct"),
    )
