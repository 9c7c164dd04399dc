"""Approximate dashboard metrics with small, documented error margins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.functions.times import micros_between, month_number, month_of
from coachlake.operators.ordered import order_groups, previous_row
from coachlake.reports.facts import active_sessions, clients, visits
from coachlake.sources.database import Source, open_database

# HyperLogLog with 2**15 registers has a standard error of 0.6 percent.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}


def approx_active_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active clients per month, over a rolling three months and to date.

    Each month is aggregated into one HyperLogLog sketch. Longer periods merge these sketches, so
    the window processes one row per calendar month and visits are never shuffled by client.
    """

    def estimate(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on input order. Merging it with itself makes the
        # estimate deterministic: it then uses the registers, which depend only on the client set.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    month_window = Window.orderBy(month_number("month"))
    return (
        visits(open_database(spark, source))
        .groupBy(month_of("day").alias("month"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("client_phone"), _REGISTER_BITS).alias(
                "clients"
            ),
        )
        .withColumn(
            "recent", F.hll_union_agg("clients").over(month_window.rangeBetween(-2, 0))
        )
        .withColumn("to_date", F.hll_union_agg("clients").over(month_window))
        .select(
            "month",
            "visits",
            estimate(F.col("clients")).alias("active_month"),
            estimate(F.col("recent")).alias("active_3_months"),
            estimate(F.col("to_date")).alias("active_to_date"),
        )
    )


def approx_payment_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the time between a client's completed payments, by country."""
    db = open_database(spark, source)
    payments = (
        db["payment"]
        .filter(
            "status = 'Completed' AND client_phone IS NOT NULL AND date_payment IS NOT NULL"
        )
        .select("payment_id", "client_phone", "date_payment")
    )
    quantiles = F.percentile_approx("gap", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        order_groups(
            payments, ["client_phone"], ["date_payment", "payment_id"], reread=True
        )
        .scan(before=previous_row("date_payment"))
        .rows.filter("before IS NOT NULL")
        .select(
            "client_phone",
            micros_between("before.date_payment", "date_payment").alias("gap"),
        )
        .join(clients(db, "country_name"), "client_phone")
        .groupBy("country_name")
        .agg(
            F.count("*").alias("gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_popular_offers(
    spark: SparkSession, source: Source, *, share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return location and session type pairs that account for at least `share` of all sessions.

    An estimate would be acceptable, but the counts are exact: partial aggregation already reduces
    the shuffle about as much as a frequency sketch would, and the upstream join is the same.
    """
    offer_counts = (
        active_sessions(open_database(spark, source))
        .filter("location IS NOT NULL AND type_session IS NOT NULL")
        .groupBy("location", "type_session")
        .agg(F.count("*").alias("est_sessions"))
    )
    total_sessions = offer_counts.agg(F.sum("est_sessions")).scalar()
    return offer_counts.withColumn("total_sessions", total_sessions).filter(
        F.col("est_sessions") >= F.col("total_sessions") * share
    )
