"""Payment analytics: discounts, failure recovery and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.money import percentage
from coachlake.functions.times import day_of, micros_between, month_of
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import order_groups, position, backward_fill
from coachlake.operators.periods import min_active_value_by_day
from coachlake.operators.staging import stage
from coachlake.reports.facts import clients
from coachlake.sources.database import Source, open_database


def best_valid_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each payment's applied discount with the best one valid on the payment date.

    Discounts rank by highest percentage, then lowest id. Payments with a null date match none.
    """
    db = open_database(spark, source)
    payments = db["payment"].withColumn("day", day_of("date_payment"))
    discount_periods = (
        db["discount"]
        .filter("discount_value IS NOT NULL")
        .selectExpr(
            "valid_from AS first_day",
            "valid_to AS last_day",
            "struct(-discount_value AS rank, discount_id, discount_value) AS value",
        )
    )
    # Staging gives Spark size statistics for the small daily lookup, avoiding a payments shuffle.
    best_by_day = stage(min_active_value_by_day(payments, discount_periods))
    return (
        lookup(payments, best_by_day, "day")
        .join(
            db["discount"].select("discount_id", "discount_value"),
            "discount_id",
            "left",
        )
        .select(
            "payment_id",
            coalesce_zero("discount_value").cast("decimal(5,2)").alias("applied_pct"),
            F.col("value.discount_id").alias("best_discount_id"),
            F.col("value.discount_value").alias("best_pct"),
        )
        .withColumn("missed_better", F.expr("(best_pct > applied_pct) IS TRUE"))
    )


def failed_payment_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Match each failed payment to the next completed payment for the same client and package.

    Includes the time to recovery and the attempts in between, all null if there was no recovery.
    """
    purchase_key = ["client_phone", "package_id"]
    payments = open_database(spark, source)["payment"].dropna(
        subset=[*purchase_key, "date_payment"]
    )
    attempts = payments.select("payment_id", *purchase_key, "date_payment", "status")
    completed_attempt = F.expr(
        "if(status = 'Completed', struct(payment_id, date_payment, attempt), NULL)"
    )
    return (
        order_groups(
            attempts, purchase_key, ["date_payment", "payment_id"], reread=True
        )
        .scan(attempt=position())
        .scan(recovery=backward_fill(completed_attempt))
        .rows.filter("status = 'Failed'")
        .select(
            "payment_id",
            *purchase_key,
            F.col("recovery.payment_id").alias("recovery_payment_id"),
            micros_between("date_payment", "recovery.date_payment").alias(
                "micros_to_recovery"
            ),
            F.expr("recovery.attempt - attempt - 1 AS attempts_between"),
        )
    )


def payment_outcome_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payment outcomes by country, method and month, with all subtotals.

    `rolled_up` is the grouping id bitmask that distinguishes subtotals from null values: 4 if the
    country is rolled up, 2 for the method and 1 for the month.
    """
    db = open_database(spark, source)
    counts = {"attempts": F.count("*")} | {
        status.lower(): F.count_if(F.col("status") == status)
        for status in ("Completed", "Pending", "Failed")
    }
    # Pre-aggregate to monthly counts per payer, since the cube expands each row into eight.
    return (
        db["payment"]
        .groupBy("client_phone", "method", month_of("date_payment").alias("month"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(clients(db, "country_name"), "client_phone", "left")
        .cube("country_name", "method", "month")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in counts),
            F.count_distinct("client_phone").alias("payers"),
        )
        .select("rolled_up", "country_name", "method", "month", *counts, "payers")
        .withColumn("failure_pct", percentage("failed", "attempts"))
    )
