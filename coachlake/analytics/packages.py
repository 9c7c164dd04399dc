"""Prepaid package balances, payment reconciliation and session allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import TODAY
from coachlake.functions.columns import nulls_last, coalesce_zero
from coachlake.functions.money import TOTAL_TYPE, ratio, total
from coachlake.operators.joins import union_all
from coachlake.operators.ordered import (
    forward_fill,
    max_before,
    order_groups,
    running_sum,
)
from coachlake.reports.facts import sales, visits
from coachlake.sources.database import Database, Source, open_database


def package_balances(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return each package's used, planned, remaining and overdrawn sessions and its expiry status.

    A null or negative number of sessions is treated as 0. Remaining sessions are valued at the
    rounded price per session.
    """
    db = open_database(spark, source)
    capacity = F.greatest("number_sessions", F.lit(0))
    used = coalesce_zero("completed_sessions")
    remaining = F.greatest(capacity - used, F.lit(0))
    packages = db["training_package"].join(_session_counts(db), "package_id", "left")
    return packages.select(
        "package_id",
        "client_phone",
        used.alias("used_sessions"),
        coalesce_zero("planned_sessions").alias("planned_sessions"),
        remaining.alias("remaining_sessions"),
        F.greatest(used - capacity, F.lit(0)).alias("overdrawn_sessions"),
        (remaining * ratio("price_package", capacity))
        .cast(TOTAL_TYPE)
        .alias("unused_value"),
        F.coalesce(F.col("valid") < today, F.lit(False)).alias("expired"),
    )


def package_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile packages with payments and usage to find duplicate charges and unpaid sessions.

    `repeat_net` is the net amount paid after the first completed payment.
    """
    db = open_database(spark, source)
    first_net = F.min_by(
        coalesce_zero("net_amount"), F.struct(*nulls_last("date_payment"), "payment_id")
    )
    payment_totals = (
        sales(db)
        .groupBy("package_id")
        .agg(
            F.count("*").alias("completed_payments"),
            total("net_amount").alias("paid_net"),
            (total("net_amount") - first_net).cast(TOTAL_TYPE).alias("repeat_net"),
        )
    )
    payment_state = (
        F.when(F.col("completed_payments") > 1, "paid_repeatedly")
        .when(F.col("completed_payments") == 1, "paid")
        .when(F.col("completed_sessions") > 0, "used_unpaid")
        .otherwise("unpaid")
    )
    return (
        db["training_package"]
        .select("package_id", "client_phone")
        .join(payment_totals, "package_id", "left")
        .join(_session_counts(db).drop("planned_sessions"), "package_id", "left")
        .fillna(0)
        .withColumn("payment_state", payment_state)
    )


def allocate_sessions_to_packages(spark: SparkSession, source: Source) -> DataFrame:
    """Reallocate completed sessions to each client's own packages to find uncovered sessions.

    In date order, each visit is allocated to the earliest-expiring valid package with remaining
    capacity. Unallocated visits have a null `allocated_package_id` and `unit_no`.

    The rule is sequential but can be computed without a loop. Number a client's prepaid sessions
    (units) in expiry order. Visit i takes the first unit that is neither used nor expired, so
    unit(i) = max(unit(i - 1), expired(i)) + 1, which unrolls to i + max over j <= i of
    (expired(j) - j + 1): a running sum and a running maximum.
    """
    db = open_database(spark, source)
    packages = (
        db["training_package"]
        .filter("client_phone IS NOT NULL AND number_sessions > 0")
        .selectExpr(
            "client_phone",
            "valid AS day",
            "package_id AS id",
            "number_sessions AS units",
        )
    )
    sessions = visits(db).selectExpr("client_phone", "day", "session_id AS id")
    events = union_all([sessions, packages])
    is_visit = F.isnull("units")

    # Packages sort after visits on their last valid day, so a visit's `units_passed` is the number
    # of expired units.
    skipped = F.when(is_visit, F.expr("units_passed - visit_no + 1"))
    unit = F.when(is_visit, F.col("visit_no") + F.greatest(skipped, "skipped_before"))
    events_with_unit = (
        order_groups(events, ["client_phone"], [*nulls_last("day"), ~is_visit, "id"])
        .scan(
            visit_no=running_sum(is_visit.cast("int")),
            units_passed=running_sum("units"),
        )
        .scan(skipped_before=max_before(skipped))
        .rows.withColumn("unit", unit.otherwise(F.expr("units_passed - units + 1")))
        .select(*events.columns, "unit")
    )

    # When sorted by unit, each package immediately precedes the visits allocated to it.
    unit_no = F.expr("unit - package.unit + 1")
    is_covered = unit_no <= F.col("package.units")
    return (
        order_groups(events_with_unit, ["client_phone"], ["unit", is_visit])
        .scan(package=forward_fill(F.when(~is_visit, F.struct("id", "unit", "units"))))
        .rows.filter(is_visit)
        .select(
            F.col("id").alias("session_id"),
            "client_phone",
            "day",
            F.when(is_covered, F.col("package.id")).alias("allocated_package_id"),
            F.when(is_covered, unit_no).alias("unit_no"),
        )
    )


def _session_counts(db: Database) -> DataFrame:
    return (
        db["training_session"]
        .filter("status IN ('Completed', 'Planned')")
        .groupBy("package_id")
        .agg(
            F.count_if(F.col("status") == "Completed").alias("completed_sessions"),
            F.count_if(F.col("status") == "Planned").alias("planned_sessions"),
        )
    )
