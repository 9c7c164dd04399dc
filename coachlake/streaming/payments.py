"""Streaming payment aggregations that handle out-of-order and arbitrarily late data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachlake.functions.money import total
from coachlake.functions.times import day_of, micros_between, span
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import forward_fill, order_groups, previous_row
from coachlake.operators.staging import stage
from coachlake.reports.facts import sales
from coachlake.sources.database import Source, open_database
from coachlake.sources.warehouse import Append, Change, Target, open_target
from coachlake.streaming.changelog import ChangeLog
from coachlake.streaming.runner import AVAILABLE_NOW, Pace, run_stream

BURST_GAP_MINUTES = 30
BURST_FAILURES = 3

DAILY_REVENUE = ChangeLog(
    "daily_revenue",
    """payment_day date, payments long, gross_revenue decimal(28,2), total_discounts decimal(28,2),
       net_revenue decimal(28,2)""",
    key=("payment_day",),
)
CADENCE = ChangeLog(
    "payment_cadence",
    """client_phone string, payments long, last_payment_id long, last_payment_at timestamp_ntz,
       last_status string, prev_payment_at timestamp_ntz, micros_since_prev_payment long""",
    key=("client_phone",),
)
BURSTS = ChangeLog(
    "payment_burst",
    """client_phone string, first_at timestamp_ntz, last_at timestamp_ntz, failures long,
       packages long""",
    key=("client_phone", "first_at"),
)

_FAILURE = """payment_id long, client_phone string, package_id long, date_payment timestamp_ntz,
    day date"""
_CLIENT_DAY = ["client_phone", "day"]
_HAS_CLIENT_AND_TIME = "client_phone IS NOT NULL AND date_payment IS NOT NULL"


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily gross revenue, discounts and net revenue in `DAILY_REVENUE`.

    Payments without a date are aggregated into one row with a null `payment_day`.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "daily_revenue")
    warehouse.create({DAILY_REVENUE.name: DAILY_REVENUE.schema})
    amount_cols = ("gross_revenue", "total_discounts", "net_revenue")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        sum_exprs = (total(col_name).alias(col_name) for col_name in amount_cols)
        return df.groupBy("payment_day").agg(
            F.sum("payments").alias("payments"), *sum_exprs
        )

    def build_changes(batch_df: DataFrame) -> Iterator[Change]:
        sales_df = sales(db.with_tables(payment=batch_df)).select(
            day_of("date_payment"),
            F.lit(1),
            "gross_amount",
            "discount_amount",
            "net_amount",
        )
        batch_totals_df = stage(
            aggregate_by_day(sales_df.toDF("payment_day", "payments", *amount_cols))
        )
        existing_df = DAILY_REVENUE.current(
            warehouse, among=batch_totals_df.select("payment_day")
        )
        yield DAILY_REVENUE.upsert(
            warehouse, aggregate_by_day(existing_df.unionByName(batch_totals_df))
        )

    run_stream(db, "payment", warehouse, "daily_revenue", build_changes, pace)
    return DAILY_REVENUE.current(warehouse)


def stream_payment_cadence(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each client's latest payment and the time since the previous one in `CADENCE`.

    A client's row stores their two latest timestamps, so new payments are only ranked against those.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "payment_cadence")
    warehouse.create({CADENCE.name: CADENCE.schema})

    def build_changes(batch_df: DataFrame) -> Iterator[Change]:
        incoming_df = batch_df.filter(_HAS_CLIENT_AND_TIME).selectExpr(
            "client_phone", "date_payment", "payment_id", "status", "1L AS payments"
        )
        clients_df = stage(incoming_df.select("client_phone").distinct())
        existing_df = CADENCE.current(warehouse, among=clients_df).selectExpr(
            "client_phone",
            """stack(2, last_payment_at, last_payment_id, last_status, payments,
                        prev_payment_at, NULL, NULL, 0L)
               AS (date_payment, payment_id, status, payments)""",
        )
        yield CADENCE.upsert(
            warehouse, _compute_cadence(existing_df.unionByName(incoming_df))
        )

    run_stream(db, "payment", warehouse, "payment_cadence", build_changes, pace)
    return CADENCE.current(warehouse)


def stream_payment_bursts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert in `BURSTS` for each session of three or more failed payments by a client.

    Consecutive failures at most 30 minutes apart share a session. A late failure can merge two
    sessions, so all failures are stored by day. Only sessions with a new failure are recomputed.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "payment_burst")
    warehouse.create(
        {"failed_payment": StructType.fromDDL(_FAILURE), BURSTS.name: BURSTS.schema}
    )

    def build_changes(batch_df: DataFrame) -> Iterator[Change]:
        existing_df = warehouse["failed_payment"]
        failed_df = batch_df.filter(f"status = 'Failed' AND {_HAS_CLIENT_AND_TIME}")
        incoming_df = stage(
            failed_df.withColumn("day", day_of("date_payment")).select(
                existing_df.columns
            )
        )
        alerts_df = BURSTS.current(
            warehouse, among=incoming_df.select("client_phone").distinct()
        )
        failure_dfs = [
            _select_affected_failures(existing_df, incoming_df, alerts_df),
            incoming_df.withColumn("new", F.lit(True)),
        ]
        sessions_df = stage(_sessionize_failures(union_all(failure_dfs)))
        changed_df = lookup(
            sessions_df,
            sessions_df.filter("new").select(*BURSTS.key).distinct(),
            BURSTS.key,
            "semi",
        )
        affected_keys_df = (
            changed_df.select("client_phone", "date_payment")
            .toDF(*BURSTS.key)
            .distinct()
        )
        yield Append("failed_payment", incoming_df.sortWithinPartitions("day"))
        yield BURSTS.upsert(
            warehouse,
            _aggregate_bursts(changed_df),
            lookup(alerts_df, affected_keys_df, BURSTS.key, "semi"),
        )

    run_stream(db, "payment", warehouse, "payment_burst", build_changes, pace)
    return BURSTS.current(warehouse)


def _compute_cadence(payments_df: DataFrame) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so even a hot key shuffles two rows per task.
    latest_first_window = Window.partitionBy("client_phone").orderBy(
        F.desc("date_payment"), F.desc("payment_id")
    )
    latest_df = (
        payments_df.withColumn("place", F.row_number().over(latest_first_window))
        .filter("place <= 2")
        .withColumn("prev_payment_at", F.lead("date_payment").over(latest_first_window))
        .filter("place = 1")
        .select(
            "client_phone",
            F.col("payment_id").alias("last_payment_id"),
            F.col("date_payment").alias("last_payment_at"),
            F.col("status").alias("last_status"),
            "prev_payment_at",
            micros_between("prev_payment_at", "date_payment").alias(
                "micros_since_prev_payment"
            ),
        )
    )
    counts_df = payments_df.groupBy("client_phone").agg(
        F.sum("payments").alias("payments")
    )
    return counts_df.join(latest_df, "client_phone")


def _select_affected_failures(
    existing_df: DataFrame, incoming_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return stored failures for each client and day that a session with a new failure could span.

    A session below the alert threshold has a bounded duration, and any longer one has an alert that
    records its date range. The collected day list is bounded by the number of calendar days, and
    filtering on it enables Parquet data skipping.
    """
    margin_minutes = BURST_GAP_MINUTES * (BURST_FAILURES - 1)
    nearby_days_df = incoming_df.select(
        "client_phone", _explode_days("date_payment", "date_payment", margin_minutes)
    ).distinct()
    alert_days_df = alerts_df.select(
        *BURSTS.key, "last_at", _explode_days("first_at", "last_at")
    )
    affected_alerts_df = (
        alert_days_df.join(nearby_days_df, _CLIENT_DAY, "semi").drop("day").distinct()
    )
    affected_alert_days_df = affected_alerts_df.select(
        "client_phone", _explode_days("first_at", "last_at")
    )
    client_days_df = stage(nearby_days_df.union(affected_alert_days_df).distinct())
    days = [day for (day,) in client_days_df.select("day").distinct().collect()]
    return lookup(
        existing_df.filter(F.col("day").isin(days)), client_days_df, _CLIENT_DAY, "semi"
    )


def _explode_days(start_col: str, end_col: str, margin_minutes: int = 0) -> Column:
    margin = span(mins=margin_minutes)
    days = F.sequence(
        day_of(F.col(start_col) - margin), day_of(F.col(end_col) + margin)
    )
    return F.explode(days).alias("day")


def _sessionize_failures(failures_df: DataFrame) -> DataFrame:
    """Add `first_at`, the start time of each failure's session."""
    event_time = F.col("date_payment")
    is_same_session = event_time <= F.col("before.date_payment") + span(
        mins=BURST_GAP_MINUTES
    )
    return (
        order_groups(failures_df, ["client_phone"], ["date_payment", "payment_id"])
        .scan(before=previous_row("date_payment"))
        .scan(
            first_at=forward_fill(F.when(is_same_session, None).otherwise(event_time))
        )
        .rows.drop("before")
    )


def _aggregate_bursts(failures_df: DataFrame) -> DataFrame:
    return (
        failures_df.groupBy(*BURSTS.key)
        .agg(
            F.max("date_payment").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_distinct("package_id").alias("packages"),
        )
        .filter(F.col("failures") >= BURST_FAILURES)
    )
