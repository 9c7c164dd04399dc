"""Client activity history, retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.functions.columns import nulls_last
from coachlake.functions.money import TOTAL_TYPE, percentage, total
from coachlake.functions.times import day_of, month_number, month_of, weeks_between
from coachlake.operators.joins import HotKeys, union_all
from coachlake.operators.ordered import order_groups, position, running_sum
from coachlake.operators.staging import cleans_up, stage
from coachlake.reports.facts import clients, sales, visits
from coachlake.sources.database import Source, open_database
from coachlake.sources.exports import export_tables
from coachlake.sources.warehouse import Target, target_folder

_NUM_SCORE_BUCKETS = 5

# Maps each score column to the SQL expression for its metric.
_RFM_METRICS = {
    "recency_score": "unix_date(last_paid)",
    "frequency_score": "payments",
    "spend_score": "net_revenue",
}


@cleans_up
def client_timeline(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Export a timeline of each known client's bookings, sessions, payments, progress and review.

    Events are numbered by timestamp (nulls last), then by kind and id. The export overwrites the
    `client_timeline` folder in the target.
    """
    db = open_database(spark, source)

    def to_events(
        df: DataFrame, kind: str, id_expr: str, time_ref_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            "client_phone",
            f"'{kind}' AS kind",
            f"{id_expr} AS record_id",
            time_ref_expr,
        )

    sessions = db["training_session"].join(
        db["schedule_client"].drop("schedule_id"), "slot_id"
    )
    slot_events = to_events(
        db["schedule_client"], "booking", "slot_id", "schedule_id"
    ).union(to_events(sessions, "session", "session_id", "schedule_id"))
    slot_starts = db["schedule_trainer"].selectExpr(
        "schedule_id", "start_at AS event_at"
    )
    events = union_all(
        [
            slot_events.join(slot_starts, "schedule_id", "left").drop("schedule_id"),
            to_events(
                db["payment"], "payment", "payment_id", "date_payment AS event_at"
            ),
            to_events(
                db["progress"], "progress", "progress_id", "date_progress AS event_at"
            ),
            to_events(db["review"], "review", "bigint(NULL)", "created_at AS event_at"),
        ]
    )
    hot_keys = HotKeys(db["schedule_client"], "client_phone")
    # Unless the client table is small enough to broadcast, the join output is sorted by phone.
    events = stage(hot_keys.lookup(events, clients(db), by="record_id", how="semi"))
    sort_keys = [*nulls_last("event_at"), "kind", "record_id"]
    timelines = (
        order_groups(events, ["client_phone"], sort_keys, reread=True, clustered=True)
        .scan(event_no=position())
        .rows.select("client_phone", "event_no", "kind", "record_id", "event_at")
    )
    output_dir = target_folder(spark, target, "client_timeline")
    return export_tables(spark, output_dir, {"client_timeline": timelines})[
        "client_timeline"
    ]


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for client cohorts defined by the month of their first visit."""
    # The number of calendar months bounds both the collected sets and the window partitions.
    return (
        visits(open_database(spark, source))
        .groupBy("client_phone")
        .agg(F.collect_set(month_of("day")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .withColumn(
            "months_since", month_number("month") - month_number("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_clients"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", percentage("active_clients", "cohort_size"))
    )


def training_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's streaks of consecutive weeks with a visit, and the gap before each.

    Weeks are identified by their Monday.
    """
    # Window partitions have at most one row per week, so they stay small even for hot keys.
    client_window = Window.partitionBy("client_phone")
    streak_key = F.date_sub(
        "week", 7 * F.row_number().over(client_window.orderBy("week"))
    )
    previous_streak_end = F.lag("last_week").over(client_window.orderBy("first_week"))
    return (
        visits(open_database(spark, source))
        .groupBy("client_phone", F.date_sub("day", F.weekday("day")).alias("week"))
        .agg(F.count("*").alias("visits"))
        .withColumn("streak", streak_key)
        .groupBy("client_phone", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("visits").alias("visits"),
        )
        .withColumn("break_weeks", weeks_between(previous_streak_end, "first_week") - 1)
        .drop("streak")
    )


def client_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each payer from 1 to 5 by recency, frequency and spend (RFM) quintile.

    A score is 1 + floor(5 * fraction of payers with a strictly lower value), so ties get the same
    score.
    """
    payers = stage(
        sales(open_database(spark, source))
        .dropna(subset=["client_phone", "date_payment"])
        .groupBy("client_phone")
        .agg(
            day_of(F.max("date_payment")).alias("last_paid"),
            F.count("*").alias("payments"),
            total("net_amount").alias("net_revenue"),
        )
    )
    metrics = {
        name: F.expr(expr).cast(TOTAL_TYPE) for name, expr in _RFM_METRICS.items()
    }
    metric_values = payers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    frequencies = metric_values.groupBy("score", "value").count()
    bucket_expr = f"int({_NUM_SCORE_BUCKETS} * (up_to - count) div {max(payers.count(), 1)}) + 1 AS grade"
    # Collect only each bucket's lower bound (at most 15 rows) instead of ranking every payer.
    thresholds = (
        order_groups(frequencies, ["score"], ["value"])
        .scan(up_to=running_sum("count"))
        .rows.groupBy("score", F.expr(bucket_expr))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidates = [
            F.when(metrics[name] >= row.value, row.grade)
            for row in thresholds
            if row.score == name
        ]
        return F.array_max(F.array(F.lit(1), *candidates))

    return payers.withColumns({name: compute_score(name) for name in metrics})
