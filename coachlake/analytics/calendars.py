"""Schedule overlaps and utilization for trainers and locations.

Overlaps are found with a sweep line over start and finish events instead of a self-join. Slots are
half-open intervals, [start_at, finish_at); those without a positive duration are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.times import micros_between, month_of
from coachlake.operators.ordered import max_before, order_groups, running_sum
from coachlake.reports.facts import active_sessions
from coachlake.sources.database import Source, open_database

HAS_POSITIVE_DURATION = "finish_at > start_at"

_BOUNDARY_EVENTS_EXPR = "stack(2, start_at, true, finish_at, false) AS (at, is_start)"
_MICROS_PER_MINUTE = 60_000_000


def slot_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return slots that overlap other slots of the same trainer, with the overlap count.

    The count is the number of slots started before this one finishes, minus those finished by its
    start, minus one for the slot itself. Back-to-back slots do not overlap.
    """
    slots = open_database(spark, source)["schedule_trainer"].filter(
        HAS_POSITIVE_DURATION
    )
    events = slots.selectExpr("schedule_id", "trainer_id", _BOUNDARY_EVENTS_EXPR)
    start_flag = F.col("is_start").cast("int")
    return (
        order_groups(
            events, ["trainer_id"], ["at", "is_start", "schedule_id"], reread=True
        )
        .scan(begun=running_sum(start_flag), finished=running_sum(1 - start_flag))
        .rows.groupBy("schedule_id", "trainer_id")
        .agg(
            F.min("at").alias("start_at"),
            F.max("at").alias("finish_at"),
            F.expr("sum(if(is_start, -finished, begun)) - 1 AS overlapping_slots"),
        )
        .filter("overlapping_slots > 0")
    )


def trainer_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each trainer's offered time that has a confirmed booking, by month.

    Overlapping time is counted once: in start order, each slot contributes only the time after the
    latest finish of the preceding slots.
    """
    db = open_database(spark, source)
    confirmed = db["schedule_client"].filter("status = 'Confirmed'")
    booked_slots = confirmed.selectExpr("schedule_id", "true AS booked").distinct()
    slots = (
        db["schedule_trainer"]
        .filter(HAS_POSITIVE_DURATION)
        .withColumn("month", month_of("day"))
        .select("schedule_id", "trainer_id", "month", "start_at", "finish_at")
        .join(booked_slots, "schedule_id", "left")
    )
    booked_finish = F.when(F.col("booked"), F.col("finish_at"))

    def sum_covered_minutes(finish: Column, covered_until: str) -> Column:
        added_micros = F.greatest(
            micros_between(F.greatest("start_at", covered_until), finish), F.lit(0)
        )
        return coalesce_zero(F.sum(added_micros)) / _MICROS_PER_MINUTE

    return (
        order_groups(slots, ["trainer_id", "month"], ["start_at", "schedule_id"])
        .scan(
            offered_until=max_before("finish_at"),
            booked_until=max_before(booked_finish),
        )
        .rows.groupBy("trainer_id", "month")
        .agg(
            F.count("*").alias("slots"),
            F.count("booked").alias("booked_slots"),
            sum_covered_minutes(F.col("finish_at"), "offered_until").alias(
                "offered_minutes"
            ),
            sum_covered_minutes(booked_finish, "booked_until").alias("booked_minutes"),
        )
        .withColumn("utilization", F.col("booked_minutes") / F.col("offered_minutes"))
    )


def location_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent sessions per location and month, and when the peak first occurred."""
    group_cols = ["location", "month"]
    load_deltas = (
        active_sessions(open_database(spark, source))
        .filter(f"location IS NOT NULL AND {HAS_POSITIVE_DURATION}")
        .select(
            "location", month_of("day").alias("month"), F.expr(_BOUNDARY_EVENTS_EXPR)
        )
        .groupBy(*group_cols, "at")
        .agg(
            F.count_if("is_start").alias("starts"),
            F.expr("sum(if(is_start, 1, -1)) AS change"),
        )
    )
    return (
        order_groups(load_deltas, group_cols, ["at"])
        .scan(running=running_sum("change"))
        .rows.groupBy(*group_cols)
        .agg(
            F.sum("starts").alias("sessions"),
            F.max("running").alias("peak_sessions"),
            F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"),
        )
    )
