"""Booking reminders, consistency checks, rebooking offers and funnel metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.analytics.calendars import HAS_POSITIVE_DURATION
from coachlake.defaults import TODAY
from coachlake.functions.columns import true_condition_names
from coachlake.functions.times import month_of
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import as_of_join
from coachlake.reports.facts import booked_sessions, clients
from coachlake.sources.database import Source, open_database

IS_ACTIVE_BOOKING = "status IN ('Pending', 'Confirmed')"

# A rule can only be violated if all the values it compares are non-null.
_CONSISTENCY_RULES = {
    "slot_mismatch": "schedule_id <> booked_schedule_id",
    "foreign_package": "owner_phone <> client_phone",
    "expired_package": "day > valid",
    "cancelled_booking": "status = 'Completed' AND booking_status = 'Cancelled'",
    "repeated_booking": "session_id > first_session_id",
}


def session_reminders(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return each known client's next planned session, with its time, location and trainer.

    Sessions with a cancelled booking are excluded.
    """
    db = open_database(spark, source)
    uncancelled_bookings = db["schedule_client"].filter(
        "status IS DISTINCT FROM 'Cancelled'"
    )
    detail_cols = [
        "session_id",
        "type_session",
        "day",
        "start_at",
        "location",
        "trainer_id",
    ]
    return (
        booked_sessions(db.with_tables(schedule_client=uncancelled_bookings))
        .filter((F.col("status") == "Planned") & (F.col("day") >= today))
        .groupBy("client_phone")
        .agg(
            F.min_by(
                F.struct(*detail_cols), F.struct("day", "start_at", "session_id")
            ).alias("next"),
            F.count("*").alias("upcoming_sessions"),
        )
        .join(clients(db, "first_name_client"), "client_phone")
        .select(
            "client_phone",
            "first_name_client",
            "next.*",
            F.datediff("next.day", F.lit(today)).alias("days_until"),
            "upcoming_sessions",
        )
    )


def session_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions that are inconsistent with their booking or package.

    Covers rules that no declared constraint enforces, with one row per session and violated `rule`.
    """
    db = open_database(spark, source)
    sessions = db["training_session"]
    bookings = db["schedule_client"].withColumnsRenamed(
        {"schedule_id": "booked_schedule_id", "status": "booking_status"}
    )
    packages = db["training_package"].withColumnRenamed("client_phone", "owner_phone")
    reused_bookings = (
        sessions.groupBy("slot_id")
        .agg(
            F.min("session_id").alias("first_session_id"),
            F.count("*").alias("sessions"),
        )
        .filter("sessions > 1")
    )
    return (
        lookup(sessions, reused_bookings, "slot_id")
        .join(bookings, "slot_id", "left")
        .join(packages, "package_id", "left")
        .join(db["schedule_trainer"], "schedule_id", "left")
        .select(
            "session_id",
            F.explode(true_condition_names(_CONSISTENCY_RULES)).alias("rule"),
        )
        .filter("rule IS NOT NULL")
    )


def next_open_slot(spark: SparkSession, source: Source) -> DataFrame:
    """Match each cancelled booking to the same trainer's next open slot, if there is one.

    A slot is open if it is available, has a positive duration and has no active booking. Slots are
    not reserved, so several bookings may be offered the same one.
    """
    db = open_database(spark, source)
    slots = db["schedule_trainer"]
    bookings = db["schedule_client"]
    open_slots = (
        slots.filter(f"is_available AND {HAS_POSITIVE_DURATION}")
        .select("schedule_id", "trainer_id", "start_at")
        .join(
            bookings.filter(IS_ACTIVE_BOOKING).select("schedule_id").distinct(),
            "schedule_id",
            "anti",
        )
    )
    cancelled = (
        bookings.filter("status = 'Cancelled'")
        .join(slots, "schedule_id")
        .select("slot_id", "client_phone", "trainer_id", "start_at")
    )
    sort_keys = ("start_at", "slot_id"), ("start_at", "schedule_id")
    return as_of_join(
        cancelled, open_slots, "trainer_id", *sort_keys, ahead=True
    ).selectExpr(
        "slot_id",
        "client_phone",
        "trainer_id",
        "match.schedule_id AS offered_schedule_id",
        "match.start_at AS offered_start_at",
    )


def booking_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trainer's monthly booking funnel: confirmation, session, completion, payment.

    All metrics count bookings, and each step includes only those that reached the previous step.
    """
    db = open_database(spark, source)
    is_completed = F.col("status") == "Completed"
    is_confirmed = F.col("status") == "Confirmed"
    paid_packages = (
        db["payment"]
        .filter(is_completed)
        .selectExpr("package_id", "true AS package_paid")
    )
    step_flags = (
        lookup(db["training_session"], paid_packages.distinct(), "package_id")
        .groupBy("slot_id")
        .agg(
            F.lit(True).alias("with_session"),
            F.bool_or(is_completed).alias("completed"),
            F.bool_or(is_completed & F.col("package_paid")).alias("paid"),
        )
    )
    return (
        db["schedule_client"]
        .join(step_flags, "slot_id", "left")
        .join(db["schedule_trainer"], "schedule_id")
        .groupBy("trainer_id", month_of("day").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
            F.count_if(is_confirmed).alias("confirmed"),
            *(
                F.count_if(is_confirmed & F.col(step)).alias(step)
                for step in step_flags.columns[1:]
            ),
        )
    )
