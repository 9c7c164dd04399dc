"""Fact tables that enrich payments with amounts, and sessions with client, date and location.

Payment amounts are not stored; they are derived from the package and discount. A session gets its
client from its booking, and its date and location from its own slot rather than the booking's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.money import AMOUNT_TYPE, percent_of, ratio
from coachlake.functions.times import month_of
from coachlake.operators.joins import lookup
from coachlake.sources.database import Database, Source, open_database

# Keywords that identify each place type. The first matching type takes precedence.
PLACE_KEYWORDS = {
    "Gym": ("gym",),
    "Online": ("online", "home"),
    "Outdoor": ("outdoor",),
}
OTHER_PLACE = "Other"


def place_type(location: Column) -> Column:
    """Classify a free-text location using case-insensitive substring matching."""
    matches = [
        F.when(location.rlike("(?i)" + "|".join(keywords)), name)
        for name, keywords in PLACE_KEYWORDS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_PLACE))


def clients(db: Database, *columns: str) -> DataFrame:
    """Return clients with `phone` aliased to `client_phone`, the join key used by other tables."""
    return db["client_profile"].selectExpr("phone AS client_phone", *columns)


def sales(db: Database) -> DataFrame:
    """Return completed payments for existing packages, with gross, discount and net amounts.

    A missing discount counts as 0 percent, and discount validity periods are not checked. Amounts
    are rounded separately, so net can differ from gross minus discount by a cent.
    """
    discount_pct = coalesce_zero("discount_value")
    completed_df = db["payment"].filter("status = 'Completed'")
    prices_df = db["training_package"].select("package_id", "price_package")
    return (
        lookup(completed_df, prices_df, "package_id", "inner")
        .join(db["discount"], "discount_id", "left")
        .withColumns(
            {
                "gross_amount": F.col("price_package").cast(AMOUNT_TYPE),
                "discount_amount": percent_of("price_package", discount_pct),
                "net_amount": percent_of("price_package", 100 - discount_pct),
            }
        )
    )


def priced_sessions(db: Database) -> DataFrame:
    """Return sessions whose slot, booking and package all exist, with the price per session."""
    packages_df = db["training_package"].select(
        "package_id",
        "price_package",
        "number_sessions",
        ratio("price_package", "number_sessions").alias("price_per_session"),
    )
    return booked_sessions(db).join(packages_df, "package_id")


def booked_sessions(db: Database) -> DataFrame:
    """Return sessions joined to their own slot, with `client_phone` from their booking."""
    return (
        db["training_session"]
        .join(db["schedule_client"].select("slot_id", "client_phone"), "slot_id")
        .join(db["schedule_trainer"], "schedule_id")
    )


def visits(db: Database) -> DataFrame:
    """Return completed sessions with a date and a `client_phone`, which may match no profile."""
    return booked_sessions(db).filter(
        "status = 'Completed' AND client_phone IS NOT NULL"
    )


def active_sessions(db: Database) -> DataFrame:
    """Return planned and completed sessions joined to their own slot, with its `place_type`."""
    slots_df = db["schedule_trainer"].withColumn(
        "place_type", place_type(F.col("location"))
    )
    sessions_df = db["training_session"].filter("status IN ('Planned', 'Completed')")
    return sessions_df.join(slots_df, "schedule_id")


def priced_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gross, discount and net amounts of each completed payment.

    Each payment is assigned the full package price, even if the package is paid for twice.
    """
    return sales(open_database(spark, source)).select(
        "payment_id", "client_phone", "gross_amount", "discount_amount", "net_amount"
    )


def session_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session with its trainer, client and price (null for a zero-session package)."""
    return priced_sessions(open_database(spark, source)).select(
        "session_id",
        "type_session",
        "status",
        "duration",
        "trainer_id",
        "client_phone",
        "price_package",
        "number_sessions",
        "price_per_session",
    )


def session_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month and place type of each planned or completed session."""
    return active_sessions(open_database(spark, source)).select(
        "session_id", "location", "status", month_of("day").alias("month"), "place_type"
    )
