"""Static reference data for populating a new database."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coachlake.model import TABLES

# Supported countries and their dialling codes.
COUNTRIES = {
    "Norway": "+47",
    "Sweden": "+46",
    "Denmark": "+45",
    "Germany": "+49",
    "Poland": "+48",
}

# Values sampled for the categorical columns of generated rows.
GENDERS = ("M", "F")
GOALS = ("Lose weight", "Build muscle", "Maintain fitness")
LOCATIONS = ("Gym A", "Gym B", "Outdoor Park", "Home Visit")
BOOKING_STATUSES = ("Pending", "Confirmed", "Cancelled")
SESSION_TYPES = ("Strength", "Cardio", "Yoga", "Pilates")
SESSION_STATUSES = ("Planned", "Completed", "Cancelled")
NEWS_TITLES = (
    "Training Tips",
    "Nutrition Advice",
    "Workout Plan",
    "Client Success",
    "New Program",
)
NEWS_CHANNELS = ("Website", "Instagram", "YouTube", "Newsletter")
PAYMENT_METHODS = ("Card", "Cash", "Bank Transfer")
PAYMENT_STATUSES = ("Completed", "Pending", "Failed")

# Fictional names for generated clients.
FIRST_NAMES = ("Astrid", "Jonas", "Maja", "Nils", "Sofie", "Tomas")
LAST_NAMES = ("Dahl", "Fischer", "Holm", "Nowak", "Strand", "Vinter")


def countries(spark: SparkSession) -> DataFrame:
    """Return the country reference table."""
    return _create_dataframe(spark, "country", list(COUNTRIES.items()))


def build_reference_tables(spark: SparkSession, today: date) -> dict[str, DataFrame]:
    """Build the default source for a new database: one trainer and five standard discounts."""

    def day_at(offset: int) -> date:
        return today + timedelta(days=offset)

    # ID, name, percentage and validity period of each standard discount.
    discounts = [
        (1, "Welcome Bonus", Decimal(10), day_at(0), day_at(30)),
        (2, "Seasonal Offer", Decimal(15), day_at(-10), day_at(20)),
        (3, "Black Friday", Decimal(25), date(2025, 11, 29), date(2025, 12, 1)),
        (4, "Old Client", Decimal(20), None, None),
        (5, "Referral", Decimal(5), day_at(0), day_at(60)),
    ]
    return {
        "trainer": _create_dataframe(
            spark, "trainer", [(1, "Head", "Coach", "General fitness")]
        ),
        "discount": _create_dataframe(spark, "discount", discounts),
    }


def _create_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    # Unlike a list of tuples, an Arrow table gives Spark a relation with size statistics.
    table = TABLES[table_name]
    return spark.createDataFrame(
        pa.table(dict(zip(table.columns, zip(*rows)))), table.schema
    )
