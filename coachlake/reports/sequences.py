"""Lag and lead reports that compare each row with the same client's previous or next row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import nulls_last
from coachlake.functions.times import micros_between
from coachlake.operators.ordered import next_row, order_groups, previous_row
from coachlake.reports.facts import booked_sessions, clients
from coachlake.sources.database import Source, open_database


def payment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment with the client's previous one, to show payment frequency and delays.

    All statuses are included. Rows are sorted by client and time, with null dates last and ties
    broken by id. Payments with a null `client_phone` form a single group.
    """
    columns = ["payment_id", "client_phone", "date_payment", "package_id", "status"]
    payments_by_client = order_groups(
        open_database(spark, source)["payment"].select(*columns),
        by=nulls_last("client_phone"),
        order=[*nulls_last("date_payment"), "payment_id"],
        sort=True,
        reread=True,
    )
    return payments_by_client.scan(
        before=previous_row("date_payment", "package_id")
    ).rows.select(
        *columns,
        F.col("before.date_payment").alias("prev_payment_date"),
        micros_between("before.date_payment", "date_payment").alias(
            "micros_since_prev_payment"
        ),
        F.col("before.package_id").alias("prev_package_id"),
    )


def next_session(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session of an existing client with their next session date and the gap in days.

    Past and cancelled sessions are included. Rows are sorted by client and day.
    """
    db = open_database(spark, source)
    sessions_df = (
        booked_sessions(db)
        .select("session_id", "client_phone", "day", "type_session", "status")
        .join(clients(db), "client_phone", "semi")
    )
    sessions_by_client = order_groups(
        sessions_df, ["client_phone"], ["day", "session_id"], sort=True
    )
    return sessions_by_client.scan(after=next_row("day")).rows.select(
        "session_id",
        "client_phone",
        F.col("day").alias("current_session_date"),
        F.col("after.day").alias("next_session_date"),
        F.datediff("after.day", "day").alias("days_until_next_session"),
        "type_session",
        "status",
    )
