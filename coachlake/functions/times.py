"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, column


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def span(**components: Column | int) -> Column:
    """Build a day-time interval from `days`, `hours`, `mins` and `secs`."""
    return F.make_dt_interval(
        **{unit: F.lit(amount) for unit, amount in components.items()}
    )


def day_of(timestamp: ColumnLike) -> Column:
    return column(timestamp).cast("date")


def month_of(timestamp: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def month_number(day: ColumnLike) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def weeks_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of weeks from `start` to `end`, rounded down."""
    return F.floor(F.datediff(end, start) / 7).cast("int")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of microseconds between two TIMESTAMP_NTZ values."""
    seconds = (column(end) - column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")
