"""Match days to the periods that contain them, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day numbers are 32-bit, so cells of 2**0 to 2**31 days can cover any period.
_LEVELS = "explode(sequence(0, 31)) AS level"
_FIRST_DAY, _LAST_DAY = -(2**31), 2**31 - 1


def min_active_value_by_day(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the minimum `value` of the periods containing each distinct `day`, if there are any.

    Periods run from `first_day` to `last_day` inclusive, and a null bound is unbounded. The
    calendar is divided into dyadic intervals (cells) of 1, 2, 4, ... days. A period is covered by
    the first and last fully contained cell of each size, and a day falls in one cell of each size.
    The cost is therefore linear in days plus periods, regardless of period length or overlap.
    """
    cells = (
        periods.selectExpr(
            "value",
            f"coalesce(unix_date(first_day), {_FIRST_DAY}L) AS start",
            f"coalesce(unix_date(last_day), {_LAST_DAY}L) + 1 AS stop",
            _LEVELS,
        )
        .selectExpr(
            "value",
            "level",
            "shiftright(start - 1, level) + 1 AS first_cell",
            "shiftright(stop, level) - 1 AS last_cell",
        )
        .filter("first_cell <= last_cell")
        .select(
            "value",
            "level",
            F.explode(F.array("first_cell", "last_cell")).alias("cell"),
        )
        .groupBy("level", "cell")
        .agg(F.min("value").alias("value"))
    )
    return (
        days.select("day")
        .distinct()
        .selectExpr("day", _LEVELS)
        .withColumn("cell", F.expr("shiftright(bigint(unix_date(day)), level)"))
        .join(cells, ["level", "cell"])
        .groupBy("day")
        .agg(F.min("value").alias("value"))
    )
