"""Exact decimal arithmetic. All rounding is to two decimal places, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def percent_of(amount: ColumnLike, percent: ColumnLike) -> Column:
    """Return `percent` percent of `amount`, rounded."""
    return F.round(column(amount) * column(percent) * Decimal("0.01"), 2).cast(
        AMOUNT_TYPE
    )


def ratio(
    dividend: ColumnLike, divisor: ColumnLike, result_type: str = AMOUNT_TYPE
) -> Column:
    """Return the exact quotient rounded once, or null if the divisor is 0.

    Spark's decimal division and `avg` already round, so rounding their result again can be off by
    a cent. Truncating the quotient to three decimal places avoids this double rounding. Truncation
    subtracts the remainder because `div` would overflow at 64 bits.
    """
    scaled = column(dividend) * Decimal(1000)
    divisor = F.nullif(column(divisor), F.lit(0))
    thousandths = (scaled - scaled % divisor) / divisor
    return F.round(thousandths * Decimal("0.001"), 2).cast(result_type)


def percentage(
    part: ColumnLike, whole: ColumnLike, result_type: str = AMOUNT_TYPE
) -> Column:
    """Return `part` as a rounded percentage of `whole`, or null if `whole` is 0."""
    return ratio(column(part) * 100, whole, result_type)


def exact_mean(value: ColumnLike) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded once."""
    return ratio(F.sum(value), F.count(value))


def total(amount: ColumnLike) -> Column:
    """Return an aggregate expression for the sum of the non-null amounts, defaulting to 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
