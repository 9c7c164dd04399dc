"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def true_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array with one element per SQL condition: its name if true, otherwise null."""
    return F.array(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )


def coalesce_zero(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def nulls_last(value: ColumnLike) -> list[Column]:
    """Return ascending, nulls-last sort keys. Unlike `asc_nulls_last`, they work in structs."""
    return [F.isnull(value), column(value)]


def labels(**literals: str) -> list[Column]:
    """Return a string literal column for each keyword argument, aliased to its name."""
    return [F.lit(value).alias(name) for name, value in literals.items()]
