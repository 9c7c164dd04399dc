"""Deterministic random values derived only from a seed and the row key.

`F.rand` depends on row order and partitioning, so a retried task could produce different values.
Hashing the key gives the same value across partitions and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike


class KeyedRandom:
    """Uniform random values for rows identified by `keys`. Each tag gives independent values."""

    def __init__(self, seed: int | str, *keys: ColumnLike):
        self._seed = seed
        self._keys = keys

    def bits(self, tag: str) -> Column:
        """Return a random long in [0, 2**63)."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self._seed}/{tag}"), *self._keys), 1
        )

    def below(self, tag: str, limit: Column | int) -> Column:
        """Return a random long in [0, `limit`)."""
        return self.bits(tag) % limit

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a random int between `low` and `high`, inclusive."""
        return (self.below(tag, high - low + 1) + low).cast("int")

    def amount(self, tag: str, low: int, high: int) -> Column:
        """Return a random decimal with scale 2 between `low` and `high`, inclusive."""
        return self.integer(tag, low * 100, high * 100) * Decimal("0.01")

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        return F.element_at(F.lit(list(options)), self.integer(tag, 1, len(options)))
