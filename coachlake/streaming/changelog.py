"""Keyed tables that streaming jobs maintain as append-only changelogs.

Each micro-batch appends its upserted rows, plus a tombstone for each deleted key, under the next
`revision`. The table's current state is the latest revision of each key, excluding tombstones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachlake.operators.joins import lookup, union_all
from coachlake.sources.warehouse import Append, Warehouse


@dataclass(frozen=True)
class ChangeLog:
    """A changelog table with at most one current row per `key`. `columns` is a DDL string."""

    name: str
    columns: str
    key: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, revision long, live boolean")

    def current(
        self, warehouse: Warehouse, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the full or partial keys in `among`."""
        changelog_df = warehouse[self.name]
        if among is not None:
            changelog_df = lookup(
                changelog_df, among, among.columns, "semi", match_nulls=True
            )
        latest_entry = F.max_by(F.struct("*"), F.struct("revision", "live")).alias(
            "last"
        )
        latest_df = changelog_df.groupBy(*self.key).agg(latest_entry).select("last.*")
        return latest_df.filter("live").drop("revision", "live")

    def upsert(
        self,
        warehouse: Warehouse,
        updates_df: DataFrame,
        retired: DataFrame | None = None,
    ) -> Append:
        """Build an `Append` that deletes the keys in `retired` and then upserts `updates_df`."""
        change_dfs = [updates_df.withColumn("live", F.lit(True))]
        if retired is not None:
            change_dfs.append(
                retired.select(*self.key).withColumn("live", F.lit(False))
            )
        revision_df = union_all(change_dfs).withColumn(
            "revision", F.lit(warehouse.version + 1)
        )
        return Append(self.name, revision_df.to(self.schema))
