"""Append a DataFrame to a table, with casts, defaults, serial keys and constraint checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.parsing import cast_or_fail
from coachlake.model import TABLES, Table
from coachlake.operators.joins import union_all
from coachlake.operators.ordered import order_groups, position
from coachlake.quality.stored import refuse, violations
from coachlake.session import concurrently
from coachlake.sources.database import Database, open_database
from coachlake.sources.warehouse import Append, Warehouse, SetFolders


def append_batch(
    warehouse: Warehouse,
    table_name: str,
    batch: DataFrame,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically append a batch to a warehouse table and return the rows as stored.

    Serial keys are assigned in `order_by` order, which defaults to all columns. If any row violates
    a constraint, `RuleViolation` is raised and the table is left unchanged.
    """
    table = TABLES[table_name]
    unknown_cols = set(batch.columns) - set(table.columns) - set(order_by)
    if unknown_cols:
        raise ValueError(f"{table_name} has no columns {sorted(unknown_cols)}")
    warehouse.create({table_name: table.schema})
    db = open_database(warehouse.spark, warehouse)
    if table.serial:
        numbered = (
            order_groups(batch, [], order_by or batch.columns)
            .scan(_number=position())
            .rows
        )
        batch = numbered.withColumn(
            table.key, max_serial_key(db, table) + F.col("_number")
        )
    warehouse.commit(
        with_validation(
            db, db.extended(table_name, conform_to_schema(batch, table), warehouse)
        )
    )
    return warehouse.last_appended(table_name)


def max_serial_key(db: Database, table: Table) -> Column:
    """Return the maximum serial key, or 0 if the table is empty. New keys continue from it."""
    return db[table.name].agg(coalesce_zero(F.max(table.key))).scalar()


def conform_to_schema(batch: DataFrame, table: Table) -> DataFrame:
    """Cast the batch to the table's schema, filling missing columns with their default or null.

    Explicit nulls are preserved. A value that cannot be cast fails the job.
    """
    source_types = {field.name: field.dataType for field in batch.schema}

    def conform_column(name: str) -> Column:
        target_type = table.columns[name]
        if name not in source_types:
            return F.lit(table.defaults.get(name)).cast(target_type)
        return (
            F.col(name)
            if source_types[name] == target_type
            else cast_or_fail(name, target_type)
        )

    return batch.select(*(conform_column(name).alias(name) for name in table.columns))


def with_validation(
    db: Database, change: Append, on_violations: Callable[[DataFrame], None] = refuse
) -> Append:
    """Return a copy of the append that reports constraint violations, by default by raising."""
    table = TABLES[change.name]
    return replace(
        change,
        check=lambda df: on_violations(violations(db, table, df, db[table.name])),
    )


def write_validated(
    db: Database, warehouse: Warehouse, changes: Sequence[Append]
) -> list[SetFolders]:
    """Write appends to different tables without committing, and raise on a constraint violation.

    A single query validates them all, so a shared parent table's keys are read and shuffled once.
    """
    violation_dfs: list[DataFrame] = []

    def write(change: Append) -> SetFolders:
        listing = with_validation(db, change, violation_dfs.append).write_to(warehouse)
        return SetFolders(
            change.name, StructType.fromJson(listing.schema), listing.folders
        )

    pending_changes = concurrently(db.spark, write, changes)
    refuse(union_all(violation_dfs))
    return pending_changes
