"""Constraint checks for whole tables or batches of rows.

Findings share a schema: `table_name`, `rule`, `key` (offending value as a string) and `row_count`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import any_of, labels
from coachlake.model import (
    BULK_TABLES,
    TABLES,
    ForeignKey,
    Table,
    enforced_foreign_keys,
)
from coachlake.operators.joins import union_all
from coachlake.session import parallelism
from coachlake.sources.database import Database, Source, open_database

_EXAMPLES_IN_ERROR = 5


class RuleViolation(ValueError):
    """Raised when rows are rejected for violating a constraint."""


def audit_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Find all primary key, unique, not-null and foreign key violations in the stored tables.

    Parquet does not enforce constraints, so use this as a health check on any copy of the database.
    """
    db = open_database(spark, source)
    return union_all(
        violations(db, t, db[t.name]) for t in TABLES.values() if t.name in db
    )


def audit_bulk_load(spark: SparkSession, source: Source) -> DataFrame:
    """Find all constraint violations that `bulk_load` would introduce into the stored tables.

    Incoming rows are checked against each other, the stored rows and the country list, if present.
    Violations involving only stored rows are ignored, as are rows for tables outside `BULK_TABLES`.
    """
    db = open_database(spark, source)
    batches = {
        name: db["bulk_load"]
        .filter(F.col("table_name") == name)
        .select(*TABLES[name].columns)
        for name in BULK_TABLES
    }
    return union_all(
        violations(db, TABLES[name], batches[name], db[name]) for name in batches
    )


def violations(
    db: Database, table: Table, df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return all constraint violations in `df`, including key conflicts with `existing_df`."""
    findings = [
        find_missing_values(table, df),
        find_duplicates(table, "primary_key", [table.key], df, existing_df),
        *(find_orphans(db, table, fk, df) for fk in enforced_foreign_keys(table, db)),
    ]
    if table.unique:
        findings.append(find_duplicates(table, "unique", table.unique, df, existing_df))
    return union_all(findings)


def refuse(findings: DataFrame) -> None:
    """Raise `RuleViolation` if `findings` is not empty."""
    # Without a sort, take() would scan partitions over several jobs, usually finding nothing.
    examples = findings.orderBy("table_name", "rule", "key").take(_EXAMPLES_IN_ERROR)
    if examples:
        messages = (
            f"{row.table_name} breaks {row.rule} at {row.key}" for row in examples
        )
        raise RuleViolation("; ".join(messages))


def find_missing_values(table: Table, df: DataFrame) -> DataFrame:
    """Find nulls in required columns, reported by primary key."""
    violated_rules = [
        F.when(F.isnull(column), f"not_null:{column}") for column in table.required
    ]
    return (
        df.filter(any_of(map(F.isnull, table.required)))
        .select(
            F.explode(F.array(*violated_rules)).alias("rule"),
            F.col(table.key).cast("string"),
        )
        .toDF("rule", "key")
        .filter("rule IS NOT NULL")
        .groupBy(*labels(table_name=table.name), "rule", "key")
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicates(
    table: Table,
    rule: str,
    columns: Sequence[str],
    df: DataFrame,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Find duplicate values of the given key columns. Keys containing a null never conflict."""
    keys_df = _non_null_keys(df, *columns)
    if existing_df is not None:
        keys_df = keys_df.union(
            existing_df.select(*columns).join(keys_df.distinct(), [*columns], "semi")
        )
    key = F.concat_ws("|", *columns).alias("key")
    counts_df = (
        _repartition_by_keys(keys_df, *columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
    )
    duplicates_df = counts_df.filter("row_count > 1")
    return duplicates_df.select(
        *labels(table_name=table.name, rule=rule), key, "row_count"
    )


def find_orphans(
    db: Database, table: Table, fk: ForeignKey, df: DataFrame
) -> DataFrame:
    """Find non-null foreign key values with no matching row in the parent table."""
    counts_df = (
        df.filter(F.isnotnull(fk.column))
        .groupBy(F.col(fk.column).alias("key"))
        .agg(F.count("*").alias("row_count"))
    )
    return anti_join_parent(db, TABLES[fk.parent], counts_df).select(
        *labels(table_name=table.name, rule=f"foreign_key:{fk.column}"),
        F.col("key").cast("string"),
        "row_count",
    )


def anti_join_parent(db: Database, parent: Table, counts_df: DataFrame) -> DataFrame:
    """Return the rows of `counts_df` whose `key` is missing from the parent table.

    Parent keys are never collected to the driver, and the counts are co-partitioned with them.
    """
    parent_keys_df = _repartition_by_keys(
        _non_null_keys(db[parent.name], parent.key), parent.key
    ).toDF("parent_key")
    # An anti join may be pushed below the aggregation, sending all rows of a hot key to one task.
    joined_df = counts_df.join(
        parent_keys_df.hint("merge"), F.col("key") == F.col("parent_key"), "left"
    )
    return joined_df.filter("parent_key IS NULL").drop("parent_key")


def _non_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    # Selecting a table's keys identically across checks lets Spark reuse one scan and shuffle.
    return df.select(*keys).filter(~any_of(map(F.isnull, keys)))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    # Set the partition count explicitly: key-only data compresses so well that AQE would otherwise
    # coalesce many millions of rows into one task.
    return df.repartition(parallelism(df.sparkSession), *keys)
