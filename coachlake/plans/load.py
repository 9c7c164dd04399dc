"""Load a database snapshot into a warehouse."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachlake.functions.columns import labels
from coachlake.model import (
    CORE_TABLES,
    TABLES,
    TEXT,
    ForeignKey,
    Table,
    dependency_levels,
    enforced_foreign_keys,
)
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.stored import find_missing_values, refuse, find_duplicates
from coachlake.session import concurrently
from coachlake.sources import files
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Target, Warehouse, SetFolders, open_target

_QUARANTINE_SUFFIX = "_quarantine"


@cleans_up
def load_snapshot(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    countries: bool = False,
) -> DataFrame:
    """Load a snapshot into typed tables in dependency order, quarantining invalid rows.

    A duplicate primary key or a null in a required column rejects the whole snapshot. Rows whose
    parent was not loaded, or that duplicate a unique value of a row with a lower key, go to
    `<table>_quarantine` with their `broken_rules`. With `countries`, the country table is also
    loaded and the clients' foreign key to it is enforced.

    The previous snapshot stays visible until one atomic commit replaces it. Rerunning on the same
    snapshot resumes after the last completed dependency level. Returns row counts per table.
    """
    copy = open_database(spark, source)
    warehouse = open_target(spark, target, "snapshot")
    names = list(TABLES if countries else CORE_TABLES)
    fingerprint = copy.fingerprint(names)
    if warehouse.progress.get("loaded_copy") != fingerprint:
        refuse(union_all(_find_corruption(TABLES[name], copy[name]) for name in names))
        warehouse.create({name: TABLES[name].schema for name in names})
        written = _write_levels(copy, warehouse, names, fingerprint)
        warehouse.commit(
            *(
                SetFolders(name, _schema(name), [folder])
                for name, folder in written.items()
            ),
            progress={"loaded_copy": fingerprint, "loading": {}},
        )
    return _row_counts(copy, warehouse, names)


def _write_levels(
    copy: Database, warehouse: Warehouse, names: list[str], fingerprint: str
) -> dict[str, str]:
    """Write each table and its quarantine without publishing, checkpointing folders per level."""
    spark = copy.spark
    saved = warehouse.progress.get("loading", {}).get(fingerprint, {})
    can_resume = all(
        files.is_folder(spark, f"{warehouse.folder}/{p}") for p in saved.values()
    )
    written = dict(saved) if can_resume else {}

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(_schema(name)).parquet(
            f"{warehouse.folder}/{written[name]}"
        )

    for level in dependency_levels(names):
        if level[0].name not in written:
            outputs = ChainMap(
                *concurrently(
                    spark,
                    partial(_split_valid_and_quarantined, copy, read_table, names),
                    level,
                )
            )
            folders = concurrently(
                spark, lambda item: warehouse.write(*item), outputs.items()
            )
            written.update(zip(outputs, folders))
            warehouse.commit(progress={"loading": {fingerprint: written}})
    return written


def _schema(name: str) -> StructType:
    schema = TABLES[name.removesuffix(_QUARANTINE_SUFFIX)].schema
    return (
        schema.add("broken_rules", TEXT)
        if name.endswith(_QUARANTINE_SUFFIX)
        else schema
    )


def _find_corruption(table: Table, df: DataFrame) -> DataFrame:
    return find_missing_values(table, df).union(
        find_duplicates(table, "primary_key", [table.key], df)
    )


def _split_valid_and_quarantined(
    copy: Database, loaded: Callable[[str], DataFrame], names: list[str], table: Table
) -> dict[str, DataFrame]:
    """Split a table into valid and quarantined rows.

    Constraints are checked on the key columns only. Invalid rows are then removed by an anti join,
    which avoids shuffling the full rows as long as the invalid keys are small enough to broadcast.
    """
    parents = {fk: loaded(fk.parent) for fk in enforced_foreign_keys(table, names)}
    df = copy[table.name]
    violations = _find_violations(table, df, parents)
    if violations:
        broken_rules = F.concat_ws(",", F.sort_array(F.collect_set("rule"))).alias(
            "broken_rules"
        )
        invalid_keys = stage(union_all(violations).groupBy(table.key).agg(broken_rules))
    else:
        invalid_keys = df.select(table.key, *labels(broken_rules="")).limit(0)
    return {
        table.name: df.join(invalid_keys, table.key, "anti"),
        table.name + _QUARANTINE_SUFFIX: df.join(invalid_keys, table.key),
    }


def _find_violations(
    table: Table, df: DataFrame, parents: dict[ForeignKey, DataFrame]
) -> list[DataFrame]:
    """Return one DataFrame per constraint with the keys of the rows that violate it."""
    violations = {}
    for fk, parent_df in parents.items():
        parent_keys = parent_df.select(TABLES[fk.parent].key).toDF(fk.column)
        non_null_df = df.filter(F.isnotnull(fk.column))
        violations[f"foreign_key:{fk.column}"] = non_null_df.join(
            parent_keys, fk.column, "anti"
        )
    if table.unique:
        duplicate_groups = (
            df.groupBy(*table.unique)
            .agg(F.min(table.key).alias("first_key"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        is_duplicate = F.col(table.key) > F.col("first_key")
        violations["unique"] = lookup(
            df, duplicate_groups, table.unique, "inner"
        ).filter(is_duplicate)
    return [
        invalid.select(table.key, *labels(rule=rule))
        for rule, invalid in violations.items()
    ]


def _row_counts(copy: Database, warehouse: Warehouse, names: list[str]) -> DataFrame:
    readers = {
        "rows_read": lambda name: copy[name],
        "rows_loaded": lambda name: warehouse[name],
        "rows_quarantined": lambda name: warehouse[name + _QUARANTINE_SUFFIX],
    }
    counts = union_all(
        read_table(name).agg(*labels(table_name=name), F.count("*").alias(column))
        for name in names
        for column, read_table in readers.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.sum(column).alias(column) for column in readers)
    )
