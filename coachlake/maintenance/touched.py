"""Filter the database to the stored rows relevant to a set of write requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.model import CORE_TABLES, TABLES, OnDelete, Table, enforced_foreign_keys
from coachlake.operators.joins import sparse_lookup, union_all
from coachlake.operators.staging import stage, stage_all
from coachlake.quality.requests import request_column_for, raw, value
from coachlake.session import concurrently
from coachlake.sources.database import Database


def select_affected_rows(db: Database, requests: DataFrame) -> Database:
    """Return the key and unique columns of the rows that can affect a request's outcome.

    These are the rows a request targets or references, the children of rows it may delete, and rows
    that may conflict on a unique constraint. Each table is semi-joined with staged, typed values,
    so nearly all other rows are filtered out before the shuffle.
    """
    key_columns = dict.fromkeys(
        request_column_for(TABLES[name].key) for name in CORE_TABLES
    )
    deletes = requests.filter("verb = 'delete'").select("table_name", *key_columns)
    request_keys, deletes = stage_all(requests.select(*key_columns), deletes)
    affected: dict[str, DataFrame] = {}

    def filter_table(name: str) -> DataFrame:
        table = TABLES[name]
        columns = [
            table.key,
            *(fk.column for fk in enforced_foreign_keys(table)),
            *table.unique,
        ]
        df = db[name].select(*dict.fromkeys(columns))
        referenced_keys = request_keys.select(
            raw(table.key).alias(table.key)
        ).distinct()
        lookup_dfs = [referenced_keys, *_cascade_parent_keys(table, deletes, affected)]
        if table.unique:
            lookup_dfs.append(
                _candidate_unique_values(
                    table, df.join(referenced_keys, table.key, "semi"), requests
                )
            )
        matched = union_all(
            sparse_lookup(df, values, values.columns, "semi") for values in lookup_dfs
        )
        return stage(matched.distinct())

    for depth in sorted(set(map(_cascade_depth, CORE_TABLES))):
        table_names = [name for name in CORE_TABLES if _cascade_depth(name) == depth]
        affected.update(
            zip(table_names, concurrently(db.spark, filter_table, table_names))
        )
    return Database(db.spark, [affected])


def _has_cascade_delete(name: str) -> bool:
    return any(fk.on_delete is OnDelete.CASCADE for fk in TABLES[name].foreign_keys)


def _cascade_depth(name: str) -> int:
    """Count the ancestor levels that must be filtered first because deletes cascade to them."""
    parents = [
        fk.parent
        for fk in enforced_foreign_keys(TABLES[name])
        if _has_cascade_delete(fk.parent)
    ]
    return max((_cascade_depth(parent) + 1 for parent in parents), default=0)


def _cascade_parent_keys(
    table: Table, deletes: DataFrame, affected: dict[str, DataFrame]
) -> list[DataFrame]:
    """Return DataFrames of parent keys that may be deleted, aliased to the referencing columns."""
    parent_key_dfs = []
    for fk in enforced_foreign_keys(table):
        parent_key = TABLES[fk.parent].key
        if fk.on_delete is not OnDelete.SET_NULL:
            direct_deletes = deletes.filter(F.col("table_name") == fk.parent)
            parent_key_dfs.append(
                direct_deletes.select(raw(parent_key).alias(fk.column)).distinct()
            )
        if _has_cascade_delete(fk.parent):
            parent_key_dfs.append(
                affected[fk.parent].select(F.col(parent_key).alias(fk.column))
            )
    return parent_key_dfs


def _candidate_unique_values(
    table: Table, referenced_rows: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the unique key's last-column values from the referenced rows and the requests."""
    last_column = table.unique[-1]
    requested = requests.filter(F.col("table_name") == table.name).select(
        value(table, last_column)
    )
    return stage(referenced_rows.select(last_column).union(requested).distinct())
