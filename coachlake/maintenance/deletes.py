"""Delete jobs that preserve referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels, coalesce_zero
from coachlake.model import (
    CORE_TABLES,
    TABLES,
    OnDelete,
    Table,
    children_of,
    dependency_levels,
)
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.requests import filter_deliveries, deduplicate_requests, raw
from coachlake.session import concurrently
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Replace, Target, Warehouse, open_target

_REFERENCED_TABLES = ("schedule_client", "training_package", "discount")


class DeletePlan(NamedTuple):
    """The updated tables, the `key` of each deleted row, and the blockers of rejected deletes."""

    tables: dict[str, DataFrame]
    deleted: DataFrame
    blockers: DataFrame


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Count the referencing rows that block each requested delete of an existing row.

    Each delete is evaluated independently. Cascades are followed, so a slot is blocked by sessions
    that reference either the slot or its bookings.
    """
    db = open_database(spark, source)

    def get_blockers(table: Table) -> DataFrame:
        return _format_blockers(
            table, _count_blockers(db, table, _stored(db, table, _requested(db, table)))
        )

    parent_tables = [TABLES[name] for name in CORE_TABLES if children_of(name)]
    return union_all(concurrently(spark, get_blockers, parent_tables))


@cleans_up
def delete_slots_cascade(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested slots, cascade to their bookings, and return the remaining bookings.

    A delete is rejected if a session references the slot or one of its bookings. Rejection reasons
    are written to `refused_slot_deletes`.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "delete_slots")
    plan = plan_delete(
        db, "schedule_trainer", _requested(db, TABLES["schedule_trainer"])
    )
    _replace(warehouse, **plan.tables, refused_slot_deletes=plan.blockers)
    return warehouse["schedule_client"]


@cleans_up
def delete_trainers_set_null(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested trainers and set their clients' `trainer_id` to null.

    A delete is rejected if the trainer still has slots or posts. Rejection reasons are written to
    `refused_trainer_deletes`, and the removed client-trainer assignments to `detached_clients`.
    Returns all clients with a `detached` flag.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "delete_trainers")
    plan = plan_delete(db, "trainer", _requested(db, TABLES["trainer"]))
    assignments = db["client_profile"].select("phone", "trainer_id")
    deleted_trainers = plan.deleted.toDF("trainer_id")
    _replace(
        warehouse,
        **plan.tables,
        refused_trainer_deletes=plan.blockers,
        detached_clients=lookup(assignments, deleted_trainers, "trainer_id", "semi"),
    )
    detached = warehouse["detached_clients"].selectExpr("phone", "true AS detached")
    return (
        warehouse["client_profile"]
        .join(detached, "phone", "left")
        .fillna({"detached": False})
    )


@cleans_up
def delete_unreferenced_rows(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested bookings, packages and discounts that no session or payment references.

    Returns each requested key with its `requests` and `blocking_rows` counts, the `outcome`
    (`deleted`, `blocked`, or `no_row` for a null or unknown key) and the `rows_left` in its table.
    Outcomes are also written to `unreferenced_deletes`, where they serve as rejection reasons.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "delete_unreferenced")
    tables = [TABLES[name] for name in _REFERENCED_TABLES]
    outcomes = concurrently(
        spark, lambda table: stage(_get_delete_outcomes(db, table)), tables
    )
    remaining = {
        table.name: _exclude_keys(
            db, table, table_outcomes.filter("outcome = 'deleted'")
        )
        for table, table_outcomes in zip(tables, outcomes)
    }
    audit_log = union_all(outcomes).withColumnRenamed("key", "row_id")
    _replace(warehouse, **remaining, unreferenced_deletes=audit_log)
    row_counts = union_all(
        warehouse[name].agg(*labels(table_name=name), F.count("*").alias("rows_left"))
        for name in remaining
    )
    return warehouse["unreferenced_deletes"].join(row_counts, "table_name")


@cleans_up
def erase_clients(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested clients and all rows that depend on them, directly or transitively.

    This includes other clients' sessions and payments that reference an erased client's packages.
    Returns the deleted rows by `table_name` and `row_key`, with `depth`, the length of the shortest
    foreign key path to an erased client. The result is stored in `erased_rows` until the next run.
    Earlier versions of all tables remain on disk; see `Warehouse.superseded`.
    """
    db = open_database(spark, source)
    root = TABLES["client_profile"]
    client_keys = _stored(db, root, _requested(db, root))
    deleted_keys = {root.name: client_keys.withColumn("depth", F.lit(0))}
    for level in dependency_levels(CORE_TABLES):
        child_tables = [
            t for t in level if any(fk.parent in deleted_keys for fk in t.foreign_keys)
        ]
        dependents = concurrently(
            spark,
            lambda table: stage(_find_dependents(db, table, deleted_keys)),
            child_tables,
        )
        deleted_keys.update(zip((table.name for table in child_tables), dependents))

    erased = union_all(
        keys.select(
            *labels(table_name=name),
            F.col("key").cast("string").alias("row_key"),
            "depth",
        )
        for name, keys in deleted_keys.items()
    )
    remaining = {
        name: _exclude_keys(db, TABLES[name], keys)
        for name, keys in deleted_keys.items()
    }
    warehouse = open_target(spark, target, "erase_clients")
    _replace(warehouse, **remaining, erased_rows=erased)
    return warehouse["erased_rows"]


def plan_delete(db: Database, table_name: str, keys: DataFrame) -> DeletePlan:
    """Plan a delete from any table, given a single-column DataFrame of primary keys.

    Child rows follow their foreign key's ON DELETE action: CASCADE deletes them, SET NULL clears
    the reference, and RESTRICT rejects the delete of the parent row. Unknown keys are ignored.
    """
    table = TABLES[table_name]
    existing_keys = _stored(db, table, keys)
    blockers = stage(_count_blockers(db, table, existing_keys))
    deleted_keys = stage(
        existing_keys.join(blockers.selectExpr("row_key AS key"), "key", "anti")
    )
    tables = {
        table_name: _exclude_keys(db, table, deleted_keys),
        **children_after_delete(db, table, deleted_keys),
    }
    return DeletePlan(tables, deleted_keys, _format_blockers(table, blockers))


def children_after_delete(
    db: Database,
    table: Table,
    keys: DataFrame,
    join_fn: Callable[..., DataFrame] = lookup,
) -> dict[str, DataFrame]:
    """Apply ON DELETE CASCADE and SET NULL for these keys, and return the updated child tables."""
    updated_tables = {}
    for child, fk in children_of(table.name):
        parent_keys = keys.toDF(fk.column)
        if fk.on_delete is OnDelete.CASCADE:
            updated_tables[child.name] = join_fn(
                db[child.name], parent_keys, fk.column, "anti"
            )
            deleted_child_keys = join_fn(
                db[child.name], parent_keys, fk.column, "semi"
            ).select(child.key)
            updated_tables |= children_after_delete(
                db, child, deleted_child_keys, join_fn
            )
        elif fk.on_delete is OnDelete.SET_NULL:
            flagged = join_fn(
                db[child.name], parent_keys.withColumn("gone", F.lit(True)), fk.column
            )
            fk_value = F.when(F.isnull("gone"), F.col(fk.column))
            updated_tables[child.name] = flagged.withColumn(fk.column, fk_value).drop(
                "gone"
            )
    return updated_tables


def _replace(warehouse: Warehouse, **tables: DataFrame) -> None:
    warehouse.commit(*(Replace(name, df) for name, df in tables.items()))


def _get_delete_outcomes(db: Database, table: Table) -> DataFrame:
    requests = deduplicate_requests(
        filter_deliveries(db, ["delete"], [table.name]), table.key
    )
    request_counts = requests.groupBy(table.key).count().toDF("key", "requests")
    existing_keys = _stored(db, table, request_counts.select("key"))
    blockers = (
        _count_blockers(db, table, existing_keys).groupBy("row_key").sum("row_count")
    )
    outcomes = existing_keys.join(
        blockers.toDF("key", "blocking_rows"), "key", "left"
    ).withColumn(
        "outcome", F.when(F.isnull("blocking_rows"), "deleted").otherwise("blocked")
    )
    return request_counts.join(outcomes, "key", "left").select(
        *labels(table_name=table.name),
        "key",
        "requests",
        coalesce_zero("blocking_rows").alias("blocking_rows"),
        F.coalesce("outcome", F.lit("no_row")).alias("outcome"),
    )


def _requested(db: Database, table: Table) -> DataFrame:
    return filter_deliveries(db, ["delete"], [table.name]).select(raw(table.key))


def _stored(db: Database, table: Table, keys: DataFrame) -> DataFrame:
    """Return the distinct `keys` that exist in the table, as a `key` column.

    The result is staged so that Spark uses its own size rather than an estimate based on the table.
    """
    stored_keys = db[table.name].select(table.key).toDF("key")
    return stage(stored_keys.join(keys.toDF("key").distinct(), "key", "semi"))


def _exclude_keys(db: Database, table: Table, keys: DataFrame) -> DataFrame:
    return db[table.name].join(keys.select("key").toDF(table.key), table.key, "anti")


def _format_blockers(table: Table, blockers: DataFrame) -> DataFrame:
    formatted = blockers.withColumn("row_key", F.col("row_key").cast("string"))
    return formatted.select(*labels(table_name=table.name), "*")


def _count_blockers(db: Database, table: Table, keys: DataFrame) -> DataFrame:
    """Count the rows that block each delete, grouped by `row_key` and foreign key."""
    delete_keys = keys.withColumn("row_key", F.col("key"))
    empty_df = delete_keys.select(
        "row_key", *labels(child_table="", child_column="")
    ).limit(0)
    return (
        union_all([empty_df, *_find_blocking_children(db, table, delete_keys)])
        .groupBy(empty_df.columns)
        .agg(F.count("*").alias("row_count"))
    )


def _find_blocking_children(
    db: Database, table: Table, delete_keys: DataFrame
) -> Iterator[DataFrame]:
    """Yield the child rows that block deleting a `key`, with the originating delete's `row_key`.

    Child tables are joined to the delete keys first, so only matching rows are counted or traversed.
    """
    for child, fk in children_of(table.name):
        child_rows = lookup(
            db[child.name], delete_keys.toDF(fk.column, "row_key"), fk.column, "inner"
        )
        if fk.on_delete is OnDelete.RESTRICT:
            yield child_rows.select(
                "row_key", *labels(child_table=child.name, child_column=fk.column)
            )
        elif fk.on_delete is OnDelete.CASCADE:
            yield from _find_blocking_children(
                db, child, stage(child_rows.select(child.key, "row_key"))
            )


def _find_dependents(
    db: Database, table: Table, deleted_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return the `key` and minimum `depth` of the table's rows that reference a deleted row."""
    dependents_per_fk = [
        db[table.name]
        .join(deleted_keys[fk.parent].toDF(fk.column, "depth"), fk.column)
        .select(F.col(table.key).alias("key"), "depth")
        for fk in table.foreign_keys
        if fk.parent in deleted_keys
    ]
    return (
        union_all(dependents_per_fk)
        .groupBy("key")
        .agg((F.min("depth") + 1).alias("depth"))
    )
