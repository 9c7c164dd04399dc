"""Create a database and populate it with synthetic data."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import NOW, SEED
from coachlake.functions.columns import labels, coalesce_zero
from coachlake.maintenance.batches import conform_to_schema, write_validated
from coachlake.model import TABLES
from coachlake.operators.joins import union_all
from coachlake.operators.staging import cleans_up
from coachlake.plans.publish import report_tables
from coachlake.population import lists, recipes
from coachlake.population.recipes import Recipe
from coachlake.quality.stored import audit_constraints
from coachlake.session import concurrently, with_adaptive_broadcasts
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import (
    Append,
    Replace,
    Target,
    Warehouse,
    SetFolders,
    open_target,
)

# Recipes within a stage read only the output of earlier stages, so they run concurrently.
_RECIPE_STAGES = (
    (recipes.CLIENTS, recipes.SLOTS, recipes.POSTS),
    (recipes.PROGRESS_ENTRIES, recipes.SLOT_BOOKINGS, recipes.NEW_PACKAGES),
    (recipes.PAIR_BOOKINGS, recipes.NEW_REVIEWS),
    (recipes.MISSING_PACKAGES,),
    (recipes.NEW_SESSIONS, recipes.NEW_PAYMENTS),
)


@cleans_up
def populate_database(
    spark: SparkSession,
    source: Source | None = None,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Create an empty database, populate all twelve tables and publish the six reports.

    Trainers and discounts are copied from `source`, which defaults to the built-in reference data.
    Other data is generated in proportion to the number of trainers. Each batch is assigned keys and
    validated before it is committed, and an interrupted run resumes from its last commit. Returns
    `base_rows`, `backfilled_rows` and `violations` per table, counted from the written data.
    """
    source_db = open_database(
        spark, source or lists.build_reference_tables(spark, now.date())
    )
    warehouse = open_target(with_adaptive_broadcasts(spark), target, "database")
    source_id = (
        source_db.fingerprint(["trainer", "discount"])
        if source
        else "the starter lists"
    )
    run_id = f"seed {seed} at {now} from {source_id}"
    completed_steps = _count_completed_steps(warehouse, run_id)
    warehouse.create({name: table.schema for name, table in TABLES.items()})

    steps = [
        partial(_copy_reference_tables, warehouse, source_db),
        *(
            partial(_generate_stage, warehouse, stage, seed, now)
            for stage in _RECIPE_STAGES
        ),
        _build_reports,
    ]
    for step_no, step in enumerate(steps, start=1):
        if step_no > completed_steps:
            changes = step(open_database(warehouse.spark, warehouse))
            warehouse.commit(
                *changes, progress={"populate": {"run": run_id, "steps": step_no}}
            )
    return _summarize_row_counts(Warehouse(spark, warehouse.folder, warehouse.version))


def _count_completed_steps(warehouse: Warehouse, run_id: str) -> int:
    checkpoint = warehouse.progress.get("populate", {})
    if checkpoint.get("run") == run_id:
        return checkpoint["steps"]
    if any(warehouse.paths(name) for name in TABLES if name in warehouse):
        raise ValueError(f"{warehouse.folder} already holds another database")
    return 0


def _copy_reference_tables(
    warehouse: Warehouse, given: Database, db: Database
) -> list[SetFolders]:
    given = given.with_tables(country=lists.countries(db.spark))
    names = ("country", "trainer", "discount")
    batches = [
        Append(name, conform_to_schema(given[name], TABLES[name])) for name in names
    ]
    return write_validated(db, warehouse, batches)


def _generate_stage(
    warehouse: Warehouse,
    wave: tuple[Recipe, ...],
    seed: int,
    now: datetime,
    db: Database,
) -> list[SetFolders]:
    def build_batch(recipe: Recipe) -> Append:
        return Append(recipe.table, recipe.keyed(db, recipe.rows(db, seed, now)))

    return write_validated(db, warehouse, concurrently(db.spark, build_batch, wave))


def _build_reports(db: Database) -> list[Replace]:
    return [Replace(name, df) for name, df in report_tables(db).items()]


def _summarize_row_counts(warehouse: Warehouse) -> DataFrame:
    def count_rows(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(*labels(table_name=name), F.count("*").alias(column))

    backfill_table = recipes.MISSING_PACKAGES.table
    metrics = [
        *(count_rows(name, warehouse[name], "rows") for name in TABLES),
        count_rows(
            backfill_table, warehouse.last_appended(backfill_table), "backfilled"
        ),
        audit_constraints(warehouse.spark, warehouse).select("table_name", "row_count"),
    ]
    return (
        union_all(metrics)
        .groupBy("table_name")
        .agg(
            (F.sum("rows") - coalesce_zero(F.sum("backfilled"))).alias("base_rows"),
            coalesce_zero(F.sum("backfilled")).alias("backfilled_rows"),
            coalesce_zero(F.sum("row_count")).alias("violations"),
        )
    )
