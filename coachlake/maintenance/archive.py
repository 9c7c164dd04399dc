"""Move closed historical records from the live tables to archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import ARCHIVE_CUTOFF
from coachlake.functions.columns import labels
from coachlake.functions.times import day_of
from coachlake.model import TABLES
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.session import with_unsorted_writes, can_write_unsorted
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Append, Replace, Target, Warehouse, open_target

_STATES = "archive_states"
_IS_LIVE = "state <> 'archived'"
_IS_HELD = "state = 'held'"
_NUMBER_OF_STATES = 3


@cleans_up
def archive_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move old slots, bookings, sessions, packages and payments to `<table>_archive`.

    A row is old if its date is before the cutoff: the day for a slot, the last valid day for a
    package and the payment date for a payment. Bookings and sessions use their own slot's day. An
    old row is retained as `held` if a live row references it, or if it is a session or payment of a
    live package, so no live row is orphaned and no live balance changes. Rows archived by earlier
    runs are preserved.

    Returns every row's `state`: `current`, `held` or `archived`.
    """
    caller_spark = spark
    spark = with_unsorted_writes(spark, _NUMBER_OF_STATES)
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "archive")
    changes, states = [], []
    for name, df in _with_states(db, cutoff).items():
        columns = list(TABLES[name].columns)
        key = F.col(TABLES[name].key).alias("row_id")
        changes.append(Replace(name, df.filter(_IS_LIVE).select(columns)))
        changes.append(
            _build_archive_append(
                warehouse, name, df.filter(f"NOT {_IS_LIVE}").select(columns)
            )
        )
        states.append(df.select(*labels(table_name=name), key, "state"))
    warehouse.commit(*changes, Replace(_STATES, union_all(states)))
    return Warehouse(caller_spark, warehouse.folder, warehouse.version)[_STATES]


def _with_states(db: Database, cutoff: date) -> dict[str, DataFrame]:
    """Return the five archivable tables with a `state` column added.

    Holds are transitive, but a single pass is enough: a session or payment belongs to one package,
    so a hold from that package cannot propagate to another.
    """
    slots = _with_old_flag(db["schedule_trainer"], F.col("day") < cutoff)
    packages = _with_old_flag(db["training_package"], F.col("valid") < cutoff)
    payments = _with_old_flag(db["payment"], day_of("date_payment") < cutoff)
    old_slots = slots.filter("old").select("schedule_id", "old")
    bookings, sessions = (
        _with_old_flag(lookup(db[name], old_slots, "schedule_id"), F.col("old"))
        for name in ("schedule_client", "training_session")
    )
    sessions = _stage_partitioned(sessions, "old")
    current_sessions = (
        sessions.filter("NOT old").drop("old").withColumn("state", F.lit("current"))
    )

    packages = _with_hold_state(
        packages, "package_id", current_sessions, payments.filter("NOT old")
    )
    payments = _with_hold_state(payments, "package_id", packages.filter(_IS_LIVE))
    old_sessions = _with_hold_state(
        sessions.filter("old"), "package_id", packages.filter(_IS_LIVE)
    )
    sessions = union_all([current_sessions, old_sessions])
    bookings = _with_hold_state(bookings, "slot_id", sessions.filter(_IS_LIVE))
    # Any row that references an old slot is also old, so current rows need not be checked.
    slots = _with_hold_state(
        slots, "schedule_id", sessions.filter(_IS_HELD), bookings.filter(_IS_HELD)
    )
    return {
        "schedule_trainer": slots,
        "schedule_client": bookings,
        "training_session": sessions,
        "training_package": packages,
        "payment": payments,
    }


def _with_old_flag(df: DataFrame, is_old: Column) -> DataFrame:
    # Unlike `coalesce`, this allows predicate pushdown, so filters on `old` can skip recent files.
    return df.withColumn("old", is_old & is_old.isNotNull())


def _with_hold_state(df: DataFrame, join_key: str, *live_dfs: DataFrame) -> DataFrame:
    """Add `state`, marking an old row as `held` if it matches a live row on `join_key`."""
    live_keys = union_all(live_df.select(join_key) for live_df in live_dfs).distinct()
    state = (
        F.when(~F.col("old"), "current")
        .when(F.col("held"), "held")
        .otherwise("archived")
    )
    flagged = lookup(df, live_keys.withColumn("held", F.lit(True)), join_key)
    return _stage_partitioned(
        flagged.withColumn("state", state).drop("held", "old"), "state"
    )


def _stage_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Stage the rows partitioned by `partition_col`, so later steps can prune partitions.

    Tables passed as DataFrames belong to the caller's session. If a partitioned write would require
    a sort in that session, they are staged unpartitioned.
    """
    should_partition = can_write_unsorted(df.sparkSession, _NUMBER_OF_STATES)
    return stage(df, partition_by=partition_col if should_partition else None)


def _build_archive_append(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> Append:
    """Build an append to the table's archive, excluding rows archived by an earlier run."""
    archive_name = f"{table_name}_archive"
    if archive_name in warehouse:
        df = lookup(df, warehouse[archive_name], df.columns, "anti", match_nulls=True)
    return Append(archive_name, df)
