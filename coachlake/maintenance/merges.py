"""Jobs that merge partial updates into stored rows.

Applying updates sequentially is equivalent to last-write-wins per column. That can be computed as
an aggregation, so all updates to a row are reduced to a single *patch* before the join with the
target table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels, coalesce_zero
from coachlake.maintenance.intake import IngestionRun
from coachlake.maintenance.unique import find_unique_violations
from coachlake.model import TABLES, Table
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.requests import (
    REQUEST_ORDER,
    WRITE_VERBS,
    request_column_for,
    inserted_value,
    raw,
    sets,
)
from coachlake.session import concurrently
from coachlake.sources.database import Source, open_database
from coachlake.sources.warehouse import Replace, Target

APPLIED = "applied"
RECORD_TABLES = ("schedule_client", "schedule_trainer", "progress", "news")

_REQUEST_COUNT_COLUMNS = ("applied_requests", "refused_requests")


@cleans_up
def upsert_clients(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert valid sign-ups and profile updates into the client table, in request order.

    An insert creates the client or, if the client exists, overwrites the columns that it sets. An
    update for a phone number that does not exist at that point is rejected as `no_row`. Returns all
    clients with their `applied_requests` count.
    """
    (clients,) = _merge_tables(
        IngestionRun(spark, source, target, "upsert_clients"),
        ["client_profile"],
        WRITE_VERBS,
    )
    return clients.drop("refused_requests")


@cleans_up
def merge_payment_updates(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge valid late settlements and corrections into the stored payments, in request order.

    An update for an unknown payment is rejected as `no_row`. Returns all payments with their
    `applied_requests` count.
    """
    run = IngestionRun(spark, source, target, "merge_payment_updates")
    (payments,) = _merge_tables(run, ["payment"], ["update"])
    return payments.drop("refused_requests")


@cleans_up
def merge_record_updates(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge valid updates to bookings, slots, log entries and posts, in request order.

    Updates are read from `write_request` and, if present, `followup_request`. An update is rejected
    as `no_row` if its row does not exist, and as `duplicate` if it would violate the posts' unique
    constraint on trainer, title and time at that point. Returns the rows of all four tables by
    `table_name` and `row_id`, with their `applied_requests` and `refused_requests` counts.
    """
    db = open_database(spark, source)
    request_tables = [
        db[name] for name in ("write_request", "followup_request") if name in db
    ]
    db = db.with_tables(write_request=union_all(request_tables))
    merged = _merge_tables(
        IngestionRun(spark, db, target, "merge_record_updates"),
        RECORD_TABLES,
        ["update"],
    )
    combined = union_all(
        df.select(*labels(table_name=name), "*").withColumnRenamed(
            TABLES[name].key, "row_id"
        )
        for name, df in zip(RECORD_TABLES, merged)
    )
    return combined.select(
        *combined.drop(*_REQUEST_COUNT_COLUMNS).columns, *_REQUEST_COUNT_COLUMNS
    )


def get_editable_columns(table: Table) -> list[str]:
    return [column for column in table.columns if column != table.key]


def build_patches(
    table: Table, updates: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Aggregate updates to one row per key, with a `patch_<column>` for each editable column.

    A patch wraps the latest `value` in a struct to distinguish "set to null" from "never set". The
    struct starts with the request ordering columns, so patches compare in request order.
    """

    def get_latest_patch(column: str) -> Column:
        is_set = sets(column)
        if column in table.defaults:
            is_set |= F.col("verb") == "insert"
        patch = F.struct(*REQUEST_ORDER, inserted_value(table, column).alias("value"))
        return F.max(F.when(is_set, patch)).alias(f"patch_{column}")

    grouped = updates.groupBy(raw(table.key).alias(table.key), *extra_group_cols)
    return grouped.agg(*map(get_latest_patch, get_editable_columns(table)))


def apply_patches(
    table: Table, stored: DataFrame, patches: DataFrame, new_keys: DataFrame
) -> DataFrame:
    """Append a null-filled row for each new key to the stored rows, then apply the patches."""
    # Unlike a full outer join, a left join avoids shuffling the table when there are few patches.
    columns = (
        patched_value(column, F.col(f"patch_{column}"))
        for column in get_editable_columns(table)
    )
    return (
        union_all([stored, new_keys])
        .join(patches, table.key, "left")
        .select(table.key, *columns)
    )


def patched_value(column: str, patch: Column) -> Column:
    """Return the patch's value, or the column's current value if the patch is null."""
    return (
        F.when(F.isnotnull(patch), patch["value"])
        .otherwise(F.col(column))
        .alias(column)
    )


def _merge_tables(
    run: IngestionRun, table_names: Collection[str], verbs: Collection[str]
) -> list[DataFrame]:
    """Merge pending requests in a single commit, and return each table with its request counts."""
    requests = run.pending(verbs, table_names)
    tables = [TABLES[name] for name in table_names]

    def evaluate_requests(table: Table) -> DataFrame:
        table_requests = requests.filter(F.col("table_name") == table.name)
        return table_requests.join(
            stage(_get_merge_outcomes(table, run.db[table.name], table_requests)),
            "request_id",
        )

    outcomes = concurrently(run.db.spark, evaluate_requests, tables)
    changes = []
    is_applied = F.col("outcome") == APPLIED
    for table, table_outcomes in zip(tables, outcomes):
        key = raw(table.key).alias(table.key)
        updates = table_outcomes.filter(is_applied)
        new_keys = updates.filter("NOT is_stored").select(key).distinct()
        merged = apply_patches(
            table, run.db[table.name], build_patches(table, updates), new_keys
        )
        request_counts = table_outcomes.groupBy(key).agg(
            F.count_if(is_applied), F.count_if(~is_applied)
        )
        request_counts = Replace(
            f"{run.job}_{table.name}_tally",
            request_counts.toDF(table.key, *_REQUEST_COUNT_COLUMNS),
        )
        changes += [Replace(table.name, merged), request_counts]
    run.commit(union_all(outcomes).drop("is_stored"), [APPLIED], *changes)
    return [
        run.warehouse[table.name]
        .join(run.warehouse[f"{run.job}_{table.name}_tally"], table.key, "left")
        .withColumns(
            {column: coalesce_zero(column) for column in _REQUEST_COUNT_COLUMNS}
        )
        for table in tables
    ]


def _get_merge_outcomes(
    table: Table, stored: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request's `outcome`. A row exists if stored, or as of its first valid insert."""
    key = request_column_for(table.key)
    request_order = F.struct(*REQUEST_ORDER)
    stored_keys = stored.select(table.key, F.lit(True)).toDF(key, "is_stored")
    requested_keys = (
        requests.filter("fault IS NULL")
        .groupBy(key)
        .agg(F.min(F.when(F.col("verb") == "insert", request_order)).alias("created"))
        .join(stored_keys, key, "left")
    )
    row_exists = F.col("is_stored") | (request_order >= F.col("created"))
    outcome = F.coalesce("fault", F.when(row_exists, APPLIED), F.lit("no_row"))
    processed = lookup(requests, requested_keys, key).withColumn("outcome", outcome)
    if table.unique:
        violations = find_unique_violations(
            table, stored, processed.filter(F.col("outcome") == APPLIED)
        )
        violations = violations.withColumn("clash", F.lit("duplicate"))
        processed = processed.join(violations, "request_id", "left")
        processed = processed.withColumn("outcome", F.coalesce("clash", "outcome"))
    return processed.select(
        "request_id", F.isnotnull("is_stored").alias("is_stored"), "outcome"
    )
