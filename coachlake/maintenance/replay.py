"""Replay all write requests against the whole database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.maintenance.appends import SERIAL_TABLES, with_new_ids
from coachlake.maintenance.decisions import find_violations, with_violations
from coachlake.maintenance.deletes import children_after_delete
from coachlake.maintenance.holdings import row_subject
from coachlake.maintenance.intake import IngestionRun
from coachlake.maintenance.merges import APPLIED, apply_patches, build_patches
from coachlake.model import CORE_TABLES, TABLES, Table
from coachlake.operators.joins import lookup, split_by_bloom_filter, sparse_lookup
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.requests import (
    REQUEST_ORDER,
    dispatch_by_table,
    request_column_for,
    request_error,
    raw,
    permission_error,
    with_payload_fields,
)
from coachlake.sources.database import Database, Source
from coachlake.sources.warehouse import Replace, Target

_STATEMENT_KEYS = ["batch_id", "table_name", "verb"]


@cleans_up
def replay_all_requests(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update all tables as if statements ran sequentially, enforcing permissions and constraints.

    A statement is a group of requests with the same batch, table and verb. Statements are ordered
    by their earliest request. Each is atomic and sees the effects of all earlier statements. Every
    insert consumes a serial key, as in `assign_ids`. Deletes cascade, set references to null or are
    `blocked`, according to each foreign key's ON DELETE action. An update or delete of a missing
    row (`no_row`) is a no-op and does not fail its statement.

    All tables are written in a single commit. Returns each request's `outcome` (`applied`,
    `batch_rejected` or its own error code) and the `new_id` of each inserted row.
    """
    run = IngestionRun(spark, source, target, "replay_all_requests")
    requests = _build_request_queue(run)
    violations = find_violations(run.db, requests.filter("NOT spoiled"))
    batch_rejection = F.when(F.col("spoiled") | F.col("failed"), "batch_rejected")
    processed = stage(
        with_violations(requests, violations)
        .withColumn(
            "outcome", F.coalesce("fault", "trouble", batch_rejection, F.lit(APPLIED))
        )
        .withColumn("new_id", F.when(F.col("outcome") == APPLIED, F.col("new_id")))
        .drop("row", "spoiled", "trouble", "failed")
    )
    tables = _build_new_state(run.db, processed.filter(F.col("outcome") == APPLIED))
    replacements = (Replace(name, df) for name, df in tables.items())
    return run.commit(processed.drop("turn"), [APPLIED], *replacements)


def _build_request_queue(run: IngestionRun) -> DataFrame:
    """Return unprocessed requests with their validation error (`fault`) and target `row`.

    `turn` is the statement's ordering key, and `spoiled` flags statements with an invalid request.
    """
    requests = with_payload_fields(run.undecided(run.db["write_request"]).distinct())
    validation_error = F.coalesce(permission_error(), request_error(CORE_TABLES))
    # `fields` duplicates the payload, so drop it here and parse it again after the last shuffle.
    requests = stage(requests.withColumn("fault", validation_error).drop("fields"))
    statements = requests.groupBy(_STATEMENT_KEYS).agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("turn"),
        (F.count("fault") > 0).alias("spoiled"),
    )
    requests_with_ids = with_new_ids(
        run.db, requests, SERIAL_TABLES, F.col("verb") == "insert"
    )
    queued = with_payload_fields(
        lookup(requests_with_ids, stage(statements), _STATEMENT_KEYS)
    )
    return stage(
        queued.withColumn("row", dispatch_by_table(CORE_TABLES, _target_row_subject))
    )


def _target_row_subject(table: Table) -> Column:
    key = F.coalesce("new_id", table.key) if table.serial else raw(table.key)
    return row_subject(table.name, key)


def _build_new_state(db: Database, applied: DataFrame) -> dict[str, DataFrame]:
    # Patches sort by `issued_at` first, so prefix it with `turn` to follow statement order.
    applied = applied.withColumn("issued_at", F.struct("turn", "issued_at"))
    tables, deleted_keys = {}, {}
    for name in CORE_TABLES:
        table_requests = applied.filter(F.col("table_name") == name)
        tables[name], deleted_keys[name] = _apply_table_requests(
            TABLES[name], db[name], table_requests
        )
    for name, keys in deleted_keys.items():
        tables |= children_after_delete(
            db.with_tables(**tables), TABLES[name], keys, sparse_lookup
        )
    return tables


def _apply_table_requests(
    table: Table, stored: DataFrame, applied: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the updated table and its deleted keys. A delete discards the row's earlier writes."""
    key = request_column_for(table.key)
    if table.serial:
        applied = applied.withColumn(key, F.coalesce("new_id", key))
    latest_deletes = (
        applied.filter("verb = 'delete'")
        .groupBy(key)
        .agg(F.max("turn").alias("deleted"))
    )
    upserts = sparse_lookup(applied, latest_deletes, key).filter(
        "deleted IS NULL OR turn > deleted"
    )
    deleted_keys = latest_deletes.select(key).toDF(table.key)
    inserted_keys = upserts.filter("verb = 'insert'").select(key).toDF(table.key)
    requested_keys = applied.filter("new_id IS NULL").select(key).toDF(table.key)
    candidates, unchanged = split_by_bloom_filter(stored, requested_keys, table.key)
    remaining = candidates.join(deleted_keys, table.key, "anti")
    merged = apply_patches(
        table, remaining, build_patches(table, upserts), inserted_keys
    )
    return merged.union(unchanged.select(merged.columns)), deleted_keys
