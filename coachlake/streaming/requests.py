"""Streaming jobs for write requests, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coachlake.model import CORE_TABLES, TEXT, WRITE_REQUEST
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import (
    next_row,
    forward_fill,
    order_groups,
    position,
    previous_row,
)
from coachlake.operators.staging import stage
from coachlake.quality.requests import (
    REQUEST_ORDER,
    is_known_operation,
    raw,
    sets,
    validate_requests,
)
from coachlake.sources.database import Source, open_database
from coachlake.sources.warehouse import Append, Change, Target, open_target
from coachlake.streaming.changelog import ChangeLog
from coachlake.streaming.runner import AVAILABLE_NOW, Pace, run_stream

QUARANTINE = "quarantined_request"
STATUS_HISTORY = ChangeLog(
    "booking_status_history",
    "slot_id long, version int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    key=("slot_id", "version"),
)

_ROUTES = (QUARANTINE, *(f"accepted_{name}" for name in CORE_TABLES))
_ROUTED_REQUEST = StructType([*WRITE_REQUEST.fields, StructField("outcome", TEXT)])
_STATUS_UPDATE = "request_id long, issued_at timestamp_ntz, slot_id long, status string"


def stream_request_intake(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest write requests: deduplicate, validate and route each request exactly once.

    Valid requests go to `accepted_<table>`. The rest go to `quarantined_request` with their
    validation error or `unknown` as the outcome. Returns request counts by table, verb and outcome.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "request_intake")
    warehouse.create(dict.fromkeys(_ROUTES, _ROUTED_REQUEST))

    def read_routed_requests() -> DataFrame:
        return union_all(warehouse[route] for route in _ROUTES)

    def build_changes(batch_df: DataFrame) -> Iterator[Change]:
        outcome = F.when(
            is_known_operation(), F.coalesce("fault", F.lit("accepted"))
        ).otherwise("unknown")
        requests_df = validate_requests(
            db, _filter_unseen_requests(batch_df, read_routed_requests()), CORE_TABLES
        )
        requests_df = requests_df.select(*WRITE_REQUEST.names, outcome.alias("outcome"))
        accepted_df = requests_df.filter("outcome = 'accepted'")
        yield Append(QUARANTINE, requests_df.filter("outcome <> 'accepted'"))
        for (table_name,) in accepted_df.select("table_name").distinct().collect():
            yield Append(
                f"accepted_{table_name}",
                accepted_df.filter(F.col("table_name") == table_name),
            )

    run_stream(db, "write_request", warehouse, "request_intake", build_changes, pace)
    return (
        read_routed_requests()
        .groupBy("table_name", "verb", "outcome")
        .agg(F.count("*").alias("requests"), F.max("issued_at").alias("last_issued_at"))
    )


def stream_booking_status_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each updated booking's status in `STATUS_HISTORY`.

    Version 0 is the status in the source table, and each valid update that changes it starts a new
    version. A late update can split or invalidate later versions, so all updates are retained. A
    booking's history is recomputed only from the version in effect before its earliest new update.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "booking_status")
    schemas = {"booking_status_update": StructType.fromDDL(_STATUS_UPDATE)}
    warehouse.create(schemas | {STATUS_HISTORY.name: STATUS_HISTORY.schema})
    bookings_df = db["schedule_client"].select("slot_id", "status")

    def build_changes(batch_df: DataFrame) -> Iterator[Change]:
        existing_df = warehouse["booking_status_update"]
        updates_df = batch_df.filter(
            "verb = 'update' AND table_name = 'schedule_client'"
        )
        incoming_df = stage(
            validate_requests(
                db,
                _filter_unseen_requests(updates_df, existing_df),
                ["schedule_client"],
            )
            .filter(F.isnull("fault") & sets("status"))
            .select("request_id", "issued_at", "slot_id", raw("status").alias("status"))
            .join(bookings_df, "slot_id", "semi")
        )
        cutoffs_df = stage(
            incoming_df.groupBy("slot_id").agg(F.min("issued_at").alias("since"))
        )
        history_df = STATUS_HISTORY.current(
            warehouse, among=cutoffs_df.select("slot_id")
        )
        stale_df = lookup(history_df, cutoffs_df, "slot_id").filter(
            "valid_to IS NULL OR valid_to >= since"
        )
        stale_df = stage(stale_df)
        status_dfs = [
            _base_versions(bookings_df, stale_df, cutoffs_df),
            _issued_since(existing_df, cutoffs_df),
            incoming_df,
        ]
        yield Append("booking_status_update", incoming_df.select(*existing_df.columns))
        yield STATUS_HISTORY.upsert(
            warehouse, _assign_versions(union_all(status_dfs)), retired=stale_df
        )

    run_stream(db, "write_request", warehouse, "booking_status", build_changes, pace)
    return STATUS_HISTORY.current(warehouse)


def _filter_unseen_requests(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Drop requests already ingested by an earlier micro-batch.

    Request IDs increase in arrival order, so the batch's minimum ID lets Parquet skip older files.
    """
    min_request_id = batch_df.agg(F.min("request_id")).first()[0]
    return lookup(
        batch_df,
        seen_df.filter(F.col("request_id") >= min_request_id),
        "request_id",
        "anti",
    )


def _base_versions(
    bookings_df: DataFrame, stale_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Return the version to rebuild each affected booking from, or version 0 if it has no history."""
    effective_df = stale_df.filter("valid_from IS NULL OR valid_from < since")
    no_history_df = bookings_df.join(cutoffs_df, "slot_id", "semi").join(
        effective_df, "slot_id", "anti"
    )
    return union_all(
        [
            effective_df.drop("valid_to", "since"),
            no_history_df.withColumn("version", F.lit(0)),
        ]
    )


def _issued_since(updates_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return the updates issued at or after each booking's `since` cutoff.

    Filtering on the earliest cutoff first lets Parquet skip older files.
    """
    min_cutoff = F.lit(cutoffs_df.agg(F.min("since").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    recent_df = lookup(
        updates_df.filter(F.col("issued_at") >= min_cutoff),
        cutoffs_df,
        "slot_id",
        "inner",
    )
    return recent_df.filter("issued_at >= since").drop("since")


def _assign_versions(statuses_df: DataFrame) -> DataFrame:
    """Assign a version number and validity interval to each status change.

    The base version has a null `issued_at`, so it sorts first.
    """
    changes_df = (
        order_groups(statuses_df, ["slot_id"], REQUEST_ORDER)
        .scan(before=previous_row("status"))
        .rows.filter("before IS NULL OR before.status IS DISTINCT FROM status")
        .drop("before")
    )
    numbered_groups = order_groups(changes_df, ["slot_id"], REQUEST_ORDER).scan(
        number=position(), opening=forward_fill("version"), after=next_row("issued_at")
    )
    return numbered_groups.rows.selectExpr(
        "slot_id",
        "int(opening + number - 1) AS version",
        "status",
        "coalesce(issued_at, valid_from) AS valid_from",
        "after.issued_at AS valid_to",
    )
