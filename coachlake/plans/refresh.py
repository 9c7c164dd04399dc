"""Incrementally refresh the published revenue-by-country report.

Alongside the report, the target stores the state needed for incremental updates: a journal of
deltas per step and country, payment counts per payer, and the corrections already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.money import TOTAL_TYPE, ratio, total
from coachlake.functions.times import day_of
from coachlake.maintenance.merges import patched_value, build_patches
from coachlake.model import TABLES
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.requests import filter_deliveries, validate_requests
from coachlake.reports.facts import clients, sales
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Append, Replace, Target, Warehouse, open_target

REPORT = "country_revenue"
JOURNAL = "country_revenue_journal"
PAYERS = "country_revenue_payers"
CORRECTIONS = "country_revenue_corrections"

# Step label for the initial load of stored payments. Sorts before the dates that label later steps.
_OPENING_LABEL = "(opening)"
_COUNTS = ("unique_payers", "payments_count", "priced_count")
_PRICING_COLUMNS = ("client_phone", "package_id", "discount_id", "status")
_STORED_TABLES = ("payment", "training_package", "discount", "client_profile")


@cleans_up
def refresh_country_revenue(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish revenue by country, then merge each day's payment corrections into it, oldest first.

    All payments are priced on the initial load, and again only if the stored tables change. Later
    runs reprice only payments affected by new corrections, including late-arriving ones. Each day
    is committed separately, so an interrupted run resumes without reapplying any. Returns the final
    metrics per country, with the `revenue_change` since the initial report.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, REPORT)
    fingerprint = db.fingerprint(_STORED_TABLES)
    if warehouse.progress.get("revenue_basis") != fingerprint:
        _initialize_report(db, warehouse, fingerprint)
    updates = filter_deliveries(db, ["update"], ["payment"])
    if CORRECTIONS in warehouse:
        updates = lookup(updates, warehouse[CORRECTIONS], "request_id", "anti")
    if not updates.isEmpty():
        step = day_of("issued_at").cast("string")
        _merge_updates(
            db,
            warehouse,
            validate_requests(db, updates, ["payment"]).withColumn("step", step),
        )
    return _compare_with_opening(warehouse)


def _initialize_report(db: Database, warehouse: Warehouse, fingerprint: str) -> None:
    signed_entries = db["payment"].withColumns(
        {"step": F.lit(_OPENING_LABEL), "sign": F.lit(1)}
    )
    payers = stage(_payer_deltas(db, signed_entries))
    deltas = stage(_country_deltas(db, payers))
    empty_corrections = (
        [warehouse[CORRECTIONS].limit(0)] if CORRECTIONS in warehouse else []
    )
    warehouse.commit(
        Replace(REPORT, _as_report(deltas)),
        Replace(JOURNAL, deltas),
        Replace(PAYERS, payers),
        *(Replace(CORRECTIONS, empty_df) for empty_df in empty_corrections),
        progress={"revenue_basis": fingerprint, "applied_dates": []},
    )


def _merge_updates(db: Database, warehouse: Warehouse, updates: DataFrame) -> None:
    """Compute daily deltas from the new updates and commit them one day at a time."""
    ids = stage(updates.filter("fault IS NULL").select("payment_id").distinct())
    prior = warehouse[CORRECTIONS] if CORRECTIONS in warehouse else updates.limit(0)
    prior = lookup(prior, ids, "payment_id", "semi").withColumn(
        "step", F.lit(_OPENING_LABEL)
    )
    valid_updates = union_all([prior, updates]).filter("fault IS NULL")
    affected_payments = db["payment"].join(ids, "payment_id", "semi")
    payers = stage(
        _payer_deltas(db, _build_signed_entries(affected_payments, valid_updates))
    )

    prior_counts = (
        lookup(
            warehouse[PAYERS],
            payers.select("client_phone").distinct(),
            "client_phone",
            "semi",
        )
        .groupBy("client_phone", F.lit(_OPENING_LABEL).alias("step"))
        .agg(F.sum("payments_count").alias("payments_count"))
    )
    deltas = stage(_country_deltas(db, union_all([prior_counts, payers])))
    for (step,) in sorted(updates.select("step").distinct().collect()):
        in_step = F.col("step") == step
        warehouse.commit(
            Replace(
                REPORT,
                _as_report(union_all([warehouse[REPORT], deltas.filter(in_step)])),
            ),
            Append(JOURNAL, deltas.filter(in_step)),
            Append(PAYERS, payers.filter(in_step)),
            Append(CORRECTIONS, updates.filter(in_step).drop("payload")),
            progress={
                "applied_dates": sorted({*warehouse.progress["applied_dates"], step})
            },
        )


def _build_signed_entries(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Expand each correction into a reversal of the old payment (-1) and its replacement (+1)."""
    # A payment has at most one patch per day, so the number of days bounds each window partition.
    window = Window.partitionBy("payment_id").orderBy("step")
    patched_cols = [
        patched_value(c, F.max(f"patch_{c}").over(window)) for c in _PRICING_COLUMNS
    ]
    return (
        payments.join(build_patches(TABLES["payment"], updates, "step"), "payment_id")
        .withColumn("new", F.struct(*patched_cols))
        .withColumn(
            "old", F.coalesce(F.lag("new").over(window), F.struct(*_PRICING_COLUMNS))
        )
        .filter(F.col("step") != _OPENING_LABEL)
        .selectExpr("step", "stack(2, -1, old, 1, new) AS (sign, payment)")
        .select("step", "sign", "payment.*")
    )


def _payer_deltas(db: Database, signed_entries: DataFrame) -> DataFrame:
    return (
        sales(db.with_tables(payment=signed_entries))
        .groupBy("client_phone", "step")
        .agg(
            F.sum("sign").alias("payments_count"),
            F.expr("sum(if(net_amount IS NULL, 0, sign)) AS priced_count"),
            total(F.col("sign") * F.col("net_amount")).alias("total_revenue"),
        )
    )


def _country_deltas(db: Database, payers: DataFrame) -> DataFrame:
    """Aggregate deltas by country and step. Payers count while they have a completed payment."""
    new_count = F.sum("payments_count").over(
        Window.partitionBy("client_phone").orderBy("step")
    )
    old_count = new_count - F.col("payments_count")
    unique_payers_delta = (new_count > 0).cast("long") - (old_count > 0).cast("long")
    payers = payers.withColumn("unique_payers", unique_payers_delta)
    return _aggregate_by_country(
        payers.join(clients(db, "country_name"), "client_phone"), "step"
    )


def _aggregate_by_country(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("country_name", *extra_keys).agg(
        *(coalesce_zero(F.sum(column)).alias(column) for column in _COUNTS),
        total("total_revenue").alias("total_revenue"),
    )


def _as_report(df: DataFrame) -> DataFrame:
    """Build the country report, keeping `priced_count` to distinguish null revenue from zero."""
    return (
        _aggregate_by_country(df)
        .filter("payments_count > 0")
        .withColumn(
            "total_revenue", F.expr("if(priced_count > 0, total_revenue, NULL)")
        )
        .withColumn(
            "revenue_per_payer", ratio("total_revenue", "unique_payers", TOTAL_TYPE)
        )
    )


def _compare_with_opening(warehouse: Warehouse) -> DataFrame:
    opening = warehouse[JOURNAL].filter(F.col("step") == _OPENING_LABEL)
    return (
        union_all(
            [
                warehouse[REPORT],
                opening.selectExpr("country_name", "total_revenue AS first"),
            ]
        )
        .groupBy("country_name")
        .agg(
            coalesce_zero(F.sum("unique_payers")).alias("unique_payers"),
            coalesce_zero(F.sum("payments_count")).alias("payments_count"),
            F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
            (total("total_revenue") - total("first"))
            .cast(TOTAL_TYPE)
            .alias("revenue_change"),
        )
    )
