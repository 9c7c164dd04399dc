"""Jobs that turn insert requests into new rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels
from coachlake.maintenance.batches import max_serial_key
from coachlake.maintenance.intake import IngestionRun
from coachlake.model import CORE_TABLES, TABLES, VERBS, Table
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import order_groups, running_sum
from coachlake.operators.staging import cleans_up, stage
from coachlake.quality.requests import (
    REQUEST_ORDER,
    dispatch_by_table,
    filter_deliveries,
    inserted_value,
    deduplicate_requests,
    raw,
    sets,
    value,
    with_payload_fields,
)
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Append, Replace, Target

SERIAL_TABLES = [name for name in CORE_TABLES if TABLES[name].serial]
BATCH_TABLES = (
    "trainer",
    "schedule_trainer",
    "schedule_client",
    "training_package",
    "training_session",
    "payment",
    "progress",
)
APPENDED = "appended"


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parseable insert's final value, as a string, for every column with a default.

    The default applies only if the payload omits the column. Explicit nulls are preserved.
    """
    tables = [name for name in CORE_TABLES if TABLES[name].defaults]

    def resolve_value(column: str, default: str) -> Column:
        return F.struct(
            *labels(column_name=column),
            F.when(sets(column), raw(column)).otherwise(default).alias("final_value"),
            (~sets(column)).alias("defaulted"),
        )

    final_values = dispatch_by_table(
        tables,
        lambda t: F.array(*(resolve_value(*item) for item in t.defaults.items())),
    )
    return (
        with_payload_fields(
            filter_deliveries(open_database(spark, source), ["insert"], tables)
        )
        .select(
            "request_id",
            "table_name",
            F.inline(F.when(F.isnotnull("fields"), final_values)),
        )
        .distinct()
    )


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Reserve a serial key for every insert, valid or not, in request order.

    Keys continue from each table's maximum existing key. Gaps below it are not reused.
    """
    db = open_database(spark, source)
    inserts = stage(
        deduplicate_requests(
            filter_deliveries(db, ["insert"], SERIAL_TABLES), "table_name", "issued_at"
        )
    )
    with_ids = with_new_ids(db, inserts, SERIAL_TABLES, F.lit(True))
    return with_ids.select("request_id", "table_name", "new_id")


@cleans_up
def validated_append(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append each batch of inserts atomically and return every request's outcome.

    A batch is the inserts that share a `batch_id` and target one of the `BATCH_TABLES`. If any
    fails validation, the others are marked `batch_rejected` and the whole batch is quarantined.
    Otherwise the rows are cast, assigned defaults and keys, and `appended`.
    """
    run = IngestionRun(spark, source, target, "validated_append")
    inserts = run.pending(["insert"], BATCH_TABLES)
    batch_keys = ["table_name", "batch_id"]
    validation_results = inserts.select(*batch_keys, *REQUEST_ORDER, "fault")
    rejected_batches = validation_results.filter("fault IS NOT NULL").select(
        *batch_keys, *labels(spoiled="batch_rejected")
    )
    outcome = F.coalesce("fault", "spoiled", F.lit(APPENDED))
    outcomes = lookup(
        validation_results, rejected_batches.distinct(), batch_keys
    ).withColumn("outcome", outcome)
    resolved = _with_outcomes_and_ids(run.db, inserts, outcomes, BATCH_TABLES)
    appends = [_build_append(run, TABLES[name], resolved) for name in BATCH_TABLES]
    ledger = run.commit(resolved, [APPENDED], *appends)
    return ledger.select("request_id", "batch_id", "table_name", "outcome", "new_id")


@cleans_up
def append_unique_news(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append requested posts, enforcing a unique constraint on trainer, title and time.

    Inserts are accepted or rejected individually. An insert is a `duplicate` if an existing post or
    an earlier valid insert has the same three non-null values. Returns each request's outcome and
    new `news_id`.
    """
    news = TABLES["news"]
    run = IngestionRun(spark, source, target, "append_unique_news")
    inserts = run.pending(["insert"], ["news"])
    outcomes = _resolve_unique_conflicts(run.db, news, news.unique, inserts)
    resolved = _with_outcomes_and_ids(run.db, inserts, outcomes, ["news"])
    ledger = run.commit(resolved, [APPENDED], _build_append(run, news, resolved))
    return ledger.selectExpr("request_id", "outcome", "new_id AS news_id")


@cleans_up
def append_reviews(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append requested reviews, allowing one immutable review per client.

    A client's first valid insert is appended unless they already have a review. Further inserts are
    rejected as `duplicate`, and updates and deletes as `immutable`. Returns all reviews, with
    `request_id` set for those added by this run.
    """
    review = TABLES["review"]
    run = IngestionRun(spark, source, target, "append_reviews")
    requests = run.pending(VERBS, ["review"]).withColumn(
        "fault",
        F.when(F.col("verb") == "insert", F.col("fault")).otherwise("immutable"),
    )
    outcomes = _resolve_unique_conflicts(run.db, review, [review.key], requests)
    resolved = requests.join(
        stage(outcomes.select("request_id", "outcome")), "request_id"
    )
    added_reviews = Replace(
        "added_reviews",
        resolved.filter(_is_appended()).select(review.key, "request_id"),
    )
    run.commit(
        resolved, [APPENDED], _build_append(run, review, resolved), added_reviews
    )
    return run.warehouse["review"].join(
        run.warehouse[added_reviews.name], review.key, "left"
    )


def with_new_ids(
    db: Database, requests: DataFrame, tables: Collection[str], needs_id: Column
) -> DataFrame:
    """Assign consecutive serial keys per table, as `new_id`, to requests matching `needs_id`.

    The requests are read several times, so they should be staged.
    """
    ordered = order_groups(requests, ["table_name"], REQUEST_ORDER, reread=True)
    numbered = ordered.scan(new_id=running_sum(needs_id.cast("int"))).rows
    max_key = dispatch_by_table(tables, lambda table: max_serial_key(db, table))
    return numbered.withColumn("new_id", F.when(needs_id, max_key + F.col("new_id")))


def _with_outcomes_and_ids(
    db: Database, inserts: DataFrame, outcomes: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Add `outcome` and `new_id` to the inserts, computing both without the payload columns."""
    outcomes = stage(outcomes.select("table_name", *REQUEST_ORDER, "outcome"))
    with_ids = stage(
        with_new_ids(db, outcomes, tables, _is_appended()).drop("issued_at")
    )
    return inserts.join(with_ids, ["request_id", "table_name"])


def _is_appended() -> Column:
    return F.col("outcome") == APPENDED


def _resolve_unique_conflicts(
    db: Database, table: Table, unique_cols: Sequence[str], inserts: DataFrame
) -> DataFrame:
    """Add `outcome`, rejecting duplicates of an existing row or an earlier valid insert."""
    join_keys = [f"_claims_{column}" for column in unique_cols]
    keyed_inserts = inserts.withColumns(
        dict(zip(join_keys, (value(table, column) for column in unique_cols)))
    )
    existing_keys = (
        db[table.name].select(*unique_cols, F.lit(True)).toDF(*join_keys, "stored")
    )
    valid_inserts = keyed_inserts.filter("fault IS NULL").select(
        *join_keys, F.struct(*REQUEST_ORDER).alias("turn")
    )
    first_occurrences = (
        union_all([existing_keys, valid_inserts])
        .groupBy(*join_keys)
        .agg(
            F.bool_or("stored").alias("stored"),
            F.min("turn")["request_id"].alias("first_id"),
        )
    )
    duplicate_outcome = F.when(F.expr("stored OR first_id <> request_id"), "duplicate")
    return (
        lookup(keyed_inserts, first_occurrences, join_keys)
        .withColumn("outcome", F.coalesce("fault", duplicate_outcome, F.lit(APPENDED)))
        .drop(*join_keys, "stored", "first_id")
    )


def _build_append(run: IngestionRun, table: Table, resolved: DataFrame) -> Append:
    values = {column: inserted_value(table, column) for column in table.columns}
    if table.serial:
        values[table.key] = F.col("new_id")
    inserts = resolved.filter(_is_appended() & (F.col("table_name") == table.name))
    rows = inserts.select(*(expr.alias(column) for column, expr in values.items()))
    return run.db.extended(table.name, rows, run.warehouse)
