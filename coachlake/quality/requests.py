"""Parsing and validation of write requests.

A request inserts, updates or deletes one row. Keys have dedicated columns, and all other values
are strings in a JSON payload. A request *sets* its non-null keys and any column present in its
payload, even if null, and *omits* the rest. A request may be delivered more than once but is only
counted once. *Request order* is by `issued_at`, then `request_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import any_of
from coachlake.functions.parsing import strict_cast, text_object
from coachlake.model import (
    CORE_TABLES,
    TABLES,
    TEXT,
    VERBS,
    WRITE_REQUEST,
    WRITE_PERMISSIONS,
    Table,
    enforced_foreign_keys,
)
from coachlake.operators.joins import union_all
from coachlake.operators.staging import stage
from coachlake.sources.database import Database

REQUEST_ORDER = ("issued_at", "request_id")
ENVELOPE_COLUMNS = (
    "request_id",
    "batch_id",
    "issued_at",
    "actor_role",
    "verb",
    "table_name",
)
WRITE_VERBS = ("insert", "update")


def filter_deliveries(
    db: Database, verbs: Collection[str], tables: Collection[str]
) -> DataFrame:
    """Return the requests matching the given verbs and tables, including redeliveries."""
    return db["write_request"].filter(
        F.col("verb").isin(*verbs) & F.col("table_name").isin(*tables)
    )


def deduplicate_requests(deliveries_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests. Redeliveries are identical, so only selected columns are shuffled."""
    return deliveries_df.select("request_id", *columns).distinct()


def with_payload_fields(requests_df: DataFrame) -> DataFrame:
    """Parse the payload into the map column `fields`, which is null if the payload is malformed."""
    return requests_df.withColumn("fields", text_object(F.col("payload")))


def request_column_for(column: str) -> str | None:
    """Return the request column that maps to a table column, or None for a payload field."""
    name = "client_phone" if column == "phone" else column
    return name if name in WRITE_REQUEST.names else None


def raw(column: str) -> Column:
    """Return the request's uncast value for a column, or null if omitted."""
    return F.expr(request_column_for(column) or f"fields['{column}']")


def sets(column: str) -> Column:
    """Return whether the request sets a column."""
    return (
        F.isnotnull(raw(column))
        if request_column_for(column)
        else F.map_contains_key("fields", column)
    )


def value(table: Table, column: str) -> Column:
    """Return the request's value cast to the column's type, or null if omitted or invalid."""
    return (
        raw(column)
        if request_column_for(column)
        else strict_cast(raw(column), table.columns[column])
    )


def inserted_value(table: Table, column: str) -> Column:
    """Return the value to insert. Defaults apply only to omitted columns, not to explicit nulls."""
    if column not in table.defaults:
        return value(table, column)
    default = F.lit(table.defaults[column]).cast(table.columns[column])
    return F.when(sets(column), value(table, column)).otherwise(default)


def invalid_fields(tables: Collection[str]) -> Column:
    """Return the entries of `fields` that cannot be cast to their column's type."""

    def filter_invalid_fields(table: Table) -> Column:
        column_types = {
            c: dtype
            for c, dtype in table.columns.items()
            if dtype != TEXT and not request_column_for(c)
        }

        def is_invalid(name: Column, raw_value: Column) -> Column:
            cast_failures = (
                (name == c) & F.isnull(strict_cast(raw_value, column_types[c]))
                for c in column_types
            )
            return F.isnotnull(raw_value) & any_of(cast_failures)

        return F.map_filter("fields", is_invalid)

    return dispatch_by_table(tables, filter_invalid_fields)


def dispatch_by_table(
    tables: Collection[str], build_expr: Callable[[Table], Column]
) -> Column:
    """Build an expression per table and select the one matching each request's `table_name`."""
    table_name = F.col("table_name")
    return F.coalesce(
        *(F.when(table_name == table, build_expr(TABLES[table])) for table in tables)
    )


def is_known_operation() -> Column:
    """Return whether the request's verb and table are both recognized."""
    return F.col("verb").isin(*VERBS) & F.col("table_name").isin(*CORE_TABLES)


def permission_error() -> Column:
    """Return the reason the request is denied for its role, or null if it is authorized."""
    is_granted = any_of(
        (F.col("actor_role") == role)
        & (F.col("verb") == verb)
        & F.col("table_name").isin(*tables)
        for role, verbs in WRITE_PERMISSIONS.items()
        for verb, tables in verbs.items()
    )
    return (
        F.when(~is_known_operation(), "unknown_request")
        .when(is_granted, None)
        .when(F.col("actor_role").isin(*WRITE_PERMISSIONS), "not_granted")
        .otherwise("unknown_role")
    )


def request_error(tables: Collection[str]) -> Column:
    """Return the first validation error detectable from the request alone, or null if none.

    An insert or update can fail with `unreadable`, `bad_value` or `missing_value`. A delete only
    requires its key.
    """
    is_insert = F.col("verb") == "insert"
    is_delete = F.col("verb") == "delete"

    def has_missing_value(table: Table) -> Column:
        missing_key = F.isnull(raw(table.key)) & (~is_insert if table.serial else True)
        violates_not_null = any_of(
            F.isnull(raw(c)) & (is_insert | sets(c)) for c in table.not_null
        )
        return missing_key | (violates_not_null & ~is_delete)

    return (
        F.when(~is_delete & F.isnull("fields"), "unreadable")
        .when(~is_delete & (F.size(invalid_fields(tables)) > 0), "bad_value")
        .when(dispatch_by_table(tables, has_missing_value), "missing_value")
    )


def validate_requests(
    db: Database, deliveries_df: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Return one row per request for these tables, with `fields` and `fault` (null if valid).

    In addition to the `request_error` checks, a request fails with `no_parent` if it sets a foreign
    key that matches no stored row. Pending inserts do not count as parents.

    Deliveries are read, parsed and staged once, sorted by table within each partition. Downstream
    reads that need only ids and keys, or only one table, can then skip the rest of the staged data.
    """
    keys = [
        request_column_for(c)
        for table in tables
        for c in TABLES[table].columns
        if request_column_for(c)
    ]
    columns = dict.fromkeys([*ENVELOPE_COLUMNS, *keys, "payload"])
    deduplicated_df = (
        deliveries_df.select(*columns).distinct().sortWithinPartitions("table_name")
    )
    requests_df = stage(
        with_payload_fields(deduplicated_df).withColumn("fault", request_error(tables))
    )
    orphans_df = stage(_find_orphan_requests(db, requests_df, tables)).withColumn(
        "orphaned", F.lit("no_parent")
    )
    return (
        requests_df.join(orphans_df, "request_id", "left")
        .withColumn("fault", F.coalesce("fault", "orphaned"))
        .drop("orphaned")
    )


def _find_orphan_requests(
    db: Database, requests_df: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Return ids of requests with a missing parent. Only ids and keys are joined, not payloads."""
    child_tables_by_fk: dict[tuple[str, str], list[str]] = {}
    for name in tables:
        for fk in enforced_foreign_keys(TABLES[name]):
            child_tables_by_fk.setdefault((fk.parent, fk.column), []).append(name)
    writes_df = requests_df.filter(F.col("verb").isin(*WRITE_VERBS))
    unmatched_dfs = [
        writes_df.filter(F.col("table_name").isin(*child_tables))
        .select("request_id", raw(column).alias("key"))
        .filter("key IS NOT NULL")
        .join(db[parent].select(TABLES[parent].key).toDF("key"), "key", "anti")
        .select("request_id")
        for (parent, column), child_tables in child_tables_by_fk.items()
    ]
    return union_all(
        unmatched_dfs or [requests_df.select("request_id").limit(0)]
    ).distinct()
