"""Encode rows and requests so that every cross-row constraint becomes a reference count check.

Each check tests whether any row holds a constraint key, or *subject*, when a statement executes
(its `turn`):

- `<table>/<key>` identifies a row, which holds it for as long as the row exists;
- `pin/<table>/<key>`, a *pin*, is held by each child row that blocks deleting that row;
- a unique constraint value is held by each row that has that value.

A row's subjects are derived from its constraint columns, or *cells*: `PARENT_CELLS`, the pins on
its ON DELETE RESTRICT parents, which it always holds; `CASCADE_PARENT_CELL`, a pin on its ON DELETE
CASCADE parent, held only while the row itself is pinned; and `UNIQUE_VALUE_CELLS`, the components
of its unique value. In an *event* (a change to one row), a cell is null if its column is not set
and an empty string if the column is set to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import any_of
from coachlake.model import (
    CORE_TABLES,
    TABLES,
    OnDelete,
    Table,
    children_of,
    enforced_foreign_keys,
)
from coachlake.operators.joins import union_all
from coachlake.quality.requests import REQUEST_ORDER, dispatch_by_table, raw, sets
from coachlake.sources.database import Database

NO_ROW = "no_row"

PARENT_CELLS = [
    f"parent{n}"
    for n in range(max(len(table.foreign_keys) for table in TABLES.values()))
]
UNIQUE_VALUE_CELLS = [
    f"value{n}" for n in range(max(len(table.unique) for table in TABLES.values()))
]
CASCADE_PARENT_CELL = "anchor"
CONSTRAINT_CELLS = [*PARENT_CELLS, CASCADE_PARENT_CELL, *UNIQUE_VALUE_CELLS]

_PIN, _VALUE_PART = "pin/", "="
_CASCADE_CHILD_TABLES = [
    table.name
    for table in TABLES.values()
    if any(fk.on_delete is OnDelete.CASCADE for fk in table.foreign_keys)
]


def row_subject(table_name: str, key: Column) -> Column:
    return F.concat(F.lit(f"{table_name}/"), key.cast("string"))


def pin_subject(row: Column | str) -> Column:
    return F.concat(F.lit(_PIN), row)


def pinned_row(subject_col: str) -> Column:
    """Extract the row identifier from a pin subject, or return null for any other subject."""
    return F.when(
        F.col(subject_col).startswith(_PIN), F.substr(subject_col, F.lit(len(_PIN) + 1))
    )


def is_unique_value(subject_col: str) -> Column:
    return F.col(subject_col).startswith(_VALUE_PART)


def is_cascade_child() -> Column:
    """Return whether `row` belongs to a table with an ON DELETE CASCADE foreign key."""
    return F.substring_index("row", "/", 1).isin(_CASCADE_CHILD_TABLES)


def unique_value_subject(get_cell: Callable[[str], Column]) -> Column:
    """Return the subject for a row's unique value, or null if any component is null."""
    return F.concat(
        *(F.nullif(get_cell(name), F.lit("")) for name in UNIQUE_VALUE_CELLS)
    )


def held_subjects(
    get_cell: Callable[[str], Column] = F.col, pin_count_col: str = "pins"
) -> Column:
    """Return the array of subjects an existing row holds, given its cell values and pin count."""

    def get_cell_or_null(name: str) -> Column:
        return F.nullif(get_cell(name), F.lit(""))

    cascade_parent_pin = F.when(
        F.col(pin_count_col) > 0, get_cell_or_null(CASCADE_PARENT_CELL)
    )
    return F.array_compact(
        F.array(
            "row",
            *map(get_cell_or_null, PARENT_CELLS),
            cascade_parent_pin,
            unique_value_subject(get_cell_or_null),
        )
    )


def stored_events(db: Database) -> DataFrame:
    """Convert stored rows to insert events with no `turn`. Cascade children get a `pins` count."""

    def build_insert_events(table: Table) -> DataFrame:
        cells = _get_constraint_cells(table, F.col)
        columns = [row_subject(table.name, F.col(table.key)).alias("row")]
        columns += [
            F.coalesce(value, F.lit("")).alias(name) for name, _, value in cells
        ]
        if table.name not in _CASCADE_CHILD_TABLES:
            return db[table.name].select(*columns)
        references = [
            db[t.name].select(fk.column).toDF(table.key)
            for t, fk in children_of(table.name)
        ]
        pin_counts = (
            union_all(references).groupBy(table.key).agg(F.count("*").alias("pins"))
        )
        return (
            db[table.name].join(pin_counts, table.key, "left").select(*columns, "pins")
        )

    events = union_all(build_insert_events(TABLES[name]) for name in CORE_TABLES)
    return events.withColumn("verb", F.lit("insert"))


def requested_events(requests: DataFrame) -> DataFrame:
    """Aggregate requests to one event per statement and row, skipping updates that set no cell."""
    is_insert = F.col("verb") == "insert"
    cell_values = {name: [] for name in CONSTRAINT_CELLS}
    for table_name in CORE_TABLES:
        for name, column, value in _get_constraint_cells(TABLES[table_name], raw):
            is_set = (F.col("table_name") == table_name) & (is_insert | sets(column))
            cell_values[name].append(F.when(is_set, F.coalesce(value, F.lit(""))))
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*REQUEST_ORDER))).alias(name)
        for name in CONSTRAINT_CELLS
    ]
    return (
        requests.withColumns(
            {name: F.coalesce(*values) for name, values in cell_values.items()}
        )
        .filter(
            (F.col("verb") != "update") | any_of(map(F.isnotnull, CONSTRAINT_CELLS))
        )
        .groupBy("turn", "verb", "row")
        .agg(*latest_values)
    )


def build_constraint_checks(requests: DataFrame) -> DataFrame:
    """Build the primary key and foreign key checks for each request.

    `if_held` and `if_free` are the violations to report when the subject's reference count is
    positive or zero, respectively. Unique value checks are excluded, because the value after an
    update depends on the row's history.
    """
    is_insert = F.col("verb") == "insert"
    is_delete = F.col("verb") == "delete"

    def build_check(condition: Column, subject: Column, **violations: str) -> Column:
        violation_codes = {"if_held": None, "if_free": None} | violations
        violation_cols = (
            F.lit(code).cast("string").alias(name)
            for name, code in violation_codes.items()
        )
        return F.struct(F.when(condition, subject).alias("subject"), *violation_cols)

    target_row = F.col("row")
    common_checks = [
        build_check(~is_insert, target_row, if_free=NO_ROW),
        build_check(is_delete, pin_subject(target_row), if_held="blocked"),
    ]

    def build_table_checks(table: Table) -> Column:
        primary_key_checks = (
            []
            if table.serial
            else [build_check(is_insert, target_row, if_held="duplicate")]
        )
        foreign_key_checks = [
            build_check(
                ~is_delete, row_subject(fk.parent, raw(fk.column)), if_free="no_parent"
            )
            for fk in enforced_foreign_keys(table)
        ]
        return F.array(*common_checks, *primary_key_checks, *foreign_key_checks)

    checks = F.inline(dispatch_by_table(CORE_TABLES, build_table_checks))
    return requests.select("turn", "row", "request_id", checks).filter(
        "subject IS NOT NULL"
    )


def _get_constraint_cells(
    table: Table, get_column: Callable[[str], Column]
) -> list[tuple[str, str, Column]]:
    """Return (cell name, source column, value expression) for each of the table's cells."""
    cells, parent_cells = [], iter(PARENT_CELLS)
    for fk in enforced_foreign_keys(table):
        if fk.on_delete is not OnDelete.SET_NULL:
            name = (
                CASCADE_PARENT_CELL
                if fk.on_delete is OnDelete.CASCADE
                else next(parent_cells)
            )
            cells.append(
                (
                    name,
                    fk.column,
                    pin_subject(row_subject(fk.parent, get_column(fk.column))),
                )
            )
    for name, column in zip(UNIQUE_VALUE_CELLS, table.unique):
        encoded_value = F.hex(get_column(column).cast("string"))
        cells.append((name, column, F.concat(F.lit(_VALUE_PART), encoded_value)))
    return cells
