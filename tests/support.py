"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import json
import math
import os
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, DecimalType

from coachlake.definitions import build_query
from coachlake.model import CORE_TABLES, SCHEMAS, WRITE_REQUEST
from coachlake.session import BLOCK_ROWS, TASK_ROWS
from coachlake.sources import files

# Exercise the large-scale code paths on small tables: disable broadcast joins and split any group
# of more than a few rows. Also change the time zone and ANSI mode, which must not affect results.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BLOCK_ROWS: "5",
    TASK_ROWS: "20",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Crash the enclosed job just before or after commit `number` (1-based) becomes visible."""
    original_create = files.create_text
    call_counter = itertools.count(1)

    def create_or_crash(*args) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_create(*args)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(files, "create_text", create_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def assert_uniform(values: Iterable, options: Collection) -> None:
    """Assert that only `options` occur, each within five standard deviations of a uniform count."""
    counts = Counter(values)
    assert set(counts) <= set(options)
    prob = 1 / len(options)
    expected = counts.total() * prob
    stddev = math.sqrt(counts.total() * prob * (1 - prob))
    assert all(
        abs(counts[option] - expected) <= 5 * stddev for option in options
    ), counts


def arrow_table(name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Cast dicts or tuples of leading columns to an Arrow table with the named table's schema."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    columns = [
        pa.array([record.get(f.name) for record in records]).cast(f.type)
        for f in schema
    ]
    return pa.Table.from_arrays(columns, schema=schema)


def df_from_tuples(
    spark: SparkSession, tuples: Sequence[Sequence], *columns: str
) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*tuples)))))


def write_database(folder: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write a test database as Parquet files, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*CORE_TABLES, "write_request", *tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_request(number: int, verb: str, table: str, **values) -> dict:
    """Build an admin request in its own batch. Fields outside its schema go into the payload."""
    columns = {
        name: value for name, value in values.items() if name in WRITE_REQUEST.names
    }
    return {
        "request_id": number,
        "batch_id": number,
        "issued_at": "2026-01-01 12:00:00",
        "actor_role": "admin",
        "verb": verb,
        "table_name": table,
        "payload": json.dumps(
            {name: v for name, v in values.items() if name not in columns}
        ),
        **columns,
    }


def parse_value(text: str | None, data_type: DataType):
    """Parse a well-formed string into the Python value for the given Spark data type."""
    if text is not None and isinstance(data_type, DecimalType):
        return Decimal(text).quantize(Decimal(10) ** -data_type.scale, ROUND_HALF_UP)
    return pa.scalar(text, pa.string()).cast(to_arrow_type(data_type)).as_py()


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the folder registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            path_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')"
            )
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return sort_tuples(rows(df, *columns))


def sort_tuples(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_matches_definition(result_df: DataFrame, job_name: str, folder: str) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition."""
    actual = result_df.toArrow()
    with connect(folder) as connection:
        expected = connection.sql(build_query(job_name)).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    assert sorted_rows(actual, *exact_columns) == sorted_rows(expected, *exact_columns)
    for column in float_columns:
        row_lists = (
            sorted_rows(table, *exact_columns, column) for table in (actual, expected)
        )
        for (*_, value), (*_, reference) in zip(*row_lists):
            assert value == reference or math.isclose(
                value, reference, rel_tol=1e-9, abs_tol=1e-9
            )
