"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})

# Column names the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = "row key node number group tree ids content pattern removed rank sum _block a.b".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo".split()


def table(schema: pa.Schema, records: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def make_df(
    spark: SparkSession, schema: pa.Schema, records: Sequence[Sequence]
) -> DataFrame:
    """Build a DataFrame of up to 3 partitions, with `COLLIDING_COLUMNS` set to their own names."""
    df = spark.createDataFrame(table(schema, records)).coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def documents(spark: SparkSession, records: Sequence[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS, records)


def assert_extra_columns_unchanged(result: pa.Table) -> None:
    for name in COLLIDING_COLUMNS:
        assert set(result[name].to_pylist()) <= {name}


def words(draw: random.Random, count: int) -> list[str]:
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(draw: random.Random, count: int) -> str:
    return " ".join(words(draw, count)).capitalize() + "."


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def sql_rows(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).fetchall()
