"""Data quality checks that run on incoming write requests before any are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels
from coachlake.model import CORE_TABLES, TABLES, Table, children_of
from coachlake.operators.joins import union_all
from coachlake.quality.requests import (
    WRITE_VERBS,
    dispatch_by_table,
    request_column_for,
    filter_deliveries,
    deduplicate_requests,
    raw,
    permission_error,
    sets,
    invalid_fields,
    value,
    with_payload_fields,
)
from coachlake.quality.stored import anti_join_parent
from coachlake.sources.database import Database, Source, open_database


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that would be null or duplicated after applying all inserts, valid or not.

    Serial keys are auto-generated and cannot collide, so only tables keyed by phone are checked.
    """
    db = open_database(spark, source)
    dfs = []
    for table in (TABLES[name] for name in CORE_TABLES if not TABLES[name].serial):
        inserts_df = deduplicate_requests(
            filter_deliveries(db, ["insert"], [table.name]),
            request_column_for(table.key),
        )
        dfs += [
            _tag_origin(
                db[table.name], table, F.col(table.key).alias("row_key"), stored=True
            ),
            _tag_origin(
                inserts_df, table, raw(table.key).alias("row_key"), stored=False
            ),
        ]
    return _tally(dfs, "table_name", "row_key").filter(
        "row_key IS NULL OR row_count > 1"
    )


def check_unique_news(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and incoming posts that share trainer, title and time. Nulls never conflict."""
    db = open_database(spark, source)
    news = TABLES["news"]
    # Parse before deduplicating redeliveries to avoid shuffling long post bodies.
    inserts_df = with_payload_fields(
        filter_deliveries(db, ["insert"], ["news"])
    ).select(
        "request_id", *(value(news, column).alias(column) for column in news.unique)
    )
    dfs = [
        _tag_origin(db["news"], news, *news.unique, stored=True),
        _tag_origin(inserts_df.distinct(), news, *news.unique, stored=False),
    ]
    return _tally(dfs, *news.unique).dropna().filter("row_count > 1")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required columns set to `null`, or `omitted` on insert, in parseable requests."""
    tables = [name for name in CORE_TABLES if TABLES[name].required_on_insert]

    def check_column(column: str) -> Column:
        violation_type = F.when(sets(column), "null").when(
            F.col("verb") == "insert", "omitted"
        )
        violation = F.when(
            F.isnotnull("fields") & F.isnull(raw(column)), violation_type
        )
        return F.struct(*labels(column_name=column), violation.alias("problem"))

    deliveries_df = filter_deliveries(open_database(spark, source), WRITE_VERBS, tables)
    violations = dispatch_by_table(
        tables, lambda table: F.array(*map(check_column, table.required_on_insert))
    )
    return (
        with_payload_fields(deliveries_df)
        .select("request_id", "table_name", F.inline(violations))
        .filter("problem IS NOT NULL")
        .distinct()
    )


def check_value_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed payloads and payload values that cannot be cast to their column's type."""
    invalid_values = F.coalesce(
        invalid_fields(CORE_TABLES), F.create_map(F.lit("payload"), "payload")
    )
    return (
        with_payload_fields(
            filter_deliveries(open_database(spark, source), WRITE_VERBS, CORE_TABLES)
        )
        .select(
            "request_id",
            "table_name",
            F.explode(invalid_values).alias("column_name", "raw_value"),
        )
        .distinct()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no stored parent, and count the rows and requests using them."""
    db = open_database(spark, source)
    parents = [name for name in CORE_TABLES if children_of(name)]
    return union_all(_missing_parents(db, TABLES[parent]) for parent in parents)


def check_write_rights(spark: SparkSession, source: Source) -> DataFrame:
    """Return requests that the actor's role is not authorized to make, each with the reason."""
    requests_df = open_database(spark, source)["write_request"]
    return (
        requests_df.select("request_id", "actor_role", "verb", "table_name")
        .withColumn("reason", permission_error())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def _tag_origin(
    df: DataFrame, table: Table, *columns: Column | str, stored: bool
) -> DataFrame:
    return df.select(
        *labels(table_name=table.name), *columns, F.lit(stored).alias("stored")
    )


def _tally(dfs: list[DataFrame], *keys: str) -> DataFrame:
    count_exprs = F.count("*").alias("row_count"), F.count_if("stored").alias(
        "stored_rows"
    )
    return union_all(dfs).groupBy(*keys).agg(*count_exprs)


def _missing_parents(db: Database, parent: Table) -> DataFrame:
    """Count the stored rows and requests that reference keys missing from `parent`.

    Aggregating by key also partitions the data for the join. Only keys and counts are sorted for
    that join; table and column names are added to the unmatched keys afterwards.
    """
    children = children_of(parent.name)
    (fk_column,) = {fk.column for _, fk in children}
    requests_df = filter_deliveries(
        db, WRITE_VERBS, [table.name for table, _ in children]
    )
    reference_dfs = [
        deduplicate_requests(
            requests_df.withColumn("key", raw(fk_column)).dropna(subset="key"),
            "table_name",
            "key",
        ),
        *(
            _tag_origin(db[t.name], t, F.col(fk_column).alias("key"), stored=True)
            for t, _ in children
        ),
    ]
    count_exprs = [
        F.count_if((F.col("table_name") == table.name) & origin_filter).alias(
            f"{table.name}_{origin}"
        )
        for table, _ in children
        for origin, origin_filter in (
            ("stored", F.col("stored")),
            ("requested", F.isnull("stored")),
        )
    ]

    def build_summary(table: Table) -> Column:
        return F.struct(
            *labels(table_name=table.name, column_name=fk_column),
            F.col("key").cast("string").alias("missing_key"),
            F.col(f"{table.name}_stored").alias("stored_rows"),
            F.col(f"{table.name}_requested").alias("request_rows"),
        )

    counts_df = (
        union_all(reference_dfs)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*count_exprs)
    )
    return (
        anti_join_parent(db, parent, counts_df)
        .select(F.inline(F.array(*(build_summary(table) for table, _ in children))))
        .filter("stored_rows + request_rows > 0")
    )
