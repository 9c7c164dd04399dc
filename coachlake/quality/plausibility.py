"""Plausibility checks for stored rows that satisfy all constraints but still distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels, true_condition_names
from coachlake.model import TABLES
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import min_before, order_groups
from coachlake.sources.database import Source, open_database

# Predicates for values that fit the schema but violate business rules, by table and rule name.
_PLAUSIBILITY_RULES = {
    "client_profile": {"impossible_age": "age NOT BETWEEN 1 AND 120"},
    "discount": {
        "impossible_percent": "discount_value NOT BETWEEN 0 AND 100",
        "reversed_period": "valid_to < valid_from",
    },
    "schedule_trainer": {
        "no_length": "finish_at <= start_at",
        "longer_than_a_day": "finish_at - start_at > INTERVAL 1 DAY",
        "starts_on_another_day": "date(start_at) <> day",
    },
    "training_package": {
        "no_sessions": "number_sessions <= 0",
        "no_price": "price_package <= 0",
    },
    "training_session": {
        "no_length": "duration <= 0",
        "longer_than_a_day": "duration > 24 * 60",
    },
    "progress": {"no_weight": "weight_client <= 0"},
    "review": {"impossible_rating": "rating NOT BETWEEN 1 AND 5"},
}

# For each event table, the timestamp column that distinguishes otherwise identical events.
_EVENT_TIME_COLUMNS = {
    "schedule_trainer": "start_at",
    "news": "date_news",
    "progress": "date_progress",
    "payment": "date_payment",
}

# The free-text columns that jobs filter or group by.
_CATEGORICAL_COLUMNS = {
    "client_profile": ["country_name", "gender", "goal"],
    "schedule_trainer": ["location"],
    "schedule_client": ["status"],
    "training_session": ["type_session", "status"],
    "payment": ["method", "status"],
    "news": ["source"],
}


def check_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored values that fit their type but are implausible, such as a zero-length slot.

    Returns one row per stored row and violated `rule`. Nulls pass.
    """
    db = open_database(spark, source)
    return union_all(
        db[name].select(
            *labels(table_name=name),
            F.col(TABLES[name].key).cast("string").alias("row_key"),
            F.explode(true_condition_names(rules)).alias("rule"),
        )
        for name, rules in _PLAUSIBILITY_RULES.items()
    ).filter("rule IS NOT NULL")


def check_double_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find slots, posts, progress entries and payments duplicated under a different id.

    A row with a non-null timestamp is a duplicate if a row with a lower id matches it on all other
    columns. Returns one row per duplicate, with the `original_id`.
    """
    db = open_database(spark, source)

    def hash_rows(name: str, time_column: str) -> DataFrame:
        key, *value_columns = TABLES[name].columns
        row_hash = F.sha2(
            F.to_json(F.array(*(F.col(c).cast("string") for c in value_columns))), 256
        )
        hashed_df = (
            db[name]
            .filter(F.isnotnull(time_column))
            .select(F.lit(name), key, F.unhex(row_hash))
        )
        return hashed_df.toDF("table_name", "row_id", "digest")

    # Group by row hash to avoid shuffling long text columns.
    events_df = union_all(
        hash_rows(name, time_column)
        for name, time_column in _EVENT_TIME_COLUMNS.items()
    )
    return (
        order_groups(events_df, ["digest", "table_name"], ["row_id"])
        .scan(original_id=min_before("row_id"))
        .rows.filter("original_id IS NOT NULL")
        .drop("digest")
    )


def check_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find categorical values that differ from their canonical spelling only in case or padding.

    All jobs compare strings exactly, so these rows are missed or grouped separately. The canonical
    spelling is the most frequent one, with ties broken by code point order.
    """
    db = open_database(spark, source)
    values_df = union_all(
        db[name].unpivot(labels(table_name=name), columns, "column_name", "spelling")
        for name, columns in _CATEGORICAL_COLUMNS.items()
    )
    category_keys = ["table_name", "column_name", "folded"]
    spellings_df = (
        values_df.filter("spelling IS NOT NULL")
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", F.trim(F.lower("spelling")))
    )
    canonical_df = spellings_df.groupBy(category_keys).agg(
        F.expr("min_by(spelling, (-row_count, spelling)) AS usual_spelling")
    )
    return (
        lookup(spellings_df, canonical_df, category_keys, match_nulls=True)
        .filter("spelling <> usual_spelling")
        .select("table_name", "column_name", "spelling", "usual_spelling", "row_count")
    )
