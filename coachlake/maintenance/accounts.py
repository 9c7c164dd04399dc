"""Merge duplicate client accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.analytics.groups import duplicate_clients
from coachlake.functions.columns import nulls_last, coalesce_zero
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import cleans_up, stage
from coachlake.sources.database import Source, open_database
from coachlake.sources.warehouse import Replace, Target, Warehouse, open_target

# Tables whose rows are all reassigned to the canonical client, keyed by summary count column.
_CLIENT_RECORD_TABLES = {
    "bookings": "schedule_client",
    "packages": "training_package",
    "payments": "payment",
    "log_entries": "progress",
}


@cleans_up
def merge_duplicate_clients(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge each group from `duplicate_clients` into the account with the lowest phone number.

    Each column takes the first non-null value in the group, ordered by phone. All bookings,
    packages, payments and log entries, and the earliest review, are reassigned to that account.
    Other reviews move to `removed_reviews`, and `merged_accounts` maps old to canonical phones.

    Returns every remaining client with its number of source `accounts`, its record count for each
    table and its review's `rating`.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, "merged_clients")
    phone_mapping = stage(
        duplicate_clients(spark, db).select("phone", "canonical_phone")
    )
    phone_changes = phone_mapping.filter("phone <> canonical_phone")
    reviews = db["review"]
    duplicate_reviews = stage(_find_duplicate_reviews(db["review"], phone_mapping))
    warehouse.commit(
        Replace(
            "client_profile",
            _merge_duplicate_clients(db["client_profile"], phone_mapping),
        ),
        *(
            Replace(name, _reassign_records(db[name], phone_changes))
            for name in _CLIENT_RECORD_TABLES.values()
        ),
        Replace(
            "review",
            _reassign_records(
                reviews.join(duplicate_reviews, "client_phone", "anti"), phone_changes
            ),
        ),
        db.extended(
            "removed_reviews",
            reviews.join(duplicate_reviews, "client_phone", "semi"),
            warehouse,
        ),
        db.extended("merged_accounts", phone_changes, warehouse),
    )
    return _summarize_accounts(warehouse)


def _merge_duplicate_clients(clients: DataFrame, phone_mapping: DataFrame) -> DataFrame:
    first_non_nulls = (
        F.min_by(c, F.when(F.isnotnull(c), F.col("phone"))) for c in clients.columns[1:]
    )
    merged = (
        clients.join(phone_mapping, "phone")
        .groupBy("canonical_phone")
        .agg(*first_non_nulls)
    )
    return clients.join(phone_mapping, "phone", "anti").union(merged)


def _reassign_records(records: DataFrame, phone_changes: DataFrame) -> DataFrame:
    joined = lookup(
        records,
        phone_changes.withColumnRenamed("phone", "client_phone"),
        "client_phone",
    )
    phone = F.coalesce("canonical_phone", "client_phone")
    return joined.withColumn("client_phone", phone).drop("canonical_phone")


def _find_duplicate_reviews(reviews: DataFrame, phone_mapping: DataFrame) -> DataFrame:
    """Return the `client_phone` of every review except the earliest for each canonical client."""
    candidates = reviews.selectExpr("client_phone AS phone", "created_at").join(
        phone_mapping, "phone"
    )
    earliest_phone = F.min_by(
        "phone", F.struct(*nulls_last("created_at"), "phone")
    ).alias("phone")
    earliest_reviews = candidates.groupBy("canonical_phone").agg(earliest_phone)
    return candidates.join(earliest_reviews, "phone", "anti").selectExpr(
        "phone AS client_phone"
    )


def _summarize_accounts(warehouse: Warehouse) -> DataFrame:
    phones_by_metric = {
        "accounts": warehouse.last_appended("merged_accounts").select("canonical_phone")
    }
    phones_by_metric |= {
        metric: warehouse[name].select("client_phone")
        for metric, name in _CLIENT_RECORD_TABLES.items()
    }
    counts = (
        union_all(
            df.toDF("phone").withColumn(metric, F.lit(1))
            for metric, df in phones_by_metric.items()
        )
        .groupBy("phone")
        .agg(*(F.count(metric).alias(metric) for metric in phones_by_metric))
    )
    return (
        warehouse["client_profile"]
        .join(counts, "phone", "left")
        .join(
            warehouse["review"].selectExpr("client_phone AS phone", "rating"),
            "phone",
            "left",
        )
        .withColumns(
            {metric: coalesce_zero(metric) for metric in _CLIENT_RECORD_TABLES}
        )
        .withColumn("accounts", coalesce_zero("accounts") + 1)
    )
