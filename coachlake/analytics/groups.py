"""Detection of package-sharing groups and duplicate accounts using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.operators.components import connected_components, deduplicate_edges
from coachlake.operators.joins import lookup
from coachlake.operators.staging import stage
from coachlake.sources.database import Source, open_database


def package_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group all known clients into households and clubs based on shared packages.

    A completed session adds an edge between the client who booked it and the package owner. Each
    group is a connected component, identified by its smallest phone number.
    """
    db = open_database(spark, source)
    phones = db["client_profile"].select("phone")
    raw_edges = (
        db["training_session"]
        .filter("status = 'Completed'")
        .join(
            db["schedule_client"].selectExpr("slot_id", "client_phone AS a"), "slot_id"
        )
        .join(
            db["training_package"].selectExpr("package_id", "client_phone AS b"),
            "package_id",
        )
    )
    edges = stage(
        deduplicate_edges(raw_edges)
        .join(phones.toDF("a"), "a")
        .join(phones.toDF("b"), "b")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        phones.toDF("node")
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("client_phone"),
            F.coalesce("component", "node").alias("group_phone"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            coalesce_zero("count").alias("linked_clients"),
        )
    )


def duplicate_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Map duplicate accounts to a canonical phone number, the smallest in their group.

    Two accounts match on phone digits (ignoring leading zeros) or on names, age and country
    (ignoring case and surrounding spaces in names). Matching is transitive.
    """

    def normalize_name(col_name: str) -> Column:
        return F.nullif(F.trim(F.lower(col_name)), F.lit("")).alias(col_name)

    profiles = open_database(spark, source)["client_profile"]
    digits = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^0+", "")
    phone_keys = profiles.select("phone", F.nullif(digits, F.lit("")).alias("digits"))
    name_keys = profiles.select(
        "phone",
        normalize_name("first_name_client"),
        normalize_name("last_name_client"),
        "age",
        "country_name",
    )
    edges = stage(
        _link_matching_accounts(phone_keys).union(_link_matching_accounts(name_keys))
    )
    return connected_components(edges).toDF("phone", "canonical_phone", "accounts")


def _link_matching_accounts(accounts: DataFrame) -> DataFrame:
    """Link each phone to the smallest phone that matches on all other columns.

    This builds a star graph per group to avoid generating all pairs.
    """
    match_cols = accounts.columns[1:]
    duplicate_groups = (
        accounts.groupBy(*match_cols)
        .agg(F.min("phone").alias("b"), F.count("*").alias("alike"))
        .filter("alike > 1")
    )
    return (
        lookup(accounts, duplicate_groups, match_cols, "inner")
        .selectExpr("phone AS a", "b")
        .filter("a <> b")
    )
