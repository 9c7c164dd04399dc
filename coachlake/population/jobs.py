"""Jobs that generate synthetic rows, write them to a table and return them.

All sampling is uniform and deterministic for a seed, regardless of input order or partitioning.
"""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from coachlake.defaults import NOW, SEED
from coachlake.model import TABLES
from coachlake.operators.sampling import RandomOrder
from coachlake.operators.staging import cleans_up, stage
from coachlake.population import recipes
from coachlake.population.recipes import Recipe
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Replace, Target, Warehouse, open_target


@cleans_up
def generate_clients(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    per_trainer: int = recipes.CLIENTS_PER_TRAINER,
) -> DataFrame:
    """Populate a new client table with synthetic profiles, 100 per trainer by default.

    Phone numbers come from a permutation of all possible numbers, so they are unique. Requesting
    more clients than there are phone numbers raises an error.
    """
    df = recipes.CLIENTS.rows(
        open_database(spark, source), seed, NOW, per_trainer=per_trainer
    )
    return _create_numbered(spark, target, recipes.CLIENTS, df, "client_no")


def generate_progress(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append one body measurement record per client, dated within the past year."""
    return _generate_and_append(
        spark, source, target, recipes.PROGRESS_ENTRIES, seed, now
    )


def generate_schedule(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
    days: int = recipes.CALENDAR_DAYS,
) -> DataFrame:
    """Append one available slot per trainer for each of the next `days` days (30 by default).

    Start and end times are sampled independently, so a slot may end before it starts.
    """
    return _generate_and_append(
        spark, source, target, recipes.SLOTS, seed, now, days=days
    )


def book_available_slots(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    one_client: bool = True,
) -> DataFrame:
    """Book a sample of available slots (80 per 100 clients) for a single random client.

    With `one_client=False`, a client is sampled for each slot, which avoids a hot key.
    """
    recipe = recipes.SLOT_BOOKINGS
    return _generate_and_append(
        spark, source, target, recipe, seed, NOW, one_client=one_client
    )


def sample_bookings(
    spark: SparkSession, source: Source, target: Target = None, *, seed: int = SEED
) -> DataFrame:
    """Append bookings for distinct (available slot, client) pairs, 50 per 100 clients."""
    return _generate_and_append(spark, source, target, recipes.PAIR_BOOKINGS, seed, NOW)


def generate_packages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append one new package for each client in a 50% sample."""
    return _generate_and_append(spark, source, target, recipes.NEW_PACKAGES, seed, now)


@cleans_up
def backfill_packages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
    per_client: bool = False,
) -> DataFrame:
    """Backfill one package per booking for clients with no package, so sessions can be charged.

    With `per_client`, each such client gets a single package, for their first booking. The result
    is also written to the `backfilled_bookings` table.
    """
    db = open_database(spark, source)
    recipe = recipes.MISSING_PACKAGES
    df = stage(recipe.rows(db, seed, now, per_client=per_client))
    backfilled = df.select(
        "slot_id", "client_phone", "number_sessions", "price_package", "valid"
    )
    audit_change = Replace("backfilled_bookings", backfilled)
    return _append(db, target, recipe, df, audit_change)[audit_change.name]


@cleans_up
def derive_sessions(
    spark: SparkSession, source: Source, target: Target = None, *, seed: int = SEED
) -> DataFrame:
    """Append sessions for distinct (booking, package) pairs belonging to the same client.

    Samples 50 pairs per 100 clients. Booking status, expiry and capacity are ignored.
    """
    return _generate_and_append(spark, source, target, recipes.NEW_SESSIONS, seed, NOW)


def generate_news(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Populate a new post table from half of all (trainer, title, channel, day) combinations."""
    df = recipes.POSTS.rows(open_database(spark, source), seed, now)
    return _create(spark, target, recipes.POSTS, df)["news"].drop("news_id")


@cleans_up
def assign_reviews(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Populate a new review table for a 20% sample of clients, with round-robin ratings 1 to 5."""
    df = recipes.NEW_REVIEWS.rows(open_database(spark, source), seed, now)
    return _create_numbered(spark, target, recipes.NEW_REVIEWS, df, "review_no")


@cleans_up
def generate_payments(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append payments for distinct (owned package, discount) pairs, 50 per 100 clients."""
    return _generate_and_append(spark, source, target, recipes.NEW_PAYMENTS, seed, now)


def sample_sessions(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = SEED,
    share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Sample an exact fraction of sessions for auditing (10% by default), rounding the count up.

    `draw_no` is the position in the random order, so any prefix is also a uniform sample.
    """
    sessions = RandomOrder(
        open_database(spark, source)["training_session"], ["session_id"], seed
    )
    return sessions.first(math.ceil(sessions.size * share))


def _generate_and_append(
    spark: SparkSession,
    source: Source,
    target: Target,
    recipe: Recipe,
    seed: int,
    now: datetime,
    **options,
) -> DataFrame:
    db = open_database(spark, source)
    warehouse = _append(db, target, recipe, recipe.rows(db, seed, now, **options))
    return warehouse.last_appended(recipe.table).drop(TABLES[recipe.table].key)


def _append(
    db: Database, target: Target, recipe: Recipe, df: DataFrame, *changes: Replace
) -> Warehouse:
    warehouse = open_target(db.spark, target, recipe.table)
    warehouse.commit(
        db.extended(recipe.table, recipe.keyed(db, df), warehouse), *changes
    )
    return warehouse


def _create(
    spark: SparkSession,
    target: Target,
    recipe: Recipe,
    df: DataFrame,
    *changes: Replace,
) -> Warehouse:
    warehouse = open_target(spark, target, recipe.table)
    warehouse.commit(
        Replace(recipe.table, recipe.keyed(open_database(spark, {}), df)), *changes
    )
    return warehouse


def _create_numbered(
    spark: SparkSession, target: Target, recipe: Recipe, df: DataFrame, number_col: str
) -> DataFrame:
    """Stage and write `df`, storing `number_col` in a side table as it is not in the schema."""
    df, key = stage(df), TABLES[recipe.table].key
    side_table = Replace(f"{recipe.table}_numbers", df.select(key, number_col))
    warehouse = _create(spark, target, recipe, df, side_table)
    return (
        warehouse[recipe.table].join(warehouse[side_table.name], key).select(df.columns)
    )
