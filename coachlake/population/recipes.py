"""Synthetic data generators for each table. These return DataFrames and do not write to tables.

Each generator takes the database, a seed and the current time. For tables with a serial key, the
generated rows are numbered from 1 in `draw_no`. Sample sizes are defined per 100 clients so that
they scale with the database.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.functions.draws import KeyedRandom
from coachlake.functions.times import timestamp_ntz_lit, span
from coachlake.maintenance.batches import conform_to_schema, max_serial_key
from coachlake.model import TABLES
from coachlake.operators.joins import lookup
from coachlake.operators.sampling import (
    RandomOrder,
    sample_matching_pairs,
    sample_pairs,
    with_grid_cell,
)
from coachlake.operators.staging import stage
from coachlake.population import lists
from coachlake.reports.facts import clients
from coachlake.session import parallelism, task_rows
from coachlake.sources.database import Database

CLIENTS_PER_TRAINER = 100
CALENDAR_DAYS = 30
NEWS_DAYS = 2

# Sample sizes per hundred clients.
BOOKED_SLOTS = 80
SAMPLED_BOOKINGS = 50
PACKAGES = 50
SESSIONS = 50
REVIEWS = 20
PAYMENTS = 50

# Generated phone numbers are this prefix plus eight digits, regardless of the client's country.
PHONE_PREFIX = "+47"
_FIRST_NUMBER = 10_000_000
_NUMBER_BLOCKS = 9_000
_BLOCK_SIZE = 10_000

_SECONDS_PER_DAY = 86_400


class Recipe(NamedTuple):
    """A row generator and its target table."""

    table: str
    draw: Callable[..., DataFrame]

    def rows(self, db: Database, seed: int, now: datetime, **options) -> DataFrame:
        """Generate rows, salting the seed with the generator's name to keep recipes independent."""
        return self.draw(db, f"{seed}/{self.draw.__name__}", now, **options)

    def keyed(self, db: Database, df: DataFrame) -> DataFrame:
        """Conform rows to the table schema, assigning any serial keys above the current maximum."""
        table = TABLES[self.table]
        if table.serial:
            key_offset = max_serial_key(db, table) if table.name in db else 0
            df = df.withColumn(table.key, F.col("draw_no") + key_offset)
        return conform_to_schema(df, table)


def new_clients(
    db: Database, seed: str, now: datetime, per_trainer: int = CLIENTS_PER_TRAINER
) -> DataFrame:
    """Generate client profiles per trainer, permuting row numbers into unique phone numbers."""
    trainers = _shuffled_trainers(db, seed)
    num_clients = trainers.size * per_trainer
    num_phones = _NUMBER_BLOCKS * _BLOCK_SIZE
    if num_clients > num_phones:
        raise ValueError(
            f"cannot make {num_clients} clients: there are only {num_phones} phone numbers"
        )
    base_df = _repeat_rows(trainers, per_trainer, "client_no")
    phone_number = _FIRST_NUMBER + F.col("x") * _BLOCK_SIZE + F.col("y")
    rng = KeyedRandom(seed, "trainer_id", "client_no")
    return with_grid_cell(base_df, "draw_no", _NUMBER_BLOCKS, _BLOCK_SIZE, seed).select(
        "trainer_id",
        "client_no",
        F.concat(F.lit(PHONE_PREFIX), phone_number).alias("phone"),
        rng.choice("country", tuple(lists.COUNTRIES)).alias("country_name"),
        rng.choice("first name", lists.FIRST_NAMES).alias("first_name_client"),
        rng.choice("last name", lists.LAST_NAMES).alias("last_name_client"),
        rng.integer("age", 18, 67).cast("short").alias("age"),
        rng.choice("gender", lists.GENDERS).alias("gender"),
        F.concat(F.lit("Notes "), rng.integer("notes", 0, 99)).alias("notes_client"),
        rng.choice("goal", lists.GOALS).alias("goal"),
    )


def new_progress(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate one progress entry per client, dated within the past year."""
    rng = KeyedRandom(seed, "client_phone")
    offset = span(
        days=-rng.integer("day", 0, 364), secs=rng.below("second", _SECONDS_PER_DAY)
    )
    measurements = F.concat(
        F.lit("Measurements: "), rng.integer("size", 10, 109), F.lit(" cm")
    )
    entries_df = _shuffled_clients(db, seed).numbered()
    return entries_df.withColumns(
        {
            "date_progress": timestamp_ntz_lit(now.date()) + offset,
            "weight_client": rng.amount("weight", 50, 100),
            "measurements_client": measurements,
        }
    )


def new_slots(
    db: Database, seed: str, now: datetime, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Generate one available slot per trainer for each of the next `days` days."""
    rng = KeyedRandom(seed, "trainer_id", "days_ahead")
    days_ahead = F.col("days_ahead")
    return _repeat_rows(_shuffled_trainers(db, seed), days, "days_ahead").withColumns(
        {
            "day": F.date_add(F.lit(now.date()), days_ahead),
            "start_at": timestamp_ntz_lit(now)
            + span(days=days_ahead, hours=rng.integer("start", 0, 9)),
            "finish_at": timestamp_ntz_lit(now)
            + span(days=days_ahead, hours=rng.integer("finish", 1, 10)),
            "location": rng.choice("location", lists.LOCATIONS),
            "is_available": F.lit(True),
        }
    )


def slot_bookings(
    db: Database, seed: str, now: datetime, one_client: bool = True
) -> DataFrame:
    """Generate bookings for sampled available slots, with one random client overall or per slot."""
    all_clients = _shuffled_clients(db, seed)
    slots_df = _shuffled_available_slots(db, seed).first(
        _scale_by_client_count(BOOKED_SLOTS, all_clients.size)
    )
    if one_client:
        client_phone = all_clients.first(1).select("client_phone").scalar()
        return _with_booking_status(
            slots_df.withColumn("client_phone", client_phone), seed
        )
    client_index = (
        KeyedRandom(seed, "schedule_id").below("client", max(all_clients.size, 1)) + 1
    )
    bookings_df = lookup(
        slots_df.withColumn("seat", client_index), all_clients.numbered("seat"), "seat"
    )
    return _with_booking_status(bookings_df, seed)


def pair_bookings(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate bookings by sampling from all (available slot, client) pairs."""
    all_clients = _shuffled_clients(db, seed)
    sample_size = _scale_by_client_count(SAMPLED_BOOKINGS, all_clients.size)
    pairs_df = sample_pairs(
        _shuffled_available_slots(db, seed), all_clients, sample_size, seed
    )
    return _with_booking_status(pairs_df, seed)


def new_packages(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate one package per sampled client."""
    all_clients = _shuffled_clients(db, seed)
    return _with_package_terms(
        all_clients.first(_scale_by_client_count(PACKAGES, all_clients.size)), seed, now
    )


def missing_packages(
    db: Database, seed: str, now: datetime, per_client: bool = False
) -> DataFrame:
    """Generate packages for booked clients who have none, one per booking or one per client."""
    bookings_df = db["schedule_client"].select("slot_id", "client_phone").dropna()
    package_owners_df = db["training_package"].select("client_phone").distinct()
    unmatched_df = lookup(bookings_df, package_owners_df, "client_phone", "anti")
    if per_client:
        unmatched_df = unmatched_df.groupBy("client_phone").agg(
            F.min("slot_id").alias("slot_id")
        )
    numbered_df = RandomOrder(stage(unmatched_df), ["slot_id"], seed).numbered()
    return _with_package_terms(numbered_df, seed, now)


def new_sessions(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate sessions by sampling from all (booking, package) pairs that share a client."""
    pairs_df = sample_matching_pairs(
        db["schedule_client"].select("slot_id", "schedule_id", "client_phone"),
        db["training_package"].select("package_id", "client_phone"),
        on="client_phone",
        keys=("slot_id", "package_id"),
        count=_scale_by_client_count(SESSIONS, db["client_profile"].count()),
        seed=seed,
    )
    rng = KeyedRandom(seed, "draw_no")
    return pairs_df.withColumns(
        {
            "duration": rng.integer("duration", 30, 119),
            "type_session": rng.choice("type", lists.SESSION_TYPES),
            "status": rng.choice("status", lists.SESSION_STATUSES),
        }
    )


def new_posts(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate posts for a random half of all (trainer, title, channel, recent day) tuples."""
    grid_df = (
        db["trainer"]
        .select("trainer_id", F.explode(F.lit(list(lists.NEWS_TITLES))).alias("title"))
        .select(
            "*",
            F.posexplode(F.lit(list(lists.NEWS_CHANNELS))).alias("channel", "source"),
        )
        .withColumn("days_ago", F.explode(F.sequence(F.lit(1), F.lit(NEWS_DAYS))))
    )
    topic_keys = ["trainer_id", "title", "days_ago"]
    candidates = RandomOrder(grid_df, [*topic_keys, "channel"], seed)
    rng = KeyedRandom(seed, *topic_keys, "channel")
    # Interleave seconds across channels so posts with the same trainer and title get unique times.
    num_channels = len(lists.NEWS_CHANNELS)
    channel_offset = (
        F.col("channel") + KeyedRandom(seed, *topic_keys).below("lane", num_channels)
    ) % num_channels
    second_of_day = (
        rng.below("second", _SECONDS_PER_DAY // num_channels) * num_channels
        + channel_offset
    )
    text = F.format_string(
        "News about %s - %d details", "title", rng.integer("details", 0, 99)
    )
    return candidates.first(candidates.size // 2).withColumns(
        {
            "text_news": text,
            "date_news": timestamp_ntz_lit(now.date())
            + span(days=-F.col("days_ago"), secs=second_of_day),
        }
    )


def new_reviews(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate one review per sampled client, assigning ratings round-robin."""
    all_clients = _shuffled_clients(db, seed)
    rng = KeyedRandom(seed, "client_phone")
    photo = F.concat(
        F.lit("review_photo_"), rng.integer("photo", 0, 999), F.lit(".jpg")
    )
    return all_clients.first(
        _scale_by_client_count(REVIEWS, all_clients.size), "review_no"
    ).select(
        "review_no",
        "client_phone",
        ((F.col("review_no") - 1) % 5 + 1)
        .cast(TABLES["review"].columns["rating"])
        .alias("rating"),
        F.concat(F.lit("Great experience! Review #"), "review_no").alias("text_review"),
        photo.alias("photo_review"),
        (timestamp_ntz_lit(now) - span(days=rng.integer("day", 0, 364))).alias(
            "created_at"
        ),
    )


def new_payments(db: Database, seed: str, now: datetime) -> DataFrame:
    """Generate payments by sampling from all (package, discount) pairs for existing clients."""
    packages_df = db["training_package"].select("package_id", "client_phone")
    client_packages_df = stage(packages_df.join(clients(db), "client_phone", "semi"))
    pairs_df = sample_pairs(
        RandomOrder(client_packages_df, ["package_id"], seed),
        RandomOrder(db["discount"].select("discount_id"), ["discount_id"], seed),
        _scale_by_client_count(PAYMENTS, db["client_profile"].count()),
        seed,
    )
    rng = KeyedRandom(seed, "draw_no")
    return pairs_df.withColumns(
        {
            "date_payment": timestamp_ntz_lit(now)
            - span(days=rng.integer("day", 0, 199)),
            "method": rng.choice("method", lists.PAYMENT_METHODS),
            "status": rng.choice("status", lists.PAYMENT_STATUSES),
        }
    )


def _scale_by_client_count(rate: int, client_count: int) -> int:
    """Return `rate` per 100 clients, rounding the client count up to a multiple of 100."""
    return rate * ((client_count + 99) // 100)


def _shuffled_trainers(db: Database, seed: str) -> RandomOrder:
    return RandomOrder(db["trainer"].select("trainer_id"), ["trainer_id"], seed)


def _shuffled_clients(db: Database, seed: str) -> RandomOrder:
    return RandomOrder(clients(db), ["client_phone"], seed)


def _shuffled_available_slots(db: Database, seed: str) -> RandomOrder:
    slots_df = db["schedule_trainer"].filter("is_available").select("schedule_id")
    return RandomOrder(slots_df, ["schedule_id"], seed)


def _repeat_rows(rows: RandomOrder, num_copies: int, index_column: str) -> DataFrame:
    """Repeat each row, numbering its copies in `index_column` and all output rows in `draw_no`."""
    numbered_df = rows.numbered("owner_no")
    # Repartition explicitly, or Spark sizes tasks for the small input, not the exploded output.
    spark = numbered_df.sparkSession
    num_partitions = min(
        parallelism(spark), 1 + rows.size * num_copies // task_rows(spark)
    )
    return (
        numbered_df.repartition(num_partitions, "owner_no")
        .withColumn(
            index_column, F.explode(F.sequence(F.lit(1), F.lit(num_copies), F.lit(1)))
        )
        .withColumn(
            "draw_no", (F.col("owner_no") - 1) * num_copies + F.col(index_column)
        )
    )


def _with_booking_status(bookings_df: DataFrame, seed: str) -> DataFrame:
    status = KeyedRandom(seed, "draw_no").choice("status", lists.BOOKING_STATUSES)
    return bookings_df.withColumn("status", status)


def _with_package_terms(clients_df: DataFrame, seed: str, now: datetime) -> DataFrame:
    rng = KeyedRandom(seed, "draw_no")
    price_type = TABLES["training_package"].columns["price_package"]
    return clients_df.withColumns(
        {
            "number_sessions": rng.integer("sessions", 5, 14),
            "price_package": rng.amount("price", 100, 500).cast(price_type),
            "valid": F.date_add(F.lit(now.date()), rng.integer("validity", 0, 364)),
        }
    )


CLIENTS = Recipe("client_profile", new_clients)
PROGRESS_ENTRIES = Recipe("progress", new_progress)
SLOTS = Recipe("schedule_trainer", new_slots)
SLOT_BOOKINGS = Recipe("schedule_client", slot_bookings)
PAIR_BOOKINGS = Recipe("schedule_client", pair_bookings)
NEW_PACKAGES = Recipe("training_package", new_packages)
MISSING_PACKAGES = Recipe("training_package", missing_packages)
NEW_SESSIONS = Recipe("training_session", new_sessions)
POSTS = Recipe("news", new_posts)
NEW_REVIEWS = Recipe("review", new_reviews)
NEW_PAYMENTS = Recipe("payment", new_payments)
