"""Conflict resolution for double bookings."""

from __future__ import annotations

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.analytics.bookings import IS_ACTIVE_BOOKING
from coachlake.operators.joins import union_all
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage, stage_result
from coachlake.session import task_rows
from coachlake.sources.database import Source, open_database

# Conflict keys: two bookings conflict if they match on either key.
_SLOT = ["schedule_id"]
_CLIENT_DAY = ["client_phone", "day"]


def resolve_booking_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve double bookings greedily, allowing one booking per slot and one per client per day.

    Pending and confirmed bookings are processed in id order. Each is `kept` unless it conflicts
    with a previously kept booking, in which case `lost_to` is the earliest such booking. Rejected
    bookings do not block later ones.
    """
    db = open_database(spark, source)
    bookings = stage(
        db["schedule_client"]
        .filter(f"client_phone IS NOT NULL AND {IS_ACTIVE_BOOKING}")
        .join(db["schedule_trainer"], "schedule_id")
        .select("slot_id", *_SLOT, *_CLIENT_DAY)
    )
    accepted = stage_result(spark, lambda: _resolve_conflicts(bookings))
    winner_id = F.least("slot_holder", "day_holder")
    return (
        bookings.join(
            accepted.selectExpr(*_SLOT, "slot_id AS slot_holder"), _SLOT, "left"
        )
        .join(
            accepted.selectExpr(*_CLIENT_DAY, "slot_id AS day_holder"),
            _CLIENT_DAY,
            "left",
        )
        .select(
            "slot_id",
            "schedule_id",
            "client_phone",
            (winner_id == F.col("slot_id")).alias("kept"),
            F.nullif(winner_id, F.col("slot_id")).alias("lost_to"),
        )
    )


def _resolve_conflicts(unresolved: DataFrame) -> DataFrame:
    """Return the bookings that a sequential greedy pass in id order would accept.

    A booking that is first on both conflict keys is always accepted, and those it conflicts with
    are dropped. Two such passes, which are plain aggregations, leave only the tails of conflict
    chains. Conflicts never span days, so these are then resolved per day, in batches capped at the
    task row limit.
    """
    accepted = []
    steps = cycle(
        [_get_first_claim_bookings, _get_first_claim_bookings, _resolve_conflict_chains]
    )
    while not accepted or not unresolved.isEmpty():
        accepted.append(stage(next(steps)(unresolved)))
        unresolved = stage(
            unresolved.join(accepted[-1], _SLOT, "anti").join(
                accepted[-1], _CLIENT_DAY, "anti"
            )
        )
    return union_all(accepted)


def _get_first_claim_bookings(bookings: DataFrame) -> DataFrame:
    first_id = F.min("slot_id").alias("slot_id")
    first_per_slot = bookings.groupBy(_SLOT).agg(first_id)
    return first_per_slot.join(bookings.groupBy(_CLIENT_DAY).agg(first_id), "slot_id")


def _resolve_conflict_chains(bookings: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def resolve_day(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot_id")
        booked_slots = set()
        booked_clients = set()
        keep_mask = []
        for slot, client in zip(
            table["schedule_id"].to_pylist(), table["client_phone"].to_pylist()
        ):
            keep_mask.append(slot not in booked_slots and client not in booked_clients)
            if keep_mask[-1]:
                booked_slots.add(slot)
                booked_clients.add(client)
        return table.filter(keep_mask)

    ranked = (
        order_groups(bookings, ["day"], ["slot_id"], reread=True)
        .scan(turn=position())
        .rows
    )
    batch = ranked.filter(F.col("turn") <= task_rows(bookings.sparkSession)).drop(
        "turn"
    )
    return batch.groupBy("day").applyInArrow(resolve_day, bookings.schema)
