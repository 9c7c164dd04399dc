"""Bin-pack rows into shards by size, keeping each group in a single shard."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, column, coalesce_zero
from coachlake.llm.bin_packing import best_fit_decreasing, smallest_capacity
from coachlake.llm.frames import unpack_row, pack_row
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import as_of_join, order_groups, position
from coachlake.operators.staging import stage

# Group sizes are rounded up to this many significant bits, wasting at most 0.013% of a shard. This
# leaves fewer than 420,000 distinct sizes, so the histogram is bounded for any input.
_SIZE_BITS = 14


def assign_shards(
    df: DataFrame,
    group_key: ColumnLike,
    size: ColumnLike,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Rows with the same `group_key` are co-located. Groups are packed using best-fit decreasing,
    either into as few shards of the given `capacity` as the heuristic finds, or into at most
    `shards` shards of the smallest feasible capacity, which balances their sizes. A group that
    exceeds the capacity gets its own shard. Only the histogram of group sizes is collected to the
    driver; groups are then joined to the placements by their rank among groups of the same size.

    Slots are ordered by `doc_id` (nulls first), then group key. Groups of equal size are ordered by
    key. Null is treated as its own group, a null size counts as 0, and the minimum group size is 1.
    Duplicate rows each count toward the size and get their own slot. Other columns pass through,
    unless named like the two output columns. Empty input returns an empty result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    df = df.select(
        pack_row(), column(group_key).alias("group"), coalesce_zero(size).alias("size")
    )
    sizes = df.groupBy("group").agg(F.greatest(F.sum("size"), F.lit(1)).alias("size"))
    groups = stage(sizes.withColumn("size", _round_up_size(F.col("size"))))

    counts = dict(groups.groupBy("size").count().collect())
    placements = list(
        best_fit_decreasing(counts, capacity or smallest_capacity(counts, shards))
    )
    shard_ranges = {
        "size": pa.array([placement.size for placement in placements], pa.int64()),
        "rank": pa.array([placement.first for placement in placements], pa.int64()),
        "shard": pa.array([placement.bin for placement in placements], pa.int32()),
    }
    shard_ranges = df.sparkSession.createDataFrame(pa.table(shard_ranges))
    ranked = (
        order_groups(groups, ["size"], ["group"], reread=True)
        .scan(rank=position())
        .rows
    )
    assignments = as_of_join(
        ranked, shard_ranges, "size", ("rank", "rank"), ("rank", "rank")
    )

    sharded = lookup(
        df, assignments.select("group", "match.shard"), "group", match_nulls=True
    )
    slotted = order_groups(sharded, ["shard"], [F.col("row.doc_id"), "group"]).scan(
        slot=position()
    )
    return unpack_row(slotted.rows, shard="shard", slot=F.col("slot") - 1)


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    sort_keys = ["shard", "slot"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _round_up_size(size: Column) -> Column:
    dropped_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    unit = F.call_function("shiftleft", F.lit(1).cast("long"), dropped_bits)
    return size + F.pmod(-size, unit)
