"""Seeded random ordering and exact-size sampling of rows and row pairs.

Samples of any size stay distributed, and pairs are sampled without materializing the candidates.
Results depend only on the seed and the keys, not on the order or partitioning of the input.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlake.functions.draws import KeyedRandom
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage
from coachlake.session import parallelism

_MAX_BUCKET_BITS = 16
_PERMUTATION_STEPS = 4
_DRAWS_PER_ARRAY = 65_536
# The number of candidate pairs can overflow a 64-bit integer.
_WIDE_DECIMAL = "decimal(38,0)"


class RandomOrder:
    """A seeded random ordering of rows. `size` is the row count, or the total `weight` if given.

    Rows are ordered by a hash of their keys and bucketed evenly by its leading bits. Only the
    bucket sizes are collected; each bucket is then numbered independently from its offset.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        seed: int | str,
        weight: Column | None = None,
    ):
        bits = min((parallelism(df.sparkSession) * 16).bit_length(), _MAX_BUCKET_BITS)
        sort_hash = KeyedRandom(seed, *keys).bits("order")
        self._keys = keys
        self._kind = "long" if weight is None else _WIDE_DECIMAL
        self._weight = F.lit(1) if weight is None else weight.cast(_WIDE_DECIMAL)
        bucket = F.shiftright(sort_hash, 63 - bits)
        self._rows = df.withColumns({"_ticket": sort_hash, "_bucket": bucket})
        sizes = dict(self._rows.groupBy("_bucket").agg(F.sum(self._weight)).collect())
        self._offsets = [0, *accumulate(int(sizes.get(b, 0)) for b in range(1 << bits))]
        self.size = self._offsets[-1]

    def first(self, count: int, name: str = "draw_no") -> DataFrame:
        """Return the first `count` rows, numbered from 1, pruning later buckets pre-shuffle."""
        candidates = self._rows.filter(
            F.col("_bucket") < bisect_left(self._offsets, count)
        )
        return self._number(candidates, name).filter(F.col(name) <= count)

    def numbered(self, name: str = "draw_no") -> DataFrame:
        """Return all rows with their row number, or inclusive cumulative weight if weighted."""
        return self._number(self._rows, name)

    def _number(self, df: DataFrame, name: str) -> DataFrame:
        # There is one offset per bucket, so at most 2**_MAX_BUCKET_BITS of them are broadcast.
        data = {
            "_bucket": range(len(self._offsets)),
            "_offset": list(map(str, self._offsets)),
        }
        offsets = df.sparkSession.createDataFrame(pa.table(data))
        offsets = offsets.withColumn("_offset", F.col("_offset").cast(self._kind))
        cumulative_window = (
            Window.partitionBy("_bucket")
            .orderBy("_ticket", *self._keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            df.withColumn(name, F.sum(self._weight).over(cumulative_window))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col(name))
            .drop("_ticket", "_bucket", "_offset")
        )


def with_grid_cell(
    df: DataFrame, number_col: str, width: int, height: int, seed: int | str
) -> DataFrame:
    """Map the numbers 1 to width * height to distinct random zero-based grid cells (`x`, `y`).

    Uses a Feistel network: each step shifts one coordinate by a hash of the other. The steps are
    invertible, so there are no collisions, and the grid size does not have to fit in 64 bits.
    """
    width, height = max(width, 1), max(height, 1)
    index = F.col(number_col) - 1
    df = df.withColumns(
        {"x": index % width, "y": F.call_function("div", index, F.lit(width))}
    )
    for step in range(_PERMUTATION_STEPS):
        for shifted_col, fixed_col, size in (("x", "y", width), ("y", "x", height)):
            shift = KeyedRandom(seed, fixed_col).below(f"{shifted_col}{step}", size)
            df = df.withColumn(shifted_col, (F.col(shifted_col) + shift) % size)
    return df


def sample_pairs(
    left: RandomOrder, right: RandomOrder, count: int, seed: int | str
) -> DataFrame:
    """Sample exactly `count` distinct (left, right) row pairs, or all pairs if there are fewer.

    Every pair is equally likely. Pairs are numbered from 1 in `draw_no`.
    """
    left_df = left.numbered("x").withColumn("x", F.col("x") - 1)
    right_df = right.numbered("y").withColumn("y", F.col("y") - 1)
    draws = left_df.sparkSession.range(1, min(count, left.size * right.size) + 1).toDF(
        "draw_no"
    )
    cells = with_grid_cell(draws, "draw_no", left.size, right.size, seed)
    return lookup(lookup(cells, left_df, "x"), right_df, "y").drop("x", "y")


def sample_matching_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    keys: tuple[str, str],
    count: int,
    seed: int | str,
) -> DataFrame:
    """Sample exactly `count` distinct rows of an inner join, or all rows if there are fewer.

    `keys` names the unique key of each side. Every pair is equally likely, and pairs are numbered
    from 1 in `draw_no`. Systematic sampling avoids materializing the join: left rows are randomly
    ordered and weighted by match count, then `count` evenly spaced points with a random start are
    taken along the cumulative weight. Each left row gets one match per point in its interval, read
    consecutively from a random offset into its randomly ordered matches.
    """
    left_key, right_key = keys
    right = right.filter(F.isnotnull(on))
    match_counts = right.groupBy(on).agg(F.count("*").alias("_partners"))
    matched = stage(lookup(left, match_counts, on, "inner"))
    weighted_order = RandomOrder(matched, [left_key], seed, F.col("_partners"))
    count, total_weight = min(count, weighted_order.size), max(weighted_order.size, 1)
    start = random.Random(f"{seed}/start").randrange(total_weight)

    def points_up_to(cumulative_weight: Column) -> Column:
        numerator = cumulative_weight * count + F.lit(str(start)).cast(_WIDE_DECIMAL)
        return F.call_function(
            "div", numerator, F.lit(str(total_weight)).cast(_WIDE_DECIMAL)
        )

    first = points_up_to(F.col("_end") - F.col("_partners")) + 1
    last = points_up_to(F.col("_end"))
    chunk_end = F.least(F.col("_part") + _DRAWS_PER_ARRAY - 1, F.col("_last"))
    offset = KeyedRandom(seed, left_key).below("partner", F.col("_partners"))
    sampled_left = (
        weighted_order.numbered("_end")
        .withColumns({"_first": first, "_last": last})
        .filter("_first <= _last")
        .withColumn(
            "_part", F.explode(F.sequence("_first", "_last", F.lit(_DRAWS_PER_ARRAY)))
        )
        .withColumn("draw_no", F.explode(F.sequence("_part", chunk_end)))
        .withColumn("_partner", (offset + F.col("draw_no")) % F.col("_partners") + 1)
        .select(*left.columns, "draw_no", "_partner")
    )
    sort_keys = [KeyedRandom(seed, right_key).bits("partners"), right_key]
    ranked_right = (
        order_groups(right, [on], sort_keys, reread=True).scan(_partner=position()).rows
    )
    return lookup(sampled_left, ranked_right, [on, "_partner"]).drop("_partner")
