"""Window calculations over skewed groups that may be far too large for one task.

`Window.partitionBy(client)` sorts all of a client's rows in one task, and one client can account
for a third of a table. `OrderedGroups` computes the same results in three steps:

1. Sample the input to find oversized groups and the boundaries at which to split them into
   consecutive blocks. Every other group is a single block.
2. Aggregate each block of a split group into one summary row. A window over these few rows computes
   each block's carry: the contribution of the other blocks.
3. Run the regular window within each block and merge the carry into its result.

The rows are shuffled once. The sample affects only task balance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, column, coalesce_zero
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.staging import stage
from coachlake.session import block_rows, parallelism

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32
_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_COMPUTED_KEY = "_ordered_key"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed into steps so that it can span multiple blocks.

    `within` computes the block-local result, given the block's ascending and descending windows.
    `summary` aggregates a block, given each row's sort key. `fold` aggregates the summaries of the
    preceding blocks (or the following ones, with `looks_ahead`) into a carry, and `merge` combines
    the block-local result with that carry.
    """

    within: Callable[[WindowSpec, WindowSpec], Column]
    summary: Callable[[Column], Column]
    fold: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _add_carry(own: Column, carry: Column) -> Column:
    return own + coalesce_zero(carry)


def _last_non_null(value: ColumnLike) -> Column:
    return F.last(value, ignorenulls=True)


def position() -> WindowMeasure:
    """Compute the 1-based row number within each group."""
    return WindowMeasure(
        within=lambda window, _: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        fold=F.sum,
        merge=_add_carry,
    )


def running_sum(value: ColumnLike) -> WindowMeasure:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window, _: coalesce_zero(
            F.sum(value).over(window.rowsBetween(*_FRAME_THROUGH_CURRENT))
        ),
        summary=lambda _: F.sum(value),
        fold=F.sum,
        merge=_add_carry,
    )


def max_before(value: ColumnLike) -> WindowMeasure:
    """Compute the maximum value over all preceding rows."""
    return _extreme_before(value, F.max, F.greatest)


def min_before(value: ColumnLike) -> WindowMeasure:
    """Compute the minimum value over all preceding rows."""
    return _extreme_before(value, F.min, F.least)


def _extreme_before(
    value: ColumnLike, agg_fn: Callable, merge_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window, _: agg_fn(value).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        summary=lambda _: agg_fn(value),
        fold=agg_fn,
        merge=merge_fn,
    )


def previous_row(*columns: ColumnLike) -> WindowMeasure:
    """Get the previous row's `columns` as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window, _: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        fold=_last_non_null,
        merge=F.coalesce,
    )


def next_row(*columns: ColumnLike) -> WindowMeasure:
    """Get the next row's `columns` as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window, _: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        fold=_last_non_null,
        merge=F.coalesce,
        looks_ahead=True,
    )


def forward_fill(value: ColumnLike) -> WindowMeasure:
    """Get the nearest non-null value at or before the current row."""
    return WindowMeasure(
        within=lambda window, _: _last_non_null(value).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        fold=_last_non_null,
        merge=F.coalesce,
    )


def backward_fill(value: ColumnLike) -> WindowMeasure:
    """Get the nearest non-null value at or after the current row."""
    return WindowMeasure(
        within=lambda _, desc_window: _last_non_null(value).over(
            desc_window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(F.isnotnull(value), sort_key)),
        fold=_last_non_null,
        merge=F.coalesce,
        looks_ahead=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows, prepared for window calculations by `order_groups`."""

    _blocks: DataFrame
    _group: list[str]
    _order: list[str]
    _may_be_cut: Column
    _has_cuts: bool
    _sort: bool
    _shuffled: bool = False

    def scan(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add a column per measure. Chained scans can use them and reread only split groups."""
        window = Window.partitionBy(*self._partition)
        asc_window = window.orderBy(*self._order)
        desc_window = window.orderBy(*map(F.desc, self._order))
        local_values = {
            name: measure.within(asc_window, desc_window)
            for name, measure in measures.items()
        }
        blocks = self._by_block().withColumns(local_values)
        if self._has_cuts:
            # Safe to broadcast: one carry per block of a split group, so at most two per boundary.
            carries = F.broadcast(self._carries(measures))
            merged = {
                n: m.merge(F.col(n), F.col(f"_carry_{n}")) for n, m in measures.items()
            }
            blocks = (
                lookup(blocks, carries, self._partition, match_nulls=True)
                .withColumns(merged)
                .drop(*(f"_carry_{name}" for name in measures))
            )
        return replace(self, _blocks=blocks, _shuffled=True)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added by all scans."""
        blocks = self._blocks
        if self._sort:
            blocks = blocks.orderBy(*self._partition, *self._order)
        computed_keys = [
            name for name in self._group + self._order if name.startswith(_COMPUTED_KEY)
        ]
        return blocks.drop(*computed_keys, "_block", "_is_cut")

    @property
    def _partition(self) -> list[str]:
        # Partitioning by `_is_cut` lets Spark push filters on it below the windows and the shuffle.
        return [*self._group, "_block", "_is_cut"] if self._has_cuts else self._group

    def _by_block(self) -> DataFrame:
        # Repartition explicitly, or the window would accept input partitioned by group alone.
        if self._shuffled:
            return self._blocks
        repartition = (
            self._blocks.repartitionByRange if self._sort else self._blocks.repartition
        )
        return repartition(*self._partition)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = (
            self._blocks.filter(self._may_be_cut & F.col("_is_cut"))
            .groupBy(*self._partition)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self._group).rowsBetween(*_FRAME_BEFORE_CURRENT)
        preceding = window.orderBy("_block")
        following = window.orderBy(F.desc("_block"))
        carries = [
            m.fold(name)
            .over(following if m.looks_ahead else preceding)
            .alias(f"_carry_{name}")
            for name, m in measures.items()
        ]
        return summaries.select(*self._partition, *carries)


def order_groups(
    df: DataFrame,
    by: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    *,
    sort: bool = False,
    reread: bool = False,
    clustered: bool = False,
) -> OrderedGroups:
    """Group rows on the `by` keys and put each group in ascending `order`, nulls first.

    `order` should end in a unique column, because ties cannot be split across blocks. With `sort`,
    the result is sorted by group and order within the same single shuffle. The input is read
    several times, so it is staged; set `reread` to skip staging when it is already a plain scan.

    Set `clustered` when `by` is a single column whose equal values are mostly stored together. The
    groups are then counted first, so that sampling and carry computation can skip the small ones.
    """
    keys = [*(by or [F.lit(0)]), *order]
    key_names = [
        key if isinstance(key, str) else f"{_COMPUTED_KEY}{i}"
        for i, key in enumerate(keys)
    ]
    group_cols = key_names[: -len(order)]
    order_cols = key_names[-len(order) :]
    df = df.withColumns(dict(zip(key_names, map(column, keys))))
    df = df if reread and by else stage(df)
    may_be_split, row_count = (
        _find_large_groups(df, *group_cols) if clustered else (F.lit(True), df.count())
    )
    keys_df = df.filter(may_be_split).select(
        *group_cols, F.struct(*order_cols).alias("_cut")
    )
    sampled = _sample_block_boundaries(keys_df, group_cols, row_count)
    boundaries = sampled.toArrow()
    if boundaries:
        boundaries_df = F.broadcast(
            df.sparkSession.createDataFrame(boundaries, sampled.schema)
        )
        df = lookup(df, boundaries_df, group_cols, match_nulls=True)
        df = _assign_blocks(
            df, F.struct(*order_cols), most_cuts=max(map(len, boundaries["_cuts"]))
        )
    return OrderedGroups(
        df, group_cols, order_cols, may_be_split, bool(boundaries), sort
    )


def _assign_blocks(df: DataFrame, sort_key: Column, most_cuts: int) -> DataFrame:
    """Replace the `_cuts` boundaries with a `_block` index and an `_is_cut` flag for split groups."""
    df = df.withColumn("_block", F.lit(0))
    # Count the boundaries before each row with a binary search, unrolled so it stays in codegen.
    for bit in reversed(range(most_cuts.bit_length())):
        probe_index = F.col("_block") + (1 << bit)
        is_past_boundary = F.try_element_at("_cuts", probe_index) < sort_key
        df = df.withColumn(
            "_block", F.when(is_past_boundary, probe_index).otherwise(F.col("_block"))
        )
    return df.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")


def _block_count(spark: SparkSession) -> int:
    return min(parallelism(spark) * _BLOCKS_PER_TASK, _MAX_BLOCKS)


def _find_large_groups(df: DataFrame, key: str) -> tuple[Column, int]:
    """Return a predicate for groups larger than a block, and the total row count (0 if none are).

    There are fewer such groups than blocks. Listing their keys lets predicate pushdown skip the
    other groups.
    """
    spark = df.sparkSession
    group_sizes = df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("size"))
    rows_per_block = F.greatest(
        F.lit(block_rows(spark)), F.col("total") / _block_count(spark)
    )
    large_groups = (
        group_sizes.withColumn("total", group_sizes.agg(F.sum("size")).scalar())
        .filter(F.col("size") > rows_per_block)
        .collect()
    )
    hot_keys = [group.key for group in large_groups]
    is_large = F.col(key).isin(hot_keys) | (F.isnull(key) & F.lit(None in hot_keys))
    return is_large, large_groups[0].total if large_groups else 0


def _sample_block_boundaries(
    keys_df: DataFrame, group_cols: list[str], row_count: int
) -> DataFrame:
    """Return the sampled boundaries at which to split each group larger than a block.

    The sampling rate yields about one boundary per block, regardless of `row_count`. Any choice of
    boundaries gives the same result, so the number collected and broadcast is capped at twice that.
    """
    spark = keys_df.sparkSession
    num_blocks = _block_count(spark)
    rows_per_block = max(block_rows(spark), row_count // num_blocks)
    stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
    return (
        keys_df.sample(stride / rows_per_block, seed=0)
        .withColumn(
            "_drawn",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy("_cut")),
        )
        .filter(F.col("_drawn") % stride == 0)
        .limit(2 * num_blocks)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )


def as_of_join(
    df: DataFrame,
    candidates: DataFrame,
    by: str,
    row_order: tuple[str, str],
    candidate_order: tuple[str, str],
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add a `match` struct to each row: the nearest candidate with the same `by` key, or null.

    Each order tuple names a time column and a tie-breaking ID column. The match is the last
    candidate at or before the row's time, or with `ahead` the first one strictly after it. Both
    sides are unioned into one ordered sequence, which avoids a pairwise join.
    """

    def to_events(
        side: DataFrame, order: tuple[str, str], struct_name: str
    ) -> DataFrame:
        payload = F.struct(*(name for name in side.columns if name != by))
        return side.select(by, *order, payload).toDF(by, "_time", "_id", struct_name)

    events = union_all(
        [
            to_events(df, row_order, "_row"),
            to_events(candidates, candidate_order, "_candidate"),
        ]
    )
    nearest = backward_fill("_candidate") if ahead else forward_fill("_candidate")
    matched = (
        order_groups(events, [by], ["_time", F.isnotnull("_row"), "_id"])
        .scan(match=nearest)
        .rows
    )
    return matched.filter("_row IS NOT NULL").select(by, "_row.*", "match")
