"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, coalesce_zero
from coachlake.functions.draws import KeyedRandom
from coachlake.llm.frames import unpack_row, pack_row
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import order_groups, position, running_sum
from coachlake.operators.staging import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies are summed as decimals, so that the sums do not depend on the partitioning.
_COPIES_TYPE = "decimal(24,15)"


def mix_sources(
    df: DataFrame,
    size: ColumnLike,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` and sampled `copies`, and its source's `source_size` and `target`.

    A budget of `share` times the total size is allocated to the sources by weight. `weights` is
    either a mapping by source, where unlisted sources get 0, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at `max_copies` times the
    source size, and the excess is redistributed.

    A row's expected number of copies is target / source size. These form a running sum per source,
    shifted by one random offset, and a row gets one copy for each integer boundary it crosses. Its
    count is therefore the expected value rounded down or up. Rows are sorted by size, so a source's
    sampled size differs from its target by at most the size of its largest row.

    Null is treated as its own source, a null size counts as 0, and a source of size 0 gets no
    copies. Ties on size are broken by a seeded hash of `doc_id`; rows that also share an id, null
    or not, have no guaranteed order. Duplicate rows are sampled individually. Other columns pass
    through, unless named like the four output columns. Empty input returns an empty result.
    """
    sized = stage(
        df.select(pack_row(), "source", coalesce_zero(size).cast("long").alias("size"))
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(stage(_with_weights(sources, weights)), share, max_copies)
    rate = F.least(
        coalesce_zero(F.try_divide("target", "source_size")), F.lit(max_copies)
    )
    offset = KeyedRandom(seed, "source").below("offset", 10**9) / 10**9
    rates = targets.withColumns(
        {"expected": rate.cast(_COPIES_TYPE), "offset": offset.cast(_COPIES_TYPE)}
    )

    with_rates = lookup(sized, stage(rates), "source", match_nulls=True)
    sort_keys = ["size", KeyedRandom(seed, "row.doc_id").bits("order")]
    cumulative = order_groups(with_rates, ["source"], sort_keys, reread=True).scan(
        sum=running_sum("expected")
    )
    upper_bound = F.col("sum") + F.col("offset")
    copies = (F.floor(upper_bound) - F.floor(upper_bound - F.col("expected"))).cast(
        "int"
    )
    return unpack_row(
        cumulative.rows,
        size="size",
        source_size="source_size",
        target="target",
        copies=copies,
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row `copies` times."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return unpack_row(mixed.select(pack_row(), copies))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return lookup(sources, weights_df, "source", match_nulls=True).fillna(
            {"weight": 0.0}
        )
    ranked = (
        order_groups(sources, [], [F.isnull("source"), "source"])
        .scan(rank=position())
        .rows
    )
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), index)
    ).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add `target`, raising the size per unit weight until uncapped sources absorb all excess."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = next_scale
