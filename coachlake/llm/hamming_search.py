"""Hamming distance search over 64-bit fingerprints, using sharded BK-trees.

Two fingerprints within `radius` bits match on at least one of any `radius` + 1 disjoint bit blocks.
A *cell* is a bucket keyed by a block (`mask`) and its value (`bits`). Cells are hash-partitioned
into *shards*. Each shard gets a BK-tree, and a fingerprint only probes the shards of its own cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.llm.arrays import spanning_forest
from coachlake.llm.bk_tree import BKTree
from coachlake.operators.joins import union_all
from coachlake.operators.staging import stage

_CELL = ["mask", "bits"]
_MEAN_SHARD_SIZE = 512
_PROBES_PER_SEARCH = 256
# At 16 bytes per node, this caps the tree broadcast at 4 MB.
_BROADCAST_NODES = 250_000


def find_hamming_links(
    fingerprints_df: DataFrame, radius: int, max_cell_size: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct fingerprints within Hamming distance `radius`.

    Every matching pair is found, but each search emits only a spanning forest, which preserves the
    connected components. No cell exceeds `max_cell_size` fingerprints, regardless of skew. Shard
    trees are broadcast if they total at most 4 MB; otherwise they are shuffle-joined to their probes.
    """
    if not 0 <= radius < max_cell_size.bit_length():
        raise ValueError(
            "radius must not be negative, and cell_size must be at least 2 ** radius"
        )
    cells_df = _assign_cells(
        fingerprints_df.select("fingerprint"), radius, max_cell_size
    )
    num_nodes = cells_df.count()
    shard = F.pmod(F.xxhash64(*_CELL), F.lit(num_nodes // _MEAN_SHARD_SIZE + 1)).alias(
        "shard"
    )
    shards_df = cells_df.groupBy(shard).agg(
        F.collect_set("fingerprint").alias("members")
    )
    shards_df = stage(
        shards_df.withColumn("tree", F.arrow_udf(_build_trees, "binary")("members"))
    )

    trees_df = shards_df.select("shard", "tree")
    probes_df = shards_df.select(
        "shard", F.explode(_batch_probes(F.col("members"))).alias("probes")
    )
    searches_df = probes_df.join(
        F.broadcast(trees_df) if num_nodes <= _BROADCAST_NODES else trees_df, "shard"
    )
    return stage(
        searches_df.mapInArrow(
            lambda batches: _search(batches, radius), "a long, b long"
        )
    )


def _assign_cells(
    fingerprints_df: DataFrame, radius: int, max_cell_size: int
) -> DataFrame:
    """Return one row per fingerprint and cell it belongs to.

    Oversized cells are split by applying the same pigeonhole principle to their unmasked bits. This
    terminates at the latest when those bits can distinguish at most `max_cell_size` fingerprints.
    """
    pending_df, masks, assigned_dfs = (
        fingerprints_df.withColumn("mask", F.lit(0)),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            F.array(*map(_long_lit, _refine_mask(mask, radius))) for mask in masks
        ]
        refined_masks = F.map_from_arrays(
            F.array(*map(_long_lit, masks)), F.array(*refined_masks)
        )
        cells_df = pending_df.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        # Deduplicate, since different oversized cells can produce the same refined cell.
        cells_df = cells_df.distinct() if assigned_dfs else cells_df
        cells_df = cells_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = stage(
            cells_df.groupBy(_CELL).count().filter(F.col("count") > max_cell_size)
        )
        assigned_dfs.append(cells_df.join(oversized_df, _CELL, "anti"))
        pending_df = cells_df.join(oversized_df, _CELL, "semi")
        # The collect is bounded: there are at most (radius + 1) ** depth distinct masks.
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
    return union_all(assigned_dfs)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return `radius` + 1 signed masks, each extending `mask` with one block of its unset bits."""
    bits = [1 << index for index in range(63)] + [-(1 << 63)]
    unset_bits = [bit for bit in bits if not mask & bit]
    return [mask | sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def _long_lit(number: int) -> Column:
    return F.lit(number).cast("long")


def _batch_probes(members: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(members), F.lit(_PROBES_PER_SEARCH))
    return F.transform(
        starts, lambda start: F.slice(members, start, _PROBES_PER_SEARCH)
    )


def _build_trees(shards: pa.Array) -> pa.Array:
    trees = (BKTree.build(members.values.to_numpy()) for members in shards)
    return pa.array([tree.to_bytes() for tree in trees], pa.binary())


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, probes in zip(batch["tree"], batch["probes"]):
            pairs = BKTree.from_bytes(tree.as_py()).search(
                probes.values.to_numpy(), radius
            )
            a, b = spanning_forest(*pairs)
            if len(a):
                yield pa.record_batch({"a": a, "b": b})
