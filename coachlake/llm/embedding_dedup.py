"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Each label's points are sorted by orthant
and split into fixed-size tiles, so no task has to hold an entire label. Each tile gets a cover tree.
The first traversal step is a join on the tree roots: two tiles become a candidate pair only if their
bounding balls are within the distance threshold. Each task then traverses all candidate pairs
between two bands of 16 tiles, so a tree is shuffled once per band rather than once per pair.

Pruning effectiveness depends on the data. As with any exact method, uniformly distributed
high-dimensional vectors require visiting every tile pair; only blocking by label then limits the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.llm.arrays import spanning_forest
from coachlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from coachlake.llm.groups import with_component_min
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_BAND_PAIR_KEYS = [*_VECTOR_SPACE_KEYS, "band", "other_band"]
_TILES_PER_BAND = 16

# Produces output batches for a pair of trees (possibly the same tree twice) at a given threshold.
_TreePairReducer = Callable[[CoverTree, CoverTree, float], Iterator[pa.RecordBatch]]

# DuckDB reference query for the default threshold, comparing all pairs within each label.
VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.93, tile_size: int = 1024
) -> DataFrame:
    """Group near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Two rows are linked if they share a `label` and their `embedding` cosine similarity, computed in
    double precision, is at least `threshold`. `n_links` counts a row's direct links, `component_id`
    is the minimum id in its connected component, and `kept` flags the row with that id.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other and get the same result. A null id is linked as usual, but never identifies
    a component and is not kept. Other columns are ignored. Empty input yields an empty result.
    """
    input_df = embeddings_df.select("vec_id", _valid_point().alias("point"))
    points_df = _distinct_points(input_df)
    trees_df = _build_trees(points_df, tile_size)
    links_df = stage(
        _traverse_tree_pairs(
            trees_df, threshold, _summarize_links, "a long, b long, links long"
        )
    )
    counts_df = links_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = with_component_min(
        points_df.select("node", "first"), links_df.filter("a <> b")
    )
    results_df = points_df.select("digest", "node", "weight")
    results_df = results_df.join(components_df.join(counts_df, "node", "left"), "node")
    component_id = F.coalesce("first", "vec_id")
    return lookup(
        input_df.select("vec_id", _point_hash()), results_df, "digest"
    ).select(
        "vec_id",
        (coalesce_zero("links") + coalesce_zero(F.col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def similar_pairs(
    embeddings_df: DataFrame, threshold: float = 0.93, tile_size: int = 1024
) -> DataFrame:
    """Return each pair linked by `near_duplicate_vectors` once, as ids `a` <= `b`.

    Identical vectors are represented by their minimum id. Vectors with no id are excluded.
    """
    valid_df = embeddings_df.select("vec_id", _valid_point().alias("point")).dropna()
    points_df = _distinct_points(valid_df).withColumn(
        "node", F.col("first").cast("long")
    )
    return _traverse_tree_pairs(
        _build_trees(points_df, tile_size), threshold, _emit_pairs, "a long, b long"
    )


def _valid_point() -> Column:
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return F.when(is_valid, F.struct("label", "embedding"))


def _point_hash() -> Column:
    """Hash `point` to a 128-bit join key, so results can be joined back without the vectors."""
    hashes = (F.xxhash64(F.lit(seed), "point") for seed in (1, 2))
    return F.when(F.isnotnull("point"), F.array(*hashes)).alias("digest")


def _distinct_points(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors per label, adding `weight` (row count), `first` (min id) and a `node` id.

    Derived columns are staged alongside `vector`, so only tree construction has to read it.
    """
    deduped_df = df.groupBy("point").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first")
    )
    vector = F.col("point.embedding")
    sign_bits = F.transform(
        F.slice(vector, 1, 30), lambda value: (value > 0).cast("int")
    )
    derived_cols = {
        "label": F.col("point.label"),
        "vector": vector,
        "dimensions": F.size(vector),
        "orthant": F.aggregate(sign_bits, F.lit(0), lambda acc, bit: 2 * acc + bit),
        "digest": _point_hash(),
        "node": F.monotonically_increasing_id(),
    }
    return stage(
        deduped_df.withColumns(derived_cols).filter(F.isnotnull("point")).drop("point")
    )


def _traverse_tree_pairs(
    trees_df: DataFrame, threshold: float, reducer: _TreePairReducer, schema: str
) -> DataFrame:
    """Apply `reducer` to every tree pair that is not pruned at the root level."""

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees_by_tile, candidates_by_tile = {}, {}
        for batch in batches:
            tiles = batch["tile"].to_pylist()
            trees_by_tile.update(
                zip(tiles, (CoverTree.from_bytes(t.as_py()) for t in batch["tree"]))
            )
            candidates_by_tile.update(zip(tiles, batch["others"].to_pylist()))
        for tile, candidates in candidates_by_tile.items():
            for candidate in candidates:
                yield from reducer(
                    trees_by_tile[tile], trees_by_tile[candidate], threshold
                )

    candidates_df = _find_candidate_tile_pairs(trees_df, threshold).selectExpr(
        *_VECTOR_SPACE_KEYS,
        f"tile div {_TILES_PER_BAND} AS band",
        f"other div {_TILES_PER_BAND} AS other_band",
        "stack(2, tile, other, other, NULL) AS (tile, other)",
    )
    candidates_df = candidates_df.groupBy(*_BAND_PAIR_KEYS, "tile").agg(
        F.collect_list("other").alias("others")
    )
    joined_df = candidates_df.join(
        trees_df.select(*_VECTOR_SPACE_KEYS, "tile", "tree"),
        [*_VECTOR_SPACE_KEYS, "tile"],
    )
    return joined_df.groupBy(_BAND_PAIR_KEYS).applyInArrow(traverse, schema)


def _find_candidate_tile_pairs(trees_df: DataFrame, threshold: float) -> DataFrame:
    """Return tile pairs (`other` <= `tile`) whose bounding balls are within the distance threshold."""
    roots_df = trees_df.select(*_VECTOR_SPACE_KEYS, "tile", "centre", "radius")
    other_roots_df = roots_df.toDF(
        *_VECTOR_SPACE_KEYS, "other", "other_centre", "other_radius"
    )
    squared_diffs = F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))
    centre_distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    )
    max_distance = (
        F.col("radius")
        + F.col("other_radius")
        + float(cosine_to_distance(threshold))
        + DISTANCE_TOLERANCE
    )
    return (
        roots_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), "tile"))
        )
        .join(other_roots_df, [*_VECTOR_SPACE_KEYS, "other"])
        .filter(centre_distance <= max_distance)
    )


def _build_trees(points_df: DataFrame, tile_size: int) -> DataFrame:
    ordered_groups = order_groups(
        points_df.drop("digest", "first"),
        _VECTOR_SPACE_KEYS,
        ["orthant", "node"],
        reread=True,
    )
    ranked_df = ordered_groups.scan(rank=position()).rows
    tiled_df = ranked_df.withColumn("tile", F.expr(f"(rank - 1) div {tile_size}"))
    keys_df = tiled_df.select(*_VECTOR_SPACE_KEYS, "tile")
    schema = (
        f"{keys_df.schema.toDDL()}, centre array<double>, radius double, tree binary"
    )
    return stage(tiled_df.groupBy(keys_df.columns).applyInArrow(_build_tree, schema))


def _build_tree(tile: pa.Table) -> pa.Table:
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    node_ids = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    tree = CoverTree.build(vectors, node_ids, weights)
    key_cols = {name: tile[name][:1] for name in [*_VECTOR_SPACE_KEYS, "tile"]}
    tree_cols = {
        "centre": [tree.points[0]],
        "radius": tree.radius[:1],
        "tree": [tree.to_bytes()],
    }
    return pa.table(key_cols | tree_cols)


def _summarize_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield per-point `links` counts as rows with a = b, then a spanning forest of the links."""
    if not (node_pairs := list(find_similar_node_pairs(left, right, threshold))):
        return
    a, b = map(np.concatenate, zip(*node_pairs))
    if right is left:
        yield _link_counts(left, a, left, b, without_self=True)
    else:
        yield _link_counts(left, a, right, b)
        yield _link_counts(right, b, left, a)
    # All points in two linked nodes are connected, so one edge from each to its centre is enough.
    edges = [(left.ids[left.start[a]], right.ids[right.start[b]])]
    for tree, nodes in ((left, np.unique(a)), (right, np.unique(b))):
        centres = np.repeat(tree.start[nodes], tree.size[nodes])
        edges.append((tree.ids[centres], tree.ids[tree.points_of(nodes)]))
    a, b = spanning_forest(*map(np.concatenate, zip(*edges)))
    yield pa.record_batch({"a": a, "b": b, "links": np.zeros_like(a)})


def _link_counts(
    tree: CoverTree,
    nodes: np.ndarray,
    other: CoverTree,
    other_nodes: np.ndarray,
    without_self: bool = False,
) -> pa.RecordBatch:
    """Count links for each point in `nodes` by summing the point weights of the paired nodes."""
    starts = tree.start[nodes]
    ends = tree.start[nodes] + tree.size[nodes]
    other_starts = other.start[other_nodes]
    other_ends = other.start[other_nodes] + other.size[other_nodes]
    prefix_sums = np.append(0, np.cumsum(other.weights))
    counts = _range_sums(
        starts, ends, prefix_sums[other_ends] - prefix_sums[other_starts], len(tree.ids)
    )
    if without_self:
        starts = np.maximum(starts, other_starts)
        ends = np.maximum(np.minimum(ends, other_ends), starts)
        counts -= _range_sums(starts, ends, 1, len(tree.ids)) * tree.weights
    ids = tree.ids[counts > 0]
    return pa.record_batch({"a": ids, "b": ids, "links": counts[counts > 0]})


def _range_sums(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray | int, n: int
) -> np.ndarray:
    """For each of `n` indices, sum the values of the half-open ranges that contain it."""
    deltas = np.zeros(n + 1, np.int64)
    np.add.at(deltas, starts, values)
    np.subtract.at(deltas, ends, values)
    return np.cumsum(deltas[:-1])


def _emit_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        right_nodes = np.repeat(right_nodes, left.size[left_nodes])
        i = np.repeat(left.points_of(left_nodes), right.size[right_nodes])
        j = right.points_of(right_nodes)
        i, j = (i[i < j], j[i < j]) if right is left else (i, j)
        a, b = left.ids[i], right.ids[j]
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
