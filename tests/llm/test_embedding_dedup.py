import numpy as np
import pyarrow as pa
import pytest

from coachlake.llm.cover_tree import CoverTree, find_similar_node_pairs
from coachlake.llm.embedding_dedup import (
    VECTOR_GROUPS_SQL,
    near_duplicate_vectors,
    similar_pairs,
)
from tests.llm.support import make_df, reference_components, sql_rows, table
from tests.support import sort_tuples, sorted_rows

EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, dimensions))[
        rng.integers(12, size=count)
    ]
    noise_scale = rng.choice([1e-9, 0.02, 0.25, 1.0], size=(count, 1))
    return centroids + noise_scale * rng.normal(size=centroids.shape)


def cosine_similarities(a, b):
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def build_cover_tree(vectors):
    return CoverTree.build(vectors, np.arange(len(vectors)), np.ones(len(vectors), int))


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
def test_dual_tree_traversal_finds_each_pair_once(dimensions, threshold):
    a = make_clustered_vectors(1, 300, dimensions)
    b = make_clustered_vectors(2, 200, dimensions)
    left = build_cover_tree(a)
    right = CoverTree.from_bytes(build_cover_tree(b).to_bytes())
    counts = np.zeros((300, 200), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        for left_node, right_node in zip(left_nodes[:, None], right_nodes[:, None]):
            counts[
                np.ix_(
                    left.ids[left.points_of(left_node)],
                    right.ids[right.points_of(right_node)],
                )
            ] += 1
    assert np.array_equal(counts, cosine_similarities(a, b) >= threshold)


def test_tight_cluster_yields_single_node_pair():
    tree = build_cover_tree(1 + 0.01 * np.random.default_rng(3).normal(size=(500, 64)))
    assert [
        (list(a), list(b)) for a, b in find_similar_node_pairs(tree, tree, 0.93)
    ] == [([0], [0])]


def test_tree_serialization_round_trips_in_float32():
    vectors = make_clustered_vectors(5, 500, 64).astype(np.float32)
    tree = build_cover_tree(vectors)
    serialized = tree.to_bytes()
    assert len(serialized) < 1.5 * vectors.nbytes
    assert all(map(np.array_equal, CoverTree.from_bytes(serialized), tree))
    assert np.array_equal(
        tree.points, build_cover_tree(vectors.astype(np.float64)).points
    )


def test_label_split_across_tiles_matches_brute_force(spark, as_if_large):
    vectors = make_clustered_vectors(4, 400, 4)
    vectors = np.concatenate([vectors, np.repeat(vectors[:10], 10, axis=0)])
    labels = np.append(np.arange(400) % 7 > 4, [False] * 100).astype(int)
    adjacency = (cosine_similarities(vectors, vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_components(range(500), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(500)
    ]

    records = list(zip(range(500), vectors.tolist(), labels.tolist()))
    actual = near_duplicate_vectors(make_df(spark, EMBEDDINGS, records), tile_size=8)
    assert sorted_rows(actual) == expected
    assert (
        sorted(sql_rows(VECTOR_GROUPS_SQL, embeddings=table(EMBEDDINGS, records)))
        == expected
    )
    pairs = similar_pairs(make_df(spark, EMBEDDINGS, records[:400]), tile_size=40)
    assert sorted_rows(pairs) == list(
        map(tuple, np.argwhere(np.triu(adjacency[:400, :400])))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    records = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    records += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0, 0.0], 0),
    ]
    records += [
        (20, [1e300, 1e300], 0),
        (20, [1e300, 1e300], 0),
        (21, [1e-300, 1e-300], 0),
    ]
    records += [(None, [2.0, 2.0], 0)]
    expected = [(n, 0, n, True) for n in range(15)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    actual = near_duplicate_vectors(make_df(spark, EMBEDDINGS, records))
    assert sorted_rows(actual) == sort_tuples(expected)
    assert near_duplicate_vectors(make_df(spark, EMBEDDINGS, [])).isEmpty()
