"""Tests for exact-size sampling of rows and pairs."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from coachlake.operators.sampling import (
    RandomOrder,
    sample_matching_pairs,
    sample_pairs,
    with_grid_cell,
)
from tests.support import assert_uniform, rows, settings, sorted_rows


def test_sample_has_exact_size_is_uniform_and_is_prefix_of_larger_samples(spark):
    order = RandomOrder(spark.range(50_000), ["id"], seed=1)
    sample = sorted_rows(order.first(5_001), "draw_no", "id")
    assert [draw_no for draw_no, _ in sample] == list(range(1, 5_002))
    assert sample == sorted_rows(order.numbered(), "draw_no", "id")[:5_001]
    assert_uniform((row_id // 5_000 for _, row_id in sample), range(10))
    assert (order.first(0).count(), order.first(60_000).count()) == (0, 50_000)


def test_random_order_depends_on_seed_but_not_on_partitioning(spark):
    def sample_rows(df, seed):
        return sorted_rows(RandomOrder(df, ["id"], seed).first(100))

    baseline = sample_rows(spark.range(1_000), seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert sample_rows(spark.range(999, -1, -1, 3), seed=1) == baseline
    assert sample_rows(spark.range(1_000), seed=2) != baseline


@pytest.mark.parametrize(("width", "height"), [(1, 9), (9, 1), (2, 2), (13, 48)])
def test_grid_cells_are_a_permutation(spark, width, height):
    cells_df = with_grid_cell(
        spark.range(1, width * height + 1), "id", width, height, seed=3
    )
    assert sorted_rows(cells_df, "x", "y") == list(product(range(width), range(height)))


def test_grid_is_sampled_uniformly_when_cell_count_exceeds_64_bits(spark):
    cells = rows(
        with_grid_cell(spark.range(1, 20_001), "id", 10**12, 10**11, seed=4), "x", "y"
    )
    assert len(set(cells)) == 20_000
    assert_uniform((x // 10**11 * 10 + y // 10**10 for x, y in cells), range(100))


def test_returns_all_pairs_when_sample_size_exceeds_population(spark):
    left = RandomOrder(spark.range(4).toDF("a"), ["a"], seed=5)
    right = RandomOrder(spark.range(3).toDF("b"), ["b"], seed=5)
    pairs_df = sample_pairs(left, right, 100, seed=5)
    assert sorted_rows(pairs_df, "a", "b") == list(product(range(4), range(3)))


def sample_skewed_pairs(spark, num_rows, sample_size):
    """Sample pairs from two inputs whose join keys are 50% 0, 25% 1 and 25% unmatched or null."""

    def make_input(id_column, unmatched_key):
        join_key = F.expr(f"array(0, 1, 0, {unmatched_key}, 0, 1, 0, NULL)[id % 8]")
        return spark.range(num_rows).select(
            F.col("id").alias(id_column), join_key.alias("key")
        )

    pairs_df = sample_matching_pairs(
        make_input("a", 2), make_input("b", 3), "key", ("a", "b"), sample_size, seed=6
    )
    return sorted_rows(pairs_df, "draw_no", "a", "b")


def test_returns_each_matching_pair_once_when_sample_size_exceeds_population(
    spark, as_if_large
):
    expected = [
        *product(range(0, 16, 2), repeat=2),
        *product(range(1, 16, 4), repeat=2),
    ]
    assert sorted(
        (a, b) for _, a, b in sample_skewed_pairs(spark, 16, 1_000)
    ) == sorted(expected)


def test_samples_uniformly_from_billions_of_matching_pairs_without_materializing_them(
    spark,
):
    sample = sample_skewed_pairs(spark, 200_000, 10_000)
    assert [draw_no for draw_no, _, _ in sample] == list(range(1, 10_001))
    assert len({(a, b) for _, a, b in sample}) == 10_000
    assert_uniform(
        ((a % 4, b % 4) for _, a, b in sample), [*product((0, 2), repeat=2), (1, 1)]
    )
    assert_uniform((a // 50_000 * 4 + b // 50_000 for _, a, b in sample), range(16))
