"""Test window calculations on groups split across partitions against plain Python references."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from coachlake.operators.ordered import (
    as_of_join,
    next_row,
    forward_fill,
    max_before,
    min_before,
    order_groups,
    position,
    previous_row,
    running_sum,
    backward_fill,
)
from tests.support import df_from_tuples, rows, settings, sorted_rows


def make_events(num_rows: int, seed: int) -> list[tuple]:
    """Generate (key, time, id, value) rows, skewed toward the null key, with mostly null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([None, None, "hot", f"cold{rng.randrange(40)}"]),
            rng.choice([None, 5, 5, rng.randrange(30)]),
            row_id,
            rng.randrange(-9, 9) if rng.random() < 0.08 else None,
        )
        for row_id in range(num_rows)
    ]


def make_events_df(spark, events):
    return df_from_tuples(spark, events, "key", "time", "id", "value").repartition(5)


def test_window_functions_match_python_reference(spark, either_path):
    events, expected = make_events(600, seed=1), []
    nulls_first = sorted(
        events, key=lambda row: [(value is not None, value) for value in row]
    )
    for _, group_rows in groupby(nulls_first, key=lambda row: row[0]):
        _, _, ids, values = zip(*group_rows)
        for n, row_id in enumerate(ids):
            preceding, prefix, suffix = (
                [value for value in frame if value is not None]
                for frame in (values[:n], values[: n + 1], values[n:])
            )
            adjacent_ids = ids[n - 1] if n else None, (
                ids[n + 1] if n + 1 < len(ids) else None
            )
            fill_values = prefix[-1] if prefix else None, suffix[0] if suffix else None
            extrema = max(preceding, default=None), min(preceding, default=None)
            running_stats = n + 1, sum(prefix), *extrema, (n + 1) * (n + 2) // 2
            expected.append((row_id, *running_stats, *adjacent_ids, *fill_values))

    actual = (
        order_groups(make_events_df(spark, events), ["key"], ["time", "id"], sort=True)
        .scan(n=position(), sum=running_sum("value"))
        .scan(max=max_before("value"), min=min_before("value"))
        .scan(sum_of_n=running_sum("n"), prev=previous_row("id"), next=next_row("id"))
        .scan(last=forward_fill("value"), first=backward_fill("value"))
        .rows.withColumns({"prev": F.col("prev.id"), "next": F.col("next.id")})
    )
    assert rows(actual.drop("key", "time", "value")) == expected


def test_clustered_option_does_not_change_results(spark, either_path):
    def run_scan(**options):
        groups = order_groups(
            make_events_df(spark, make_events(600, seed=4)),
            ["key"],
            ["time", "id"],
            **options,
        )
        return sorted_rows(groups.scan(n=position()).scan(sum=running_sum("n")).rows)

    assert run_scan(clustered=True) == run_scan()


@pytest.mark.parametrize(
    "key, clustered", [("'hot'", False), ("'hot'", True), ("string(NULL)", True)]
)
def test_single_group_is_distributed_across_partitions(
    spark, as_if_large, key, clustered
):
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        single_group = spark.range(200_000).selectExpr(
            f"{key} AS key", "0 AS time", "id"
        )
        groups = order_groups(
            single_group, ["key"], ["time", "id"], clustered=clustered
        )
        numbered = groups.scan(n=position()).rows
        partition_stats = numbered.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.expr("count_if(n <> id + 1) AS wrong")
        )
        sizes, mismatch_counts = zip(*rows(partition_stats, "size", "wrong"))
    assert sum(sizes) == 200_000 and not any(mismatch_counts)
    assert max(sizes) < 200_000 / 12


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join_matches_brute_force(spark, as_if_large, ahead):
    left, right = (
        [r[:3] for r in make_events(200, seed) if None not in r[:2]] for seed in (2, 3)
    )

    def find_match(key, time):
        matches = [
            (t, i)
            for k, t, i in right
            if k == key and (t > time if ahead else t <= time)
        ]
        return (min if ahead else max)(matches)[1] if matches else None

    input_dfs = make_events_df(spark, left), make_events_df(spark, right)
    joined = as_of_join(*input_dfs, "key", ("time", "id"), ("time", "id"), ahead=ahead)
    expected = [(row_id, find_match(key, time)) for key, time, row_id in left]
    assert sorted_rows(joined.selectExpr("id", "match.id AS matched")) == expected
