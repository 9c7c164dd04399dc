"""Test the connected components, date range and lookup join operators."""

import random
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from coachlake.operators.components import connected_components
from coachlake.operators.joins import (
    HotKeys,
    lookup,
    split_by_bloom_filter,
    sparse_lookup,
)
from coachlake.operators.periods import min_active_value_by_day
from tests.support import df_from_tuples, rows, settings, sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1_000 + n, 1_200) for n in range(200)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges + [(5_000, 5_000), (1, 0)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())

    actual = sorted_rows(connected_components(df_from_tuples(spark, edges, "a", "b")))
    assert actual == sorted((node, root, sizes[root]) for node, root in labels.items())


def test_min_active_value_matches_brute_force_for_any_period_length(spark):
    rng = random.Random(2)
    days = [date(1969, 11, 1) + timedelta(days=n) for n in range(140)]
    periods = [
        (rng.choice(days), rng.choice(days), rng.randrange(99)) for _ in range(25)
    ]
    periods += [(None, days[3], -1), (days[-3], None, -2), (days[64], days[64], -3)]
    query_days = [date.min, *days, date.max]

    def find_min(day):
        active = [
            value
            for start, end, value in periods
            if (start or day) <= day <= (end or day)
        ]
        return min(active, default=None)

    actual = min_active_value_by_day(
        spark.createDataFrame(pa.table({"day": [*query_days, *query_days, None]})),
        df_from_tuples(spark, periods, "first_day", "last_day", "value"),
    )
    assert sorted_rows(actual) == [
        (d, find_min(d)) for d in query_days if find_min(d) is not None
    ]


def test_lookup_matches_null_keys_only_when_enabled(spark):
    left = spark.sql("FROM VALUES (1), (NULL) AS t(key) SELECT *")
    right = left.withColumn("found", F.lit(True))
    assert sorted_rows(lookup(left, right, "key")) == [(1, True), (None, None)]
    assert sorted_rows(lookup(left, right, "key", match_nulls=True)) == [
        (1, True),
        (None, True),
    ]


def test_aqe_splits_skewed_partition_in_lookup_but_not_plain_join(spark, as_if_large):
    def uses_skew_join(join_fn) -> bool:
        facts = spark.range(300_000).selectExpr(
            "xxhash64(id) id", "if(id % 4 = 0, id, 0) key"
        )
        joined = join_fn(facts, facts.groupBy("key").count()).agg(
            F.max("id"), F.max("count")
        )
        rows(joined)
        return "skew=true" in joined._jdf.queryExecution().executedPlan().toString()

    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_thresholds):
        assert uses_skew_join(lambda facts, counts: lookup(facts, counts, "key"))
        assert not uses_skew_join(
            lambda facts, counts: facts.join(counts, "key", "left")
        )


def test_salting_distributes_hot_key_far_below_skew_threshold(spark, as_if_large):
    facts = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_table = spark.range(50_000).selectExpr("id AS key", "2 * id AS double")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = HotKeys(facts, "key").lookup(facts, lookup_table, by="id")
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.expr("count_if(double = 2 * key) AS right")
        )
        sizes, match_counts = zip(*rows(partition_stats, "size", "right"))
    assert (
        sum(sizes) == 60_000 and sum(match_counts) == 53_333 and max(sizes) < 60_000 / 5
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    filter_keys = spark.range(0, 200_000, 10).select(F.col("id").cast("int"))
    candidates, unmatched = split_by_bloom_filter(df, filter_keys, "id")
    assert unmatched.filter("id % 10 = 0").isEmpty() and candidates.count() < 21_000
    assert sorted_rows(candidates.union(unmatched)) == rows(df)


def test_sparse_lookup_matches_regular_lookup(spark):
    left = df_from_tuples(
        spark, [("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", None)], "name", "n"
    )
    right = df_from_tuples(
        spark, [("a", 1, "x"), (None, 1, "y"), ("c", 3, "z")], "name", "n", "value"
    )
    for how in ("left", "inner", "semi", "anti"):
        expected = sorted_rows(lookup(left, right, ["name", "n"], how))
        assert sorted_rows(sparse_lookup(left, right, ["name", "n"], how)) == expected
