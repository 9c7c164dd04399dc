import bisect
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachlake.llm.balanced_tree import BalancedTree
from coachlake.llm.bin_packing import best_fit_decreasing, smallest_capacity
from coachlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_extra_columns_unchanged, documents
from tests.support import rows

SIZES = st.lists(st.integers(1, 40), max_size=60)


def one_by_one(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        (
            max(candidate_bins, key=sum).append(size)
            if candidate_bins
            else bins.append([size])
        )
    return bins


def pack_into_bins(sizes, capacity):
    bins = defaultdict(list)
    for size, _, count, bin_id in best_fit_decreasing(Counter(sizes), capacity):
        bins[bin_id] += [size] * count
    return [bins[bin_id] for bin_id in range(len(bins))]


def test_tree_matches_sorted_list_and_stays_balanced():
    tree = BalancedTree()
    sorted_keys = []
    rng = random.Random(0)
    for step in range(4000):
        key = step if step < 1000 else rng.randrange(1200)
        if step < 1000 or rng.random() < 0.5:
            tree.add(key)
            bisect.insort(sorted_keys, key)
        else:
            i = bisect.bisect_left(sorted_keys, key)
            assert tree.pop_ceiling(key) == (
                sorted_keys.pop(i) if i < len(sorted_keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(sorted_keys) + 2)


@given(SIZES, st.integers(1, 90))
@settings(deadline=None)
def test_batched_packing_matches_per_item_packing(sizes, capacity):
    assert pack_into_bins(sizes, capacity) == one_by_one(sizes, capacity)


@given(SIZES, st.integers(1, 9))
@settings(deadline=None)
def test_smallest_capacity_fits_and_one_less_overflows(sizes, max_bins):
    capacity = smallest_capacity(Counter(sizes), max_bins)
    assert len(pack_into_bins(sizes, capacity)) <= max_bins
    assert (
        capacity == 1
        or len(sizes) <= max_bins
        or len(pack_into_bins(sizes, capacity - 1)) > max_bins
    )


def test_shard_assignment_matches_bin_packing_of_groups(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    docs = [
        (n, f"text {rng.randrange(90)}", None, None, rng.randint(1, 9))
        for n in range(200)
    ]
    docs += [(n, "hot", None, None, 3) for n in range(200, 300)]
    docs += [docs[0], (None, None, None, None, 4), (300, None, None, None, None)]
    input_df = documents(spark, docs).withColumn("slot", F.lit("?"))
    assigned = assign_shards(input_df, "text", "n_chars", capacity=70)
    result = assigned.toArrow()
    assert_extra_columns_unchanged(result)

    groups = defaultdict(Counter)
    slots_by_shard = defaultdict(list)
    for text, size, shard, slot in rows(result, "text", "n_chars", "shard", "slot"):
        groups[shard][text] += size or 0
        slots_by_shard[shard].append(slot)
    group_sizes = sum(groups.values(), Counter())
    actual = [
        sorted(groups[shard].values(), reverse=True) for shard in range(len(groups))
    ]
    assert actual == one_by_one(group_sizes.values(), 70) and len(result) == len(docs)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    write_shards(assigned, str(tmp_path / "shards"))
    for shard, slots in slots_by_shard.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert written_slots == sorted(slots)


def test_fixed_shard_count_isolates_skewed_group_and_balances_the_rest(spark):
    rng = random.Random(2)
    docs = [
        (n, str(n), None, None, int(rng.lognormvariate(10, 1))) for n in range(2000)
    ]
    docs.append((2000, "huge", None, None, 10**12))
    assigned = assign_shards(documents(spark, docs), "text", "n_chars", shards=8)
    *others, largest = sorted(
        load for _, load in rows(assigned.groupBy("shard").sum("n_chars"))
    )
    assert largest == 10**12 and len(others) == 7 and max(others) < 1.005 * min(others)


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    empty_df = documents(spark, [])
    assert assign_shards(empty_df, "text", "n_chars", shards=16).isEmpty()
    for limits in ({}, {"shards": 0}, {"shards": 2, "capacity": 9}):
        with pytest.raises(ValueError):
            assign_shards(empty_df, "text", "n_chars", **limits)
