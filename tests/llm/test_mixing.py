import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coachlake.llm.frames import word_count
from coachlake.llm.mixing import emit_copies, mix_sources
from tests.llm.support import assert_extra_columns_unchanged, documents
from tests.support import rows, sorted_rows


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # In code point order, Z, a, b, é and null get weights 5, 2, 1, 5 and 2. Of the 1000 words,
    # Z is capped at 30 and b at 0. Redistributing the excess raises é to 539, so it is capped
    # at 450, leaving 260 each for a and null.
    sizes = {"Z": 10, "a": 600, "b": 0, "é": 150, None: 240}
    docs = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    mixed = mix_sources(documents(spark, docs), word_count(), (5, 2, 1))
    actual = sorted_rows(mixed, "doc_id", "source_size", "target", "copies")
    assert [row[1] for row in actual] == list(sizes.values())
    assert [row[2] for row in actual] == pytest.approx([30, 260, 0, 450, 260])
    assert [actual[n][3] for n in (0, 2, 3)] == [3, 0, 3]


def test_copies_meet_targets_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", "c", None]
    docs = [
        (n, "", None, rng.choice(sources), rng.randint(0, 300)) for n in range(3000)
    ]
    input_df = documents(spark, docs).withColumn("copies", F.lit("?"))
    mixed = mix_sources(input_df, "n_chars", (5, 2, 1)).toArrow()
    assert_extra_columns_unchanged(mixed)
    by_source = defaultdict(list)
    for *key, size, copies in rows(
        mixed, "source", "source_size", "target", "size", "copies"
    ):
        by_source[tuple(key)].append((size, copies))
    for (_, source_size, target), source_rows in by_source.items():
        rate = target / source_size
        assert {copies for _, copies in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(copies for _, copies in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(size * copies for size, copies in source_rows) - target) <= 300
    repartitioned = mix_sources(input_df.repartition(7), "n_chars", (5, 2, 1))
    assert sorted_rows(repartitioned, "doc_id", "copies") == sorted_rows(
        mixed, "doc_id", "copies"
    )


def test_offsets_keep_sampling_unbiased_for_single_row_sources(spark):
    docs = [(n, "", None, f"source {n}", 10) for n in range(1000)]
    mixed = mix_sources(documents(spark, docs), "n_chars", [1], share=0.3)
    assert 250 < emit_copies(mixed).count() < 350


def test_handles_named_weights_and_edge_case_rows(spark):
    long_text = "word " * 300_000
    docs = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, None, None, "x"),
        (2, "c", None),
    ]
    docs.append((3, long_text, None, "unnamed"))
    mixed = mix_sources(
        documents(spark, docs), word_count(), {"x": 1, None: 1}, max_copies=2
    )
    assert Counter(rows(emit_copies(mixed), "doc_id")) == {(1,): 4, (None,): 2, (2,): 2}
    assert mix_sources(documents(spark, []), word_count(), (5, 2, 1)).isEmpty()
