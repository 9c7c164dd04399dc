import random
from statistics import mean

import pytest

from coachlake.llm.minhash import MinHash
from tests.llm.support import documents, prose, words
from tests.support import df_from_tuples, rows


def estimate_similarities(spark, scheme, pairs):
    pairs_df = df_from_tuples(spark, pairs, "a", "b").coalesce(2)
    estimate = scheme.similarity(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return [value for (value,) in rows(pairs_df.select(estimate))]


def jaccard(a, b):
    shingles_a, shingles_b = (
        set(zip(*(text.split()[n:] for n in range(5)))) for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=512, bits=1)])
@pytest.mark.parametrize("length", [12, 2000])
def test_estimates_are_unbiased_with_few_or_many_empty_bins(spark, scheme, length):
    rng, pairs = random.Random(length), []
    for _ in range(150):
        tokens = words(rng, length)
        overlap = rng.randint(length // 2, length)
        pairs.append(
            (
                " ".join(tokens),
                " ".join(tokens[:overlap] + words(rng, length - overlap)),
            )
        )
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, scheme, pairs), pairs)
    ]
    assert abs(mean(errors)) < 0.01 and max(map(abs, errors)) < 0.16


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, MinHash(), [(f"word{n}", f"other{n}") for n in range(200)]
            )
        )
        < 0.1
    )


def test_handles_edge_case_texts(spark):
    long_text = prose(random.Random(1), 200_000)
    pairs = [
        (None, ""),
        (" \n", ""),
        ("A  b\nc", "a b c"),
        (long_text, long_text),
        ("", "a"),
        (long_text, "a"),
    ]
    pairs.append((long_text, long_text[: len(long_text) // 2]))
    *identical, vs_empty, vs_short, vs_half = estimate_similarities(
        spark, MinHash(), pairs
    )
    assert (
        identical == [1, 1, 1, 1]
        and 0 <= vs_empty < 0.1
        and 0 <= vs_short < 0.1
        and 0.4 < vs_half < 0.6
    )


def test_handles_edge_case_tables_and_rejects_invalid_parameters(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    ((fingerprint,),) = rows(docs.select(MinHash().fingerprint()).distinct())
    assert len(fingerprint) == 16
    assert documents(spark, []).select(MinHash().fingerprint()).isEmpty()
    with pytest.raises(ValueError):
        MinHash(bins=100, bits=3)
