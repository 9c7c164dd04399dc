"""Toxicity classifier tests. All text is synthetic, including the insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coachlake.llm.examples import sample_per_label
from coachlake.llm.subwords import SubwordBags
from coachlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    LABELS,
    assert_extra_columns_unchanged,
    documents,
    make_df,
    words,
)
from tests.support import rows, sorted_rows

INSULTS = ["blockwhead", "nincompox", "dunderwhelp"]
MISSPELT = ["blockwhaed", "NINCOMPOXX!", "dunderwhe1p"]


def make_text_with_insults(rng, insults, length):
    tokens = words(rng, length) + (
        rng.choices(insults, k=2 + length // 25) if insults else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_flags = [n % 5 == 0 for n in range(400)]
    docs = list(
        enumerate(
            make_text_with_insults(rng, INSULTS * toxic, rng.randint(5, 200))
            for toxic in toxic_flags
        )
    )
    labels = [(n, None, int(toxic)) for n, toxic in enumerate(toxic_flags)] + [
        (400, None, 0),
        (None, 1, 1),
    ]
    return fit_toxicity(
        documents(spark, [*docs, (400, None)]), make_df(spark, LABELS, labels)
    )


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    def compute_scores(insults):
        rng = random.Random(2)
        docs = [
            (n, make_text_with_insults(rng, insults, rng.randint(20, 300)))
            for n in range(100)
        ]
        return np.array(rows(score_toxicity(documents(spark, docs), model), "score"))

    clean = compute_scores([])
    toxic = compute_scores(INSULTS)
    misspelt = compute_scores(MISSPELT)
    assert (clean < 0.7).mean() >= 0.95 and (toxic >= 0.7).mean() >= 0.95
    # Misspellings share only some n-grams with the original, so the signal is weaker but detectable.
    assert misspelt.min() > clean.max() and np.median(misspelt) > 0.7


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    toxic_suffix_text = make_text_with_insults(rng, [], 400_000) + " nincompox" * 20_000
    docs = [
        (1, None),
        (2, ""),
        (3, "?! 😀"),
        (4, toxic_suffix_text),
        (5, "la"),
        (5, "la"),
        (None, "la"),
    ]
    input_df = documents(spark, docs).withColumn("score", F.lit("?"))
    result = score_toxicity(input_df, model).toArrow()
    _, scores, predicted = zip(*sorted_rows(result, "doc_id", "score", "predicted"))
    assert predicted == (0, 0, 0, 1, 0, 0, 0) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and len(set(scores[4:])) == 1
    assert_extra_columns_unchanged(result)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, None, 1)]])
def test_score_defaults_to_half_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "some words")])
    model = fit_toxicity(docs, make_df(spark, LABELS, labels))
    assert rows(score_toxicity(docs, model), "score") == [(0.5,)]


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, "text") for n in (*range(30), 1, None)]).select(
        "doc_id", "text"
    )
    labels = [(n, None, 0) for n in range(4, 30)]
    labels += [
        (1, None, 1),
        (1, None, 1),
        (2, None, 1),
        (2, None, 0),
        (3,),
        (99, None, 1),
    ]
    sample = sample_per_label(
        docs, make_df(spark, LABELS, labels), "toxic", per_label=5, seed=0
    )
    *clean, toxic = sorted_rows(sample, "label", "doc_id")
    assert [label for label, _ in clean] == [0] * 5 and toxic == (1, 1)


def test_backpropagation_is_transpose_of_mean_pooling():
    bags = SubwordBags(pa.array(["a bb a", "", "Ccc, é"]), 64)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=64)
    gradients = rng.normal(size=3)
    assert bags.averages(weights) @ gradients == pytest.approx(
        bags.spread(gradients) @ weights
    )
