"""Quality classifier tests. Low-quality samples are deliberately corrupted synthetic text."""

import random

import pytest
from pyspark.sql import functions as F

from coachlake.llm.quality import fit_quality, score_quality
from tests.llm.support import (
    LABELS,
    assert_extra_columns_unchanged,
    documents,
    make_df,
    prose,
    words,
)
from tests.support import rows, sorted_rows


def junk(draw, length):
    tokens = words(draw, length)
    return draw.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * length)]
    )


def make_corpus(seed, doc_ids, sites):
    """Generate a corpus where every third document is low quality and has a separate source."""
    rng, docs = random.Random(seed), []
    for doc_id in doc_ids:
        text = (prose if doc_id % 3 else junk)(rng, rng.randint(15, 120))
        source = f"{'journal' if doc_id % 3 else 'farm'} {rng.choice(sites)}"
        docs.append((doc_id, text, rng.choice(["en", "de", None]), source, len(text)))
    return docs


@pytest.fixture(scope="module")
def training(spark):
    """Label only sites 0 and 1, so the metadata view must learn site 2 from the content view."""
    docs = make_corpus(1, range(150), [0, 1]) + make_corpus(
        2, range(150, 900), [0, 1, 2]
    )
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (0, 0),
        (200, None),
        (None, 1),
    ]
    return documents(spark, [*docs, docs[0], (None, None)]), make_df(
        spark, LABELS, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training, lessons=100)


def test_co_training_exchanges_pseudo_labels_between_views(spark, training, model):
    test_df = documents(spark, make_corpus(3, range(1000, 1300), [2]))

    def compute_accuracy(fitted_model, score_col):
        scores = rows(score_quality(test_df, fitted_model), "doc_id", score_col)
        return sum(
            (score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scores
        ) / len(scores)

    assert min(model.taught.values()) > 0
    assert (
        compute_accuracy(model, "score") > 0.98
        and compute_accuracy(model, "metadata_score") > 0.95
    )
    assert compute_accuracy(fit_quality(*training, exchanges=0), "metadata_score") < 0.8


def test_uninformative_view_produces_no_pseudo_labels(training):
    docs, labels = training
    masked_df = docs.withColumns(
        {"source": F.lit("one site"), "n_chars": F.lit(None).cast("long")}
    )
    assert fit_quality(masked_df, labels, exchanges=1).taught["content"] == 0


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    clean_doc = (3, prose(rng, 80), "en", "journal 0", -5)
    junk_suffix_doc = (4, prose(rng, 20_000) + " $$$" * 300_000)
    docs = [
        (1, None),
        (2, ""),
        clean_doc,
        clean_doc,
        junk_suffix_doc,
        (None, *clean_doc[1:]),
    ]
    input_df = documents(spark, docs).withColumn("keep", F.lit("?"))
    result = score_quality(input_df, model).toArrow()
    _, scores, keep_flags = zip(*sorted_rows(result, "doc_id", "score", "keep"))
    assert all(0 <= score <= 1 for score in scores) and keep_flags[2:] == (
        True,
        True,
        False,
        True,
    )
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[5]
    assert_extra_columns_unchanged(result)


def test_keeps_all_documents_when_trained_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, make_df(spark, LABELS, []), exchanges=1)
    scored = score_quality(documents(spark, [(1, "a")]), model)
    assert rows(scored, "score", "keep") == [(0.5, True)]
    assert score_quality(empty_df, model).isEmpty()
