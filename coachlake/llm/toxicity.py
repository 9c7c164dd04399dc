"""Train a subword classifier on labeled documents and score documents for toxicity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike
from coachlake.llm.arrays import slices_by_bytes
from coachlake.llm.examples import sample_per_label
from coachlake.llm.frames import sanitize_text
from coachlake.llm.subwords import SubwordBags, SubwordModel, train
from coachlake.operators.staging import stage, staging_scope

_MAX_BATCH_BYTES = 2 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    per_label: int = 1500,
    bytes_per_label: int = 6 << 20,
    seed: int = 0,
) -> SubwordModel:
    """Train on a seeded sample, capped at `per_label` whole texts and `bytes_per_label` per label.

    Null or conflicting labels, null IDs and labels without a document are ignored. Duplicate rows
    count once, and null text is treated as empty. If either class is missing, as with empty input,
    the model scores every text 0.5.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with staging_scope(docs.sparkSession):
        sample = stage(sample_per_label(texts, labels, label_col, per_label, seed))
        sizes = sample.select("ticket", "label", F.octet_length("text")).collect()
        remaining_bytes = [bytes_per_label] * 2
        selected_keys = []
        for sample_key, label, size in sorted(sizes):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_keys.append(sample_key)
        key_table = pa.table({"ticket": pa.array(selected_keys, pa.int64())})
        examples = sample.join(
            docs.sparkSession.createDataFrame(key_table), "ticket"
        ).toArrow()
    examples = examples.sort_by("ticket")
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), seed=seed
    )


def toxicity_score(model: SubwordModel, text: ColumnLike = "text") -> Column:
    """Return the probability of label 1 for the full text, assuming equal class priors."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices_by_bytes(texts, _MAX_BATCH_BYTES):
                scores = model.probabilities(
                    SubwordBags(texts[chunk], len(model.embeddings))
                )
                yield pa.array(scores.astype(np.float64))

    return F.arrow_udf(score_batches, "double")(sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold`, else 0.

    The score depends only on the text, of any length, so duplicate rows score the same and IDs may
    be null. Null and empty texts are scored as an empty bag. Existing `score` and `predicted`
    columns are overwritten; others are preserved. No shuffle is needed, and empty input gives an
    empty result.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
