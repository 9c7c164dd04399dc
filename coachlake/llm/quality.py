"""Classify document quality using co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text and the other only its page metadata. In each round, both
score all unlabelled documents and pass their most confident predictions to each other as
pseudo-labels. Both are calibrated on ground-truth labels only, so a weak view never reaches the
confidence threshold for pseudo-labelling and contributes little to the combined score.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.llm.calibrated import (
    Examples,
    LinearModel,
    fit_calibrated,
    prior_log_odds,
)
from coachlake.llm.examples import sample_per_label
from coachlake.llm.frames import unpack_row, pack_row
from coachlake.llm.quality_views import (
    METADATA_COLUMNS,
    VIEW_DIMENSIONS,
    content_view,
    metadata_view,
)
from coachlake.operators.joins import union_all
from coachlake.operators.staging import stage, staging_scope

_PEER_VIEWS = {"content": "metadata", "metadata": "content"}
_RIDGE_PENALTIES = {"content": 0.01, "metadata": 1.0}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view. `taught` counts the pseudo-labels each was trained on."""

    views: dict[str, LinearModel]
    prior: float
    taught: dict[str, int]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    per_label: int = 5000,
    exchanges: int = 3,
    lessons: int = 250,
    confidence: float = 0.95,
    seed: int = 0,
) -> QualityModel:
    """Co-train a quality model on documents with `doc_id`, `text`, `lang`, `source` and `n_chars`.

    The labelled set is a seeded sample of at most `per_label` examples per class. Training runs for
    `exchanges` rounds. In each, a view adds up to `lessons` pseudo-labels per class, from
    predictions with a probability of at least `confidence`. Pseudo-labels are reselected from all
    unlabelled documents every round, so early errors can be corrected. Only these bounded samples
    are collected to the driver.

    Null or conflicting labels, null ids and labels with no matching document are ignored, and
    duplicate rows count once. Unless both classes are present, every document's score is the
    smoothed fraction of label 1, which is 0.5 for empty input.
    """
    with staging_scope(docs.sparkSession):
        features = stage(
            docs.select("doc_id", *METADATA_COLUMNS, content_view().alias("content"))
        )
        sample = sample_per_label(features, labels, label_col, per_label, seed)
        sample = (
            sample.withColumn("metadata", metadata_view()).toArrow().sort_by("ticket")
        )
        labelled = {view: _to_examples(sample, view) for view in _PEER_VIEWS}
        pseudo_labelled = {view: _to_examples(sample[:0], view) for view in _PEER_VIEWS}
        labelled_ids = labels.filter(F.isnotnull(label_col)).select("doc_id")
        unlabelled = stage(features.join(labelled_ids, "doc_id", "anti").distinct())
        unlabelled = unlabelled.withColumn("metadata", metadata_view())

        def fit_views() -> dict[str, LinearModel]:
            return {
                v: fit_calibrated(labelled[v], pseudo_labelled[v], _RIDGE_PENALTIES[v])
                for v in _PEER_VIEWS
            }

        for iteration in range(1, exchanges + 1):
            selected = _select_pseudo_labels(
                unlabelled, fit_views(), iteration * lessons, confidence, seed
            )
            pseudo_labelled = {
                v: _to_examples(selected.filter(pc.field("pupil") == v), v)
                for v in _PEER_VIEWS
            }
            _log.info(
                "exchange %d passed on %d pseudo-labels", iteration, len(selected)
            )
    pseudo_label_counts = {
        view: len(examples.labels) for view, examples in pseudo_labelled.items()
    }
    return QualityModel(
        fit_views(), prior_log_odds(labelled["content"].labels), pseudo_label_counts
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `content_score`, `metadata_score`, the combined `score` and a `keep` flag to each row.

    Scores are probabilities of label 1 under the class balance of the training data. The views are
    assumed conditionally independent given the label, so their evidence is summed in log-odds.
    `keep` is true when `score` is at least `threshold`.

    Null text is treated as empty, and texts are never truncated. A null source, language or length
    is treated as a regular value. Ids are not used, and duplicate rows get the same scores. Other
    columns pass through, unless named like the four output columns. No shuffle is required, and
    empty input returns an empty result.
    """
    log_odds = {
        view: classifier.log_odds(view) for view, classifier in model.views.items()
    }
    views = content_view().alias("content"), metadata_view().alias("metadata")
    scored = docs.select(pack_row(), *views).withColumns(log_odds)
    content = F.col("content")
    metadata = F.col("metadata")
    score = _chance(content + metadata - model.prior)
    return unpack_row(
        scored,
        content_score=_chance(content),
        metadata_score=_chance(metadata),
        score=score,
        keep=score >= threshold,
    )


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _to_examples(table: pa.Table, view: str) -> Examples:
    features = (
        pc.list_flatten(table[view]).to_numpy().reshape(-1, VIEW_DIMENSIONS[view])
    )
    return Examples(features, table["label"].to_numpy())


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    top_k: int,
    confidence: float,
    seed: int,
) -> pa.Table:
    """Select the `top_k` most confident rows per view and `label`; `pupil` is the target view."""
    min_margin = float(np.log(confidence / (1 - confidence)))
    tiebreaker = F.xxhash64(F.lit(seed), "doc_id")
    selections = []
    for source_view, target_view in _PEER_VIEWS.items():
        for label, sign in ((0, -1), (1, 1)):
            margin = sign * models[source_view].log_odds(source_view)
            columns = {
                "sureness": margin,
                "label": F.lit(label),
                "pupil": F.lit(target_view),
            }
            confident = unlabelled.withColumns(columns).filter(
                F.col("sureness") >= min_margin
            )
            selections.append(
                confident.orderBy(F.desc("sureness"), tiebreaker).limit(top_k)
            )
    sort_keys = [
        (name, "ascending") for name in ("pupil", "label", "sureness", "doc_id")
    ]
    return union_all(selections).toArrow().sort_by(sort_keys)
