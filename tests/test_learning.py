"""Test model quality against post-cutoff outcomes and check for data leakage."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coachlake import open_database
from coachlake.defaults import FORECAST_START, LEARNING_CUTOFF
from coachlake.definitions import build_query
from coachlake.learning.cancellations import predict_cancellations, score_cancellations
from coachlake.learning.demand import forecast_weekly_demand
from coachlake.learning.lapse import predict_client_lapse
from coachlake.learning.segments import segment_clients
from coachlake.learning.suggestions import recommend_session_types
from tests.support import data_folder, query, rows, sorted_rows

VISITS = f"({build_query('visits')})"
CUTOFF = f"DATE '{LEARNING_CUTOFF}'"


@pytest.fixture(scope="module")
def large():
    return data_folder("sf0.1")


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_model_auc_calibration_and_persistence(spark, large, target):
    score_cols = ("session_id", "cancel_probability")
    predictions = dict(rows(predict_cancellations(spark, large, target), *score_cols))
    actuals = dict(query(large, build_query("scored_sessions")))
    assert set(predictions) == set(actuals)
    scores, labels = zip(
        *((predictions[key], y) for key, y in actuals.items() if y is not None)
    )
    assert area_under_roc(scores, labels) > 0.66
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)
    assert (
        dict(rows(score_cancellations(spark, large, target), *score_cols))
        == predictions
    )


def test_lapse_model_auc_and_calibration(spark, large):
    result = sorted_rows(predict_client_lapse(spark, large))
    expected = sorted(query(large, build_query("recent_clients")))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    scores = [row[3] for row in result]
    labels = [row[3] for row in expected]
    assert area_under_roc(scores, labels) > 0.8
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_segmentation_converges_to_compact_clusters(spark, large):
    result = sorted_rows(segment_clients(spark, large))
    expected = sorted(query(large, build_query("client_habits")))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert [row[3] for row in result] == pytest.approx([row[3] for row in expected])

    points = np.array(
        [(np.log(visits), span, hour) for _, visits, span, hour, _ in result]
    )
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [r[4] for r in result]
    )
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() > 0.98
    assert ((points - centroids[segments]) ** 2).sum() < 0.32 * (points**2).sum()


@pytest.mark.parametrize(
    ("job", "name", "width"),
    [
        (predict_cancellations, "scored_sessions", 1),
        (predict_client_lapse, "recent_clients", 3),
        (segment_clients, "client_habits", 3),
    ],
)
def test_deterministic_columns_match_reference_on_edge_cases(
    spark, odd, job, name, width
):
    expected = sorted(row[:width] for row in query(odd, build_query(name)))
    assert [row[:width] for row in sorted_rows(job(spark, odd))] == expected


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, database):
    start_times = ["2025-01-06 07:00", "2025-01-06 19:00"]
    source = database(
        schedule_trainer=[
            (n, 1, "2025-01-06", ts, ts) for n, ts in enumerate(start_times)
        ],
        schedule_client=[
            (n, None, phone) for n, phone in enumerate(["", "a", "b", "c", None])
        ],
        training_session=[
            (n, n, n % 2, None, None, None, "Completed") for n in range(5)
        ],
    )
    segments = dict(rows(segment_clients(spark, source), "client_phone", "segment"))
    assert (
        len(segments) == 4
        and segments[""] == segments["b"] != segments["a"] == segments["c"]
    )


def test_forecast_is_flat_for_constant_demand_and_zero_for_discontinued_type(
    spark, database
):
    days = [str(FORECAST_START - timedelta(weeks=n)) for n in range(1, 31)]
    sessions = [(n, "Yoga") for n in range(30)] * 2 + [
        (n, "Rings") for n in range(20, 30)
    ]
    source = database(
        schedule_trainer=[(n, 1, day, day, day) for n, day in enumerate(days)],
        training_session=[
            (n, None, slot, None, None, kind, "Planned")
            for n, (slot, kind) in enumerate(sessions)
        ],
    )
    result = sorted_rows(forecast_weekly_demand(spark, source))
    assert [forecast for _, _, forecast, _ in result] == pytest.approx(
        [0] * 4 + [2] * 4, abs=0.05
    )


def test_forecast_error_is_within_tolerance(spark, large):
    result = rows(forecast_weekly_demand(spark, large))
    counts = {
        (kind, week): n
        for kind, week, n in query(large, build_query("weekly_sessions"))
    }
    assert len(result) == 4 * len(
        {kind for kind, week in counts if week < FORECAST_START}
    )
    assert all(
        actual == counts.get((kind, week), 0) for kind, week, _, actual in result
    )
    absolute_error = sum(abs(forecast - actual) for _, _, forecast, actual in result)
    assert absolute_error < 0.12 * sum(actual for *_, actual in result)


@pytest.mark.parametrize("scale", ["odd", "large"])
def test_recommendations_exclude_seen_types_and_meet_hit_rate(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sql = f"SELECT client_phone, list(type_session) FROM {VISITS} WHERE type_session IS NOT NULL"
    history = dict(query(folder, f"{sql} AND day < {CUTOFF} GROUP BY 1"))
    holdout = dict(query(folder, f"{sql} AND day >= {CUTOFF} GROUP BY 1"))
    known_types = set().union(*history.values())
    recommendations = defaultdict(list)
    for phone, rank, session_type in sorted_rows(
        recommend_session_types(spark, folder)
    ):
        recommendations[phone].append(session_type)
        assert rank == len(recommendations[phone])
    assert set(recommendations) <= set(history)

    hits = []
    for phone in history:
        candidates = known_types - set(history[phone])
        assert len(recommendations[phone]) == min(3, len(candidates))
        assert len(recommendations[phone]) == len(
            candidates & set(recommendations[phone])
        )
        if relevant_types := candidates & set(holdout.get(phone, [])):
            hits.append(bool(relevant_types & set(recommendations[phone])))
    assert scale == "odd" or np.mean(hits) > 0.75


@pytest.mark.parametrize(
    ("job", "cutoff", "hindsight"),
    [
        (predict_cancellations, LEARNING_CUTOFF, []),
        (predict_client_lapse, LEARNING_CUTOFF, []),
        (recommend_session_types, LEARNING_CUTOFF, []),
        (forecast_weekly_demand, FORECAST_START, ["actual_sessions"]),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, odd, job, cutoff, hindsight
):
    db = open_database(spark, odd)
    slots = db["schedule_trainer"].select(
        "schedule_id", (F.col("day") >= cutoff).alias("later")
    )
    flipped = F.expr(
        "if(later, if(status = 'Completed', 'Cancelled', 'Completed'), status)"
    )
    sessions = db["training_session"].join(slots, "schedule_id", "left")
    modified = db.with_tables(
        training_session=sessions.withColumn("status", flipped),
        schedule_client=db["schedule_client"].withColumn("status", F.lit("Cancelled")),
    )
    before, after = (
        sorted_rows(job(spark, source).drop(*hindsight)) for source in (db, modified)
    )
    assert before == after != []
    assert not any(None in row for row in before)


@pytest.mark.parametrize(
    "job",
    [
        predict_cancellations,
        predict_client_lapse,
        segment_clients,
        forecast_weekly_demand,
    ],
)
def test_models_handle_single_session_history(spark, database, job):
    days = ["2025-09-30", "2025-11-30"]
    source = database(
        schedule_trainer=[(n, 1, day, day, day) for n, day in enumerate(days)],
        schedule_client=[(1, 0, "a")],
        training_session=[(n, 1, n, None, None, "Yoga", "Completed") for n in range(2)],
    )
    result = rows(job(spark, source))
    assert result and not any(None in row for row in result)
    assert all(
        0 <= value <= 1 for row in result for value in row if isinstance(value, float)
    )
