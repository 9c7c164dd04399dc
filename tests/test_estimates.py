"""Test that approximate aggregates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from coachlake import open_database
from coachlake.analytics.estimates import (
    approx_active_clients,
    approx_payment_gap_quantiles,
)
from coachlake.definitions import build_query
from tests.support import data_folder, query, rows, sorted_rows


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd):
    return odd if request.param == "odd" else data_folder(request.param)


def test_active_clients_within_error_bounds(spark, folder):
    sql = f"SELECT year(day) * 12 + month(day), list(client_phone) FROM ({build_query('visits')})"
    visitors = dict(query(folder, f"{sql} GROUP BY 1"))
    result = rows(approx_active_clients(spark, folder))
    assert len(result) == len(visitors)
    for month, visit_count, *estimates in result:
        end = month.year * 12 + month.month
        assert visit_count == len(visitors[end])
        for estimate, window in zip(estimates, (1, 3, math.inf)):
            exact = len(
                set().union(
                    *(v for m, v in visitors.items() if end - window < m <= end)
                )
            )
            assert estimate == pytest.approx(exact, rel=0.03, abs=1)


def test_repeat_visits_do_not_change_active_client_estimates(spark):
    db = open_database(spark, data_folder("sf0.1"))
    sessions = db["training_session"]
    doubled = sessions.union(
        sessions.withColumn("session_id", -F.col("session_id"))
    ).repartition(7)
    before, after = (
        sorted_rows(approx_active_clients(spark, source).drop("visits"))
        for source in (db, db.with_tables(training_session=doubled))
    )
    assert before == after


def test_payment_gap_quantiles_within_error_bounds(spark, folder):
    gaps = dict(query(folder, build_query("payment_gaps")))
    result = rows(approx_payment_gap_quantiles(spark, folder))
    assert {country: count for country, count, *_ in result} == {
        c: len(g) for c, g in gaps.items()
    }
    for country, count, *estimates in result:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert estimate in gaps[country][max(min_rank - 1, 0) : max_rank + 1]
