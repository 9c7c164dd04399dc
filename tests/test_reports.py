"""Tests for the six reports against hand-computed values and row order on a small dataset."""

from datetime import date
from decimal import Decimal as D

import pytest

from coachlake.reports.sequences import next_session, payment_history
from coachlake.reports.summaries import (
    discount_impact,
    location_distribution,
    revenue_by_country,
    session_type_summary,
)
from tests.support import rows, write_database

HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    slots = [
        ("2025-02-01", "Gym A"),
        ("2025-02-03", "Home Visit"),
        ("2025-02-03", "Outdoor gym"),
        ("2025-03-01", "Outdoor Park"),
        ("2025-03-02", None),
    ]
    countries = {"A": "Norway", "B": "Norway", "C": "Sweden", "D": None}
    return write_database(
        tmp_path_factory.mktemp("small"),
        client_profile=[
            {"phone": p, "country_name": c, "age": 30} for p, c in countries.items()
        ],
        discount=[
            (1, "expired", "15", "2024-01-01", "2024-02-01"),
            (2, "no value", None),
        ],
        training_package=[
            (1, "A", 8, "100.10"),
            (2, "B", 0, "200.00"),
            (3, "C", 2, "100.01"),
            (4, "D", 5, None),
        ],
        schedule_trainer=[
            (n, 1, day, day, day, location)
            for n, (day, location) in enumerate(slots, 1)
        ],
        schedule_client=list(zip(range(1, 7), (1, 2, 3, 4, 5, 1), "AAABCC")),
        payment=[
            (1, "A", 1, 1, "2025-01-01 23:00", None, "Completed"),
            (3, "A", None, None, "2025-01-02 01:00", None, "Completed"),
            (2, "A", 1, None, "2025-01-02 01:00", None, "Completed"),
            (5, "B", 2, 1, None, None, "Failed"),
            (4, "B", 2, 2, "2025-01-05", None, "Completed"),
            (8, None, 2, None, "2025-01-12", None, "Completed"),
            (6, "C", 3, 1, "2025-01-10", None, "Completed"),
            (7, "D", 4, None, "2025-01-11", None, "Completed"),
        ],
        training_session=[
            (1, 1, 1, 1, "60", "Yoga", "Completed"),
            (2, 2, 2, 1, "45", "Yoga", "Planned"),
            (3, 3, 3, None, "30", "Cardio", "Completed"),
            (4, 4, 4, 2, "90", "Strength", "Completed"),
            (5, 5, 5, 3, None, "Yoga", "Completed"),
            (6, 6, 1, 3, "40", "Pilates", "Cancelled"),
        ],
    )


def test_discount_impact_rounds_amounts_separately_and_applies_expired_discounts(
    spark, small
):
    expected = (D("700.21"), D("30.02"), D("670.20"), D("4.29"))
    assert rows(discount_impact(spark, small)) == [expected]


def test_discount_impact_without_payments_returns_one_null_row(spark, database):
    assert rows(discount_impact(spark, database())) == [(None, None, None, None)]


def test_discount_share_is_zero_when_revenue_is_zero(spark, database):
    source = database(
        training_package=[(1, "A", 1, "0")],
        payment=[(1, "A", 1, None, None, None, "Completed")],
    )
    assert rows(discount_impact(spark, source)) == [(0, 0, 0, 0)]


def test_revenue_by_country_sorts_null_revenue_first_and_rounds_half_up(spark, small):
    assert rows(revenue_by_country(spark, small)) == [
        (None, 1, 1, None, None),
        ("Norway", 2, 3, D("385.19"), D("192.60")),
        ("Sweden", 1, 1, D("85.01"), D("85.01")),
    ]


def test_session_summary_skips_nulls_and_sessions_without_a_package(spark, small):
    assert rows(session_type_summary(spark, small)) == [
        ("Strength", 1, 1, D("90.00"), None, None),
        ("Yoga", 3, 2, D("52.50"), D("25.01"), D("62.52")),
        ("Pilates", 1, 0, D("40.00"), D("50.01"), D("0.00")),
    ]


def test_location_distribution_uses_first_matching_rule_and_maps_home_to_online(
    spark, small
):
    expected = [("Gym", 2, 40), ("Online", 1, 20), ("Other", 1, 20), ("Outdoor", 1, 20)]
    assert rows(location_distribution(spark, small)) == expected


def test_payment_history_sorts_nulls_last_and_breaks_ties_by_id(
    spark, small, either_path
):
    history_df = payment_history(spark, small)
    assert rows(
        history_df, "payment_id", "micros_since_prev_payment", "prev_package_id"
    ) == [
        (1, None, None),
        (2, 2 * HOUR, 1),
        (3, 0, 1),
        (4, None, None),
        (5, None, 2),
        (6, None, None),
        (7, None, None),
        (8, None, None),
    ]


def test_next_session_includes_all_statuses(spark, small, either_path):
    sessions_df = next_session(spark, small)
    assert rows(
        sessions_df, "session_id", "next_session_date", "days_until_next_session"
    ) == [
        (1, date(2025, 2, 3), 2),
        (2, date(2025, 2, 3), 0),
        (3, None, None),
        (4, None, None),
        (6, date(2025, 3, 2), 29),
        (5, None, None),
    ]
