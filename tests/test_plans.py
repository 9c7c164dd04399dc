"""Test workflow crash recovery and reruns."""

from pathlib import Path
from unittest import mock

import pytest

from coachlake import Warehouse
from coachlake.analytics.clients import client_timeline
from coachlake.definitions import build_query
from coachlake.model import CORE_TABLES
from coachlake.plans.load import load_snapshot
from coachlake.plans.populate import populate_database
from coachlake.plans.publish import REPORTS, publish_reports
from coachlake.plans.refresh import PAYERS, refresh_country_revenue
from coachlake.quality.stored import RuleViolation, audit_constraints
from coachlake.reports.facts import sales
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_definition,
    sort_tuples,
    query,
    make_request,
    rows,
    sorted_rows,
    stop_at_commit,
)


def test_interrupted_load_resumes_from_last_commit(spark, odd, target):
    with stop_at_commit(4):
        load_snapshot(spark, odd, target)
    partially_loaded = Warehouse(spark, target)
    assert (
        set(CORE_TABLES) <= set(partially_loaded)
        and partially_loaded["payment"].isEmpty()
    )

    assert_matches_definition(load_snapshot(spark, odd, target), "load_snapshot", odd)
    loaded = Warehouse(spark, target)
    assert len(list(Path(target, "client_profile").iterdir())) == 1
    assert audit_constraints(spark, target).isEmpty()
    assert ("unique",) in rows(loaded["news_quarantine"], "broken_rules")
    load_snapshot(spark, odd, target)
    assert Warehouse(spark, target).version == loaded.version


def test_interrupted_reload_keeps_previous_snapshot_visible(spark, database, target):
    def read_visible_ids():
        warehouse = Warehouse(spark, target)
        return rows(warehouse["trainer"], "trainer_id"), rows(
            warehouse["news"], "news_id"
        )

    load_snapshot(spark, database(trainer=[(1,)], news=[(5, 1)]), target)
    new_snapshot = database(trainer=[(2,)])
    with stop_at_commit(2, after=True):
        load_snapshot(spark, new_snapshot, target)
    assert read_visible_ids() == ([(1,)], [(5,)])
    load_snapshot(spark, new_snapshot, target)
    assert read_visible_ids() == ([(2,)], [])


def test_country_foreign_key_is_enforced_only_when_enabled(spark, database):
    source = database(
        country=[("X", "+1")], client_profile=PAYMENT_TABLES["client_profile"]
    )
    for enforce_countries, expected_count in ((False, 3), (True, 1)):
        counts = load_snapshot(spark, source, countries=enforce_countries)
        assert (
            dict(rows(counts, "table_name", "rows_loaded"))["client_profile"]
            == expected_count
        )


def test_corrupt_snapshot_is_rejected_before_any_write(spark, database, target):
    source = database(
        payment=[(1,), (1,)], client_profile=[{"phone": "a", "age": None}]
    )
    with pytest.raises(RuleViolation) as exc_info:
        load_snapshot(spark, source, target)
    assert "primary_key at 1" in str(exc_info.value) and "not_null:age at a" in str(
        exc_info.value
    )
    assert Warehouse(spark, target).version == 0


def test_resumed_population_writes_each_batch_exactly_once(spark, target):
    with stop_at_commit(5, after=True):
        populate_database(spark, target=target)
    summary = rows(populate_database(spark, target=target))
    assert {name: base_rows for name, base_rows, _, _ in summary} == {
        "country": 5,
        "trainer": 1,
        "discount": 5,
        "client_profile": 100,
        "progress": 100,
        "schedule_trainer": 30,
        "schedule_client": 80,
        "training_package": 50,
        "training_session": 50,
        "news": 20,
        "review": 20,
        "payment": 50,
    }
    assert [name for name, _, backfilled, _ in summary if backfilled] == [
        "training_package"
    ]
    assert not any(violations for *_, violations in summary)

    warehouse = Warehouse(spark, target)
    bookings = warehouse["schedule_client"]
    packages = warehouse["training_package"]
    assert bookings.join(packages, "client_phone", "anti").isEmpty()
    assert not any(warehouse[report.name].isEmpty() for report in REPORTS)
    with pytest.raises(ValueError, match="another database"):
        populate_database(spark, target=target, seed=7)


def test_population_from_trainers_without_discounts_is_deterministic(
    spark, database, tmp_path
):
    source_a, source_b = (
        database(trainer=[(n, "Coach") for n in order])
        for order in ([7, 3, 2**40], [2**40, 7, 3])
    )
    summary = rows(populate_database(spark, source_a, tmp_path / "a"))
    counts_by_table = {name: counts for name, *counts in summary}
    assert counts_by_table["client_profile"] == [300, 0, 0]
    assert counts_by_table["training_session"] == [150, 0, 0]
    assert counts_by_table["discount"] == counts_by_table["payment"] == [0, 0, 0]
    populate_database(spark, source_b, tmp_path / "b")
    db_a = Warehouse(spark, tmp_path / "a")
    db_b = Warehouse(spark, tmp_path / "b")
    assert all(
        sorted_rows(db_a[name]) == sorted_rows(db_b[name]) for name in CORE_TABLES
    )


def test_published_reports_match_last_successful_run(spark, odd, database, target):
    def assert_published(source):
        for report in REPORTS:
            actual = rows(spark.read.parquet(f"{target}/{report.name}"))
            assert sort_tuples(actual) == sort_tuples(
                query(source, build_query(report.name))
            )

    publish_reports(spark, odd, target)
    empty = database()
    with mock.patch(
        "coachlake.sources.files.move", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        publish_reports(spark, empty, target)
    assert_published(odd)
    assert_matches_definition(
        publish_reports(spark, empty, target), "publish_reports", empty
    )
    assert_published(empty)


def test_timeline_export_overwrites_previous_output(spark, database, target):
    client_timeline(spark, database(**PAYMENT_TABLES), target)
    client_timeline(spark, database(**PAYMENT_TABLES | {"payment": [(9, "c")]}), target)
    assert rows(spark.read.parquet(f"{target}/client_timeline")) == [
        ("c", 1, "payment", 9, None)
    ]


PAYMENT_TABLES = {
    "client_profile": [
        (p, None, country, None, None, 30) for p, country in zip("abc", "XYZ")
    ],
    "training_package": [(1, "a", 1, "100"), (2, "a", 1, None)],
    "payment": [
        (n, p, 1, None, None, None, "Completed") for n, p in enumerate("aab", 1)
    ],
}


def make_correction(request_id, day, **values):
    return make_request(
        request_id, "update", "payment", issued_at=f"2026-01-0{day}", **values
    )


def test_resumed_refresh_skips_committed_days(spark, database, target):
    corrections = [
        make_correction(1, 1, payment_id=3, client_phone="c", package_id=2),
        make_correction(2, 2, payment_id=1, status="Refunded"),
    ]
    source = database(**PAYMENT_TABLES, write_request=corrections)
    with stop_at_commit(2, after=True):
        refresh_country_revenue(spark, source, target)
    expected = [("X", 1, 1, 100, -100), ("Y", 0, 0, None, -100), ("Z", 1, 1, None, 0)]
    assert sorted_rows(refresh_country_revenue(spark, source, target)) == expected
    assert Warehouse(spark, target).version == 3


def test_refresh_reconciles_late_arriving_corrections_with_applied_days(
    spark, database, target
):
    on_time = [make_correction(1, 2, payment_id=3, status="Refunded")]
    late = [
        make_correction(2, 1, payment_id=3, status="Failed"),
        make_correction(3, 2, payment_id=2, client_phone="c"),
        make_correction(4, 3, payment_id=1, package_id=2),
    ]
    source = database(**PAYMENT_TABLES, write_request=on_time + late)
    initial_batch = {
        "write_request": spark.createDataFrame(arrow_table("write_request", on_time))
    }
    refresh_country_revenue(spark, [source, initial_batch], target)
    refreshed = refresh_country_revenue(spark, source, target)
    assert_matches_definition(refreshed, "refresh_country_revenue", source)

    new_source = database(
        **PAYMENT_TABLES | {"payment": PAYMENT_TABLES["payment"][:2]},
        write_request=late,
    )
    refreshed = refresh_country_revenue(spark, new_source, target)
    assert_matches_definition(refreshed, "refresh_country_revenue", new_source)


def test_incremental_refresh_reprices_only_affected_payments(spark, database, target):
    payments = [(n, f"payer{n}", 1, None, None, None, "Completed") for n in range(500)]
    source = database(**PAYMENT_TABLES | {"payment": payments})
    refresh_country_revenue(spark, source, target)
    updates = arrow_table(
        "write_request", [make_correction(1, 1, payment_id=7, status="Refunded")]
    )
    incoming = {"write_request": spark.createDataFrame(updates)}

    def refresh_and_count_priced_rows() -> list[int]:
        counts = []

        def sales_spy(db):
            counts.append(db["payment"].count())
            return sales(db)

        with mock.patch("coachlake.plans.refresh.sales", sales_spy):
            refresh_country_revenue(spark, [source, incoming], target)
        return counts

    assert (
        refresh_and_count_priced_rows() == [2] and refresh_and_count_priced_rows() == []
    )
    assert Warehouse(spark, target).last_appended(PAYERS).count() == 1
