"""Test synthetic data generation: row counts, value ranges, distributions and written tables."""

import re
from datetime import date, datetime, timedelta

import pytest

from coachlake import Warehouse, open_database
from coachlake.defaults import NOW, TODAY
from coachlake.definitions import build_query
from coachlake.model import TABLES
from coachlake.population import jobs, lists
from tests.support import assert_uniform, query, rows, settings, sorted_rows

APPEND_JOBS = {
    jobs.generate_progress: "progress",
    jobs.generate_schedule: "schedule_trainer",
    jobs.book_available_slots: "schedule_client",
    jobs.sample_bookings: "schedule_client",
    jobs.generate_packages: "training_package",
    jobs.backfill_packages: "training_package",
    jobs.derive_sessions: "training_session",
    jobs.generate_payments: "payment",
}
CREATE_JOBS = {
    jobs.generate_clients: "client_profile",
    jobs.generate_news: "news",
    jobs.assign_reviews: "review",
}


def columns(df) -> dict[str, list]:
    return df.toArrow().to_pydict()


def distinct(data, *column_names) -> set[tuple]:
    """Assert that the given columns form a unique key and return the set of key tuples."""
    keys = list(zip(*(data[name] for name in column_names)))
    assert len(set(keys)) == len(keys)
    return set(keys)


def extract_numbers(texts, pattern) -> list[int]:
    return [int(re.fullmatch(pattern, text)[1]) for text in texts]


def assert_package_terms(data):
    assert_uniform(data["number_sessions"], range(5, 15))
    assert_uniform(
        (min(price // 100, 4) for price in data["price_package"]), range(1, 5)
    )
    assert max(data["price_package"]) <= 500
    assert_uniform(((expiry - TODAY).days // 73 for expiry in data["valid"]), range(5))


@pytest.mark.parametrize(
    "job", [*APPEND_JOBS, *CREATE_JOBS], ids=lambda job: job.__name__
)
def test_output_has_sequential_keys_and_is_independent_of_partitioning(
    spark, odd, target, job
):
    table = TABLES[(APPEND_JOBS | CREATE_JOBS)[job]]
    db = open_database(spark, odd)
    added = job(spark, odd, target).count()
    written = Warehouse(spark, target)[table.name]
    assert written.schema == table.schema

    actual = sorted_rows(written)
    existing = sorted_rows(db[table.name]) if job in APPEND_JOBS else []
    assert (
        added
        and actual[: len(existing)] == existing
        and len(actual) == len(existing) + added
    )
    if table.serial:
        max_id = existing[-1][0] if existing else 0
        assert [row[0] for row in actual[len(existing) :]] == list(
            range(max_id + 1, max_id + added + 1)
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        job(spark, {name: db[name].repartition(5) for name in db}, target)
    assert sorted_rows(Warehouse(spark, target)[table.name]) == actual


def test_generate_clients(spark, business):
    data = columns(jobs.generate_clients(spark, business))
    keys_sql = "SELECT trainer_id, unnest(range(1, 101)) FROM trainer"
    assert distinct(data, "trainer_id", "client_no") == set(query(business, keys_sql))
    distinct(data, "phone")
    assert_uniform(extract_numbers(data["phone"], r"\+47(\d)\d{7}"), range(1, 10))
    assert_uniform(extract_numbers(data["notes_client"], r"Notes (\d+)"), range(100))
    assert_uniform(data["country_name"], lists.COUNTRIES)
    assert_uniform(data["age"], range(18, 68))
    pairs = [(gender, goal) for gender in "MF" for goal in lists.GOALS]
    assert_uniform(zip(data["gender"], data["goal"]), pairs)


def test_rejects_more_clients_than_available_phone_numbers(spark, business):
    with pytest.raises(ValueError, match="only 90000000 phone numbers"):
        jobs.generate_clients(spark, business, per_trainer=2_000_000)


def test_generate_progress(spark, business):
    data = columns(jobs.generate_progress(spark, business))
    phones = set(query(business, "SELECT phone FROM client_profile"))
    assert distinct(data, "client_phone") == phones
    assert_uniform(
        ((TODAY - ts.date()).days // 73 for ts in data["date_progress"]), range(5)
    )
    assert_uniform((ts.hour // 6 for ts in data["date_progress"]), range(4))
    assert (
        50 <= min(data["weight_client"]) < 51 and 99 < max(data["weight_client"]) <= 100
    )
    measurements = extract_numbers(
        data["measurements_client"], r"Measurements: (\d+) cm"
    )
    assert_uniform((cm // 10 for cm in measurements), range(1, 11))


def test_generate_schedule(spark, business):
    data = columns(jobs.generate_schedule(spark, business))
    keys_sql = "SELECT trainer_id, DATE '2026-01-01' + unnest(range(1, 31))::INTEGER FROM trainer"
    assert distinct(data, "trainer_id", "day") == set(query(business, keys_sql))
    for column, hours in (("start_at", range(10)), ("finish_at", range(1, 11))):
        assert [ts.date() for ts in data[column]] == data["day"]
        assert_uniform((ts.hour + ts.minute / 60 for ts in data[column]), hours)
    assert_uniform(data["location"], lists.LOCATIONS)
    assert all(data["is_available"])


def test_book_available_slots_for_single_or_multiple_clients(spark, business):
    available = set(
        query(business, "SELECT schedule_id FROM schedule_trainer WHERE is_available")
    )
    phones = {phone for (phone,) in query(business, "SELECT phone FROM client_profile")}
    for one_client in (True, False):
        data = columns(
            jobs.book_available_slots(spark, business, one_client=one_client)
        )
        assert (
            len(distinct(data, "schedule_id") & available) == len(data["status"]) == 800
        )
        booked = set(data["client_phone"])
        assert booked <= phones and (
            len(booked) == 1 if one_client else len(booked) > 450
        )
        assert_uniform(data["status"], lists.BOOKING_STATUSES)


def test_sample_bookings(spark, business):
    data = columns(jobs.sample_bookings(spark, business))
    assert len(distinct(data, "schedule_id", "client_phone")) == 500
    for column, candidates_sql in {
        "schedule_id": "SELECT schedule_id AS key FROM schedule_trainer WHERE is_available",
        "client_phone": "SELECT phone AS key FROM client_profile",
    }.items():
        quartiles_sql = (
            f"SELECT key, ntile(4) OVER (ORDER BY key) FROM ({candidates_sql})"
        )
        quartile_by_key = dict(query(business, quartiles_sql))
        assert_uniform((quartile_by_key[key] for key in data[column]), range(1, 5))


def test_generate_packages(spark, business):
    data = columns(jobs.generate_packages(spark, business))
    phones = set(query(business, "SELECT phone FROM client_profile"))
    assert len(distinct(data, "client_phone") & phones) == len(data["valid"]) == 500
    assert_package_terms(data)


def test_backfill_covers_every_booking_and_is_idempotent(spark, business, target):
    uncovered_sql = build_query("uncovered_bookings")
    data = columns(jobs.backfill_packages(spark, business, target))
    assert distinct(data, "slot_id", "client_phone") == set(
        query(business, uncovered_sql)
    )
    assert_package_terms(data)
    assert jobs.backfill_packages(spark, [business, target], target).isEmpty()
    per_client = columns(jobs.backfill_packages(spark, business, per_client=True))
    assert sorted(per_client["client_phone"]) == sorted(set(data["client_phone"]))


def test_derive_sessions(spark, business):
    data = columns(jobs.derive_sessions(spark, business))
    candidates_sql = """SELECT slot_id, schedule_id, package_id
                    FROM schedule_client JOIN training_package USING (client_phone)"""
    keys = distinct(data, "slot_id", "schedule_id", "package_id")
    assert len(keys) == 500 and keys <= set(query(business, candidates_sql))
    assert_uniform((minutes // 30 for minutes in data["duration"]), range(1, 4))
    assert_uniform(data["type_session"], lists.SESSION_TYPES)
    assert_uniform(data["status"], lists.SESSION_STATUSES)


def test_generate_news(spark, business):
    data = columns(jobs.generate_news(spark, business))
    data["day"] = [ts.date() for ts in data["date_news"]]
    assert len(distinct(data, "trainer_id", "title", "source", "day")) == 1_000
    distinct(data, "trainer_id", "title", "date_news")
    assert_uniform(data["day"], [date(2025, 12, 30), date(2025, 12, 31)])
    assert_uniform(data["title"], lists.NEWS_TITLES)
    channel_buckets = [
        (channel, bucket) for channel in lists.NEWS_CHANNELS for bucket in range(4)
    ]
    assert_uniform(
        zip(data["source"], (ts.second % 4 for ts in data["date_news"])),
        channel_buckets,
    )
    for title, text in zip(data["title"], data["text_news"]):
        assert re.fullmatch(rf"News about {title} - \d\d? details", text)


def test_assign_reviews(spark, business):
    now = datetime(2027, 6, 1, 12, 30)
    data = columns(jobs.assign_reviews(spark, business, now=now).orderBy("review_no"))
    assert len(distinct(data, "client_phone")) == 200
    assert data["rating"] == [1, 2, 3, 4, 5] * 40
    assert data["text_review"] == [
        f"Great experience! Review #{n}" for n in range(1, 201)
    ]
    assert (
        max(extract_numbers(data["photo_review"], r"review_photo_(\d+)\.jpg")) < 1_000
    )
    assert set(data["created_at"]) <= {
        now - timedelta(days=days) for days in range(365)
    }


def test_generate_payments(spark, business):
    data = columns(jobs.generate_payments(spark, business))
    owners_sql = """SELECT package_id, phone
               FROM training_package JOIN client_profile ON phone = client_phone"""
    assert len(distinct(data, "package_id", "discount_id")) == 500
    assert set(zip(data["package_id"], data["client_phone"])) <= set(
        query(business, owners_sql)
    )
    assert_uniform(
        zip(data["discount_id"]), query(business, "SELECT discount_id FROM discount")
    )
    assert set(data["date_payment"]) <= {
        NOW - timedelta(days=days) for days in range(200)
    }
    assert_uniform(data["method"], lists.PAYMENT_METHODS)
    assert_uniform(data["status"], lists.PAYMENT_STATUSES)


@pytest.mark.parametrize("tables", ["business", "odd"])
def test_audit_sample_size_is_ten_percent_rounded_up(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sessions = set(query(folder, "FROM training_session"))
    sample = rows(jobs.sample_sessions(spark, folder))
    assert sorted(row[-1] for row in sample) == list(
        range(1, (len(sessions) + 9) // 10 + 1)
    )
    assert len({row[:-1] for row in sample} & sessions) == len(sample)
