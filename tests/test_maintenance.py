"""Test the output and idempotency of table maintenance jobs."""

from datetime import date
from decimal import Decimal

import pytest

from coachlake import Warehouse, open_database
from coachlake.maintenance.appends import (
    append_reviews,
    append_unique_news,
    validated_append,
)
from coachlake.maintenance.batches import append_batch, write_validated
from coachlake.maintenance.deletes import (
    plan_delete,
    delete_slots_cascade,
    delete_trainers_set_null,
    erase_clients,
)
from coachlake.maintenance.merges import merge_payment_updates, upsert_clients
from coachlake.model import TABLES
from coachlake.quality.stored import RuleViolation, audit_constraints
from coachlake.sources.warehouse import Append
from tests.support import make_request, rows, sorted_rows, stop_at_commit

DAY = "2026-01-05"


def client(phone, **values):
    return {"phone": phone, "age": 30, **values}


def slot(schedule_id, trainer_id=1):
    return (schedule_id, trainer_id, DAY, DAY, DAY)


def test_audit_detects_each_violation_type(spark, database):
    source = database(
        country=[("Norway", "+47"), ("Noreg", "+47")],
        trainer=[(1,), (1,), (None,)],
        client_profile=[
            client("a", age=None),
            client("b", country_name="Atlantis", trainer_id=1),
        ],
        news=[
            (n, 1, title, None, DAY)
            for n, title in enumerate(["Tips", "Tips", None, None])
        ],
        payment=[(1, "a", 7), (2, None, 7)],
    )
    assert sorted_rows(audit_constraints(spark, source)) == [
        ("client_profile", "foreign_key:country_name", "Atlantis", 1),
        ("client_profile", "not_null:age", "a", 1),
        ("country", "unique", "+47", 2),
        ("news", "unique", "1|Tips|2026-01-05 00:00:00", 2),
        ("payment", "foreign_key:package_id", "7", 2),
        ("trainer", "not_null:trainer_id", None, 1),
        ("trainer", "primary_key", "1", 2),
    ]


def test_append_batch_casts_applies_defaults_assigns_keys_and_validates(spark, target):
    warehouse = Warehouse(spark, target)
    trainers = spark.sql("FROM VALUES ('Bo'), ('Ada') AS t(first_name) SELECT *")
    append_batch(warehouse, "trainer", trainers)
    appended = append_batch(warehouse, "trainer", trainers)
    assert sorted_rows(appended, "trainer_id", "first_name") == [(3, "Ada"), (4, "Bo")]

    def make_slots(*trainer_ids, day=DAY):
        time_exprs = (
            f"'{day}' AS {column}" for column in ("day", "start_at", "finish_at")
        )
        return spark.range(1).selectExpr(
            f"explode(array{trainer_ids}) AS trainer_id", *time_exprs
        )

    with pytest.raises(RuleViolation, match="foreign_key:trainer_id at 9"):
        append_batch(warehouse, "schedule_trainer", make_slots(1, 9))
    with pytest.raises(Exception, match="cannot hold someday"):
        append_batch(warehouse, "schedule_trainer", make_slots(1, 2, day="someday"))
    with pytest.raises(ValueError, match="no columns"):
        append_batch(warehouse, "schedule_trainer", trainers)
    append_batch(warehouse, "schedule_trainer", make_slots(4, 4))
    stored = sorted_rows(
        warehouse["schedule_trainer"], "schedule_id", "day", "is_available"
    )
    assert stored == [(1, date(2026, 1, 5), True), (2, date(2026, 1, 5), True)]


def test_multi_table_write_is_rejected_atomically(spark, database, target):
    warehouse = Warehouse(spark, target)
    warehouse.create({name: table.schema for name, table in TABLES.items()})

    def append(**tables):
        source_db = open_database(spark, database(**tables))
        batches = [Append(name, source_db[name]) for name in tables]
        warehouse.commit(
            *write_validated(open_database(spark, warehouse), warehouse, batches)
        )

    append(client_profile=[client("a")], trainer=[])
    append(progress=[(1, "a"), (2, None)])
    with pytest.raises(RuleViolation) as exc_info:
        append(
            progress=[(2, "a"), (3, "b")],
            training_package=[(1, "a"), (1, "a"), (None, "a")],
            review=[("a",)],
        )
    assert str(exc_info.value).split("; ") == [
        "progress breaks foreign_key:client_phone at b",
        "progress breaks primary_key at 2",
        "training_package breaks not_null:package_id at None",
        "training_package breaks primary_key at 1",
    ]
    append(progress=[(3, "a")])
    stored = Warehouse(spark, target)
    assert sorted_rows(stored["progress"], "progress_id") == [(1,), (2,), (3,)]
    assert stored["review"].isEmpty() and stored["training_package"].isEmpty()


def test_batch_append_is_atomic_and_idempotent(spark, database, target):
    inserts = [
        make_request(1, "insert", "training_session", duration="47.125"),
        make_request(2, "insert", "training_session", status=None, session_id=99),
        make_request(3, "insert", "training_session", batch_id=7),
        make_request(4, "insert", "training_session", batch_id=7, package_id=404),
    ]
    source = database(training_session=[(10,)], write_request=inserts * 2)
    with stop_at_commit(1):
        validated_append(spark, source, target)
    validated_append(spark, source, target)
    first = Warehouse(spark, target)
    expected = [(10, None, None), (11, Decimal("47.13"), "Planned"), (12, None, None)]
    assert (
        sorted_rows(first["training_session"], "session_id", "duration", "status")
        == expected
    )

    incoming = database(
        write_request=[*inserts, make_request(5, "insert", "training_session")]
    )
    for _ in range(2):
        assert validated_append(spark, [incoming, target], target).count() == 5
    second = Warehouse(spark, target)
    assert sorted_rows(second["training_session"], "session_id") == [
        (10,),
        (11,),
        (12,),
        (13,),
    ]
    assert set(first.paths("training_session")) < set(second.paths("training_session"))
    rejected = sorted_rows(
        second["validated_append_quarantine"], "request_id", "outcome"
    )
    assert rejected == [(3, "batch_rejected"), (4, "no_parent")]


def test_skips_requests_processed_by_another_job(spark, database, target):
    source = database(write_request=[make_request(n, "insert", "news") for n in (1, 2)])
    processed = {"replay_all_requests_ledger": spark.range(1, 2).toDF("request_id")}
    assert rows(append_unique_news(spark, [source, processed], target)) == [
        (2, "appended", 1)
    ]


def test_rerun_from_same_source_overwrites_news(spark, database, target):
    post = {"trainer_id": 1, "title": "Tips", "date_news": f"{DAY} 08:00:00"}
    source = database(
        trainer=[(1,)],
        news=[(5, 1, "Old")],
        write_request=[
            make_request(request_id, "insert", "news", **post) for request_id in (1, 2)
        ],
    )
    for _ in range(2):
        outcomes = sorted_rows(append_unique_news(spark, source, target))
        assert outcomes == [(1, "appended", 6), (2, "duplicate", None)]
    warehouse = Warehouse(spark, target)
    assert sorted_rows(warehouse["news"], "news_id", "title") == [
        (5, "Old"),
        (6, "Tips"),
    ]
    assert rows(warehouse["append_unique_news_quarantine"], "request_id") == [(2,)]


def test_accepts_only_first_valid_review_per_client(spark, database, target):
    attempts = [
        ("insert", "bad"),
        ("insert", "4"),
        ("insert", "1"),
        ("update", "1"),
        ("delete", "1"),
    ]
    source = database(
        client_profile=[client("a")],
        write_request=[
            make_request(n, operation, "review", client_phone="a", rating=rating)
            for n, (operation, rating) in enumerate(attempts)
        ],
    )
    assert rows(append_reviews(spark, source, target), "rating", "request_id") == [
        (4, 1)
    ]
    rejected = Warehouse(spark, target)["append_reviews_quarantine"]
    expected = [(0, "bad_value"), (2, "duplicate"), (3, "immutable"), (4, "immutable")]
    assert sorted_rows(rejected, "request_id", "outcome") == expected


def test_update_before_insert_stays_rejected_on_rerun(spark, database, target):
    source = database(
        write_request=[
            make_request(
                1, "update", "client_profile", client_phone="a", goal="too early"
            ),
            make_request(
                2, "insert", "client_profile", client_phone="a", age="30", gender="f"
            ),
            make_request(3, "update", "client_profile", client_phone="a", gender=None),
        ]
    )
    upsert_clients(spark, source, target)
    rerun = upsert_clients(spark, [source, target], target)
    assert rows(rerun, "age", "gender", "goal", "applied_requests") == [
        (30, None, None, 0)
    ]
    rejected = Warehouse(spark, target)["upsert_clients_quarantine"]
    assert rows(rejected, "request_id", "outcome") == [(1, "no_row")]


def test_upsert_does_not_enforce_country_foreign_key(spark, database):
    insert = make_request(
        1, "insert", "client_profile", client_phone="a", age="9", country_name="Oz"
    )
    source = database(country=[("Norway", "+47")], write_request=[insert])
    assert rows(upsert_clients(spark, source), "phone", "country_name") == [("a", "Oz")]


def test_payment_updates_apply_in_issued_at_order(spark, database, target):
    source = database(
        payment=[{"payment_id": 1, "method": "Card", "status": "Pending"}],
        write_request=[
            make_request(1, "update", "payment", payment_id=1, status="Completed"),
            make_request(
                2,
                "update",
                "payment",
                payment_id=1,
                status="Failed",
                issued_at="2026-01-01",
            ),
            make_request(
                3, "update", "payment", payment_id=1, method="Cash", date_payment="soon"
            ),
            make_request(4, "update", "payment", payment_id=2, method="Cash"),
        ],
    )
    merge_payment_updates(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert rows(warehouse["payment"], "method", "status") == [("Card", "Completed")]
    rejected = sorted_rows(
        warehouse["merge_payment_updates_quarantine"], "request_id", "outcome"
    )
    assert rejected == [(3, "bad_value"), (4, "no_row")]


def test_slot_delete_cascades_to_bookings_unless_referenced_by_session(
    spark, database, target
):
    source = database(
        schedule_trainer=[slot(1), slot(2), slot(3)],
        schedule_client=[(11, 1), (12, 2), (13, 3), (14, 4)],
        training_session=[(1, 12, 3)],
        write_request=[
            make_request(n, "delete", "schedule_trainer", schedule_id=n)
            for n in range(1, 5)
        ],
    )
    bookings = delete_slots_cascade(spark, source, target)
    assert sorted_rows(bookings, "slot_id") == [(12,), (13,), (14,)]
    warehouse = Warehouse(spark, target)
    assert warehouse.version == 1
    assert sorted_rows(warehouse["schedule_trainer"], "schedule_id") == [(2,), (3,)]
    rejected = sorted_rows(warehouse["refused_slot_deletes"], "row_key", "child_column")
    assert rejected == [("2", "slot_id"), ("3", "schedule_id")]


def test_delete_trainers_set_null_is_idempotent(spark, database, target):
    source = database(
        trainer=[(1,), (2,)],
        schedule_trainer=[slot(1, trainer_id=2)],
        client_profile=[
            client(phone, trainer_id=n) for n, phone in enumerate("abc", 1)
        ],
        write_request=[
            make_request(n, "delete", "trainer", trainer_id=n) for n in (1, 2, 3)
        ],
    )
    first_run = delete_trainers_set_null(spark, source, target)
    expected = [("a", None, True), ("b", 2, False), ("c", 3, False)]
    assert sorted_rows(first_run, "phone", "trainer_id", "detached") == expected
    assert (
        delete_trainers_set_null(spark, [source, target], target)
        .filter("detached")
        .isEmpty()
    )
    assert rows(Warehouse(spark, target)["trainer"], "trainer_id") == [(2,)]


def test_rows_without_children_can_always_be_deleted(spark, database):
    db = open_database(spark, database(payment=[(1,), (2,)]))
    delete_plan = plan_delete(db, "payment", spark.range(2, 5))
    assert rows(delete_plan.tables["payment"], "payment_id") == [(1,)]
    assert rows(delete_plan.deleted) == [(2,)] and delete_plan.blockers.isEmpty()


def test_erasure_deletes_reported_rows_and_preserves_referential_integrity(
    spark, odd, target
):
    with stop_at_commit(1):
        erase_clients(spark, odd, target)
    assert not Warehouse(spark, target)
    deleted = dict(
        rows(erase_clients(spark, odd, target).groupBy("table_name").count())
    )
    before = open_database(spark, odd)
    after = Warehouse(spark, target)
    names = set(after) - {"erased_rows"}
    assert len(names) == 7
    assert all(
        before[name].count() - after[name].count() == deleted.get(name, 0)
        for name in names
    )
    violations = [
        set(rows(audit_constraints(spark, source), "table_name", "rule", "key"))
        for source in (odd, [odd, target])
    ]
    assert violations[1] <= violations[0]
