"""Tests for merging updates and accounts, deleting unreferenced rows and archiving history."""

import json
import random
from collections import Counter
from datetime import date

import pyarrow.compute as pc
import pytest

from coachlake import Warehouse, open_database
from coachlake.definitions import build_query
from coachlake.maintenance.accounts import merge_duplicate_clients
from coachlake.maintenance.archive import archive_history
from coachlake.maintenance.deletes import (
    delete_slots_cascade,
    delete_trainers_set_null,
    delete_unreferenced_rows,
)
from coachlake.maintenance.merges import RECORD_TABLES, merge_record_updates
from coachlake.model import TABLES
from coachlake.session import TASK_ROWS
from tests.support import (
    connect,
    sort_tuples,
    make_request,
    rows,
    settings,
    sorted_rows,
    stop_at_commit,
    parse_value,
)
from tests.worked.notation import client, payment, session, slot, written

NOON = "2026-01-01 12:00:00"
OLD = "2024-12-31"


def test_merges_updates_to_four_tables_in_request_order(spark, database, target):
    source = database(
        trainer=[(1,)],
        schedule_trainer=[slot(1, location="Gym")],
        schedule_client=[(1, None, None, "Pending"), (2,)],
        progress=[(1, None, None, "80")],
        news=[(1, 1, "A", "body", NOON), (2, 1, "B", "body", NOON)],
        write_request=[
            *[
                make_request(
                    1,
                    "update",
                    "schedule_client",
                    slot_id=1,
                    schedule_id=1,
                    status=None,
                )
            ]
            * 2,
            make_request(
                2,
                "update",
                "schedule_trainer",
                schedule_id=1,
                day=None,
                location="Pool",
            ),
            make_request(3, "update", "progress", progress_id=9, weight_client="70"),
            make_request(
                4, "update", "news", news_id=1, title="B", text_news="never stored"
            ),
            make_request(5, "delete", "progress", progress_id=1),
        ],
        followup_request=[
            make_request(6, "update", "news", news_id=2, date_news=None),
            make_request(7, "update", "news", news_id=1, title="B"),
            make_request(
                8, "update", "progress", progress_id=1, weight_client="79.995"
            ),
            make_request(
                9, "update", "progress", progress_id=1, weight_client="1", issued_at=OLD
            ),
        ],
    )
    with stop_at_commit(1):
        merge_record_updates(spark, source, target)
    assert sorted(map(written, rows(merge_record_updates(spark, source, target)))) == [
        "news|1|~|~|~|1|~|~|~|~|~|~|~|~|B|body|2026-01-01 12:00|~|1|1",
        "news|2|~|~|~|1|~|~|~|~|~|~|~|~|B|body|~|~|1|0",
        "progress|1|~|~|~|~|~|~|~|~|~|~|80.00|~|~|~|~|~|2|0",
        "schedule_client|1|1|~|~|~|~|~|~|~|~|~|~|~|~|~|~|~|1|0",
        "schedule_client|2|~|~|~|~|~|~|~|~|~|~|~|~|~|~|~|~|0|0",
        "schedule_trainer|1|~|~|~|1|2025-03-03|2025-03-03 09:00|2025-03-03 10:00|Gym|True"
        "|~|~|~|~|~|~|~|0|1",
    ]
    warehouse = Warehouse(spark, target)
    assert all(warehouse[name].schema == TABLES[name].schema for name in RECORD_TABLES)
    rejected = sorted_rows(
        warehouse["merge_record_updates_quarantine"], "request_id", "outcome"
    )
    assert rejected == [(2, "missing_value"), (3, "no_row"), (4, "duplicate")]


def test_two_weeks_of_sample_updates_match_sequential_replay(spark, business):
    with connect(business) as conn:
        conn.execute(
            "CREATE TABLE weeks AS FROM write_request UNION ALL FROM followup_request"
        )
        conn.execute(
            "CREATE OR REPLACE VIEW write_request AS FROM weeks WHERE verb = 'update'"
        )
        checked = conn.sql(
            f"FROM ({build_query('checked_writes')}) ORDER BY issued_at, request_id"
        )
        updates = checked.to_arrow_table().to_pylist()
        stored = {
            n: conn.sql(f"FROM {n}").to_arrow_table().to_pylist() for n in RECORD_TABLES
        }
    result = merge_record_updates(spark, business).toArrow()

    for name in RECORD_TABLES:
        table, counts = TABLES[name], Counter()
        current = {row[table.key]: row for row in stored[name]}
        for update in (
            u for u in updates if u["table_name"] == name and u[table.key] in current
        ):
            key, rejected = update[table.key], update["fault"] is not None
            payload, row = {} if rejected else json.loads(update["payload"]), dict(
                current[key]
            )
            for column, data_type in table.columns.items():
                if update.get(column) is not None:
                    row[column] = update[column]
                elif column in payload and column not in update:
                    row[column] = parse_value(payload[column], data_type)
            unique_key = [row[column] for column in table.unique]
            if unique_key and None not in unique_key:
                others = (other for k, other in current.items() if k != key)
                rejected |= any(
                    unique_key == [other[c] for c in table.unique] for other in others
                )
            counts[key, rejected] += 1
            current[key] = current[key] if rejected else row
        columns = (
            "row_id",
            *list(table.columns)[1:],
            "applied_requests",
            "refused_requests",
        )
        expected = [
            (*r.values(), counts[k, False], counts[k, True]) for k, r in current.items()
        ]
        actual = result.filter(pc.field("table_name") == name)
        assert sorted_rows(actual, *columns) == sort_tuples(expected)


@pytest.mark.parametrize("task_rows", ["100000", "150"])
def test_chained_post_updates_match_sequential_replay(spark, database, task_rows):
    rng = random.Random(1)
    choices = {
        "trainer_id": [1, 2],
        "title": ["A", "B", "C", "", None],
        "date_news": [NOON, "2026-01-02 12:00:00", "2026-01-03 12:00:00", None],
    }
    posts = {
        n: {c: rng.choice(values) for c, values in choices.items()} for n in range(30)
    }
    shared_fields = {"trainer_id": 1, "date_news": "2020-01-01 00:00:00"}
    posts |= {n: shared_fields | {"title": f"T{n}"} for n in range(100, 301)}
    updates = [
        (
            rng.randrange(20),
            {c: rng.choice(v) for c, v in choices.items() if rng.random() < 0.6},
        )
        for _ in range(400)
    ]
    updates += [
        (n, {"title": "free" if n == 200 else f"T{n - 1}"}) for n in range(101, 301)
    ]
    source = database(
        trainer=[(1,), (2,)],
        news=[{"news_id": n, **post} for n, post in posts.items()],
        write_request=[
            make_request(n, "update", "news", news_id=key, **update)
            for n, (key, update) in enumerate(updates)
        ],
    )

    rejected_counts = dict.fromkeys(posts, 0)
    for key, update in updates:
        post = posts[key] | update
        conflict = None not in post.values() and any(
            posts[k] == post for k in posts if k != key
        )
        rejected_counts[key] += conflict
        posts[key] = posts[key] if conflict else post
    with settings(spark, {TASK_ROWS: task_rows}):
        result_df = merge_record_updates(spark, source)
    columns = "row_id", "trainer_id", "title", "string(date_news)", "refused_requests"
    expected = [
        (n, *(post[c] for c in choices), rejected_counts[n])
        for n, post in posts.items()
    ]
    assert sorted_rows(result_df.selectExpr(*columns)) == expected


def test_deletes_unreferenced_rows_and_records_rejections_per_job(
    spark, database, target
):
    source = database(
        trainer=[(1,)],
        schedule_trainer=[slot(1)],
        schedule_client=[(1, 1), (2, 1)],
        training_package=[(1,), (2,)],
        discount=[(1,)],
        training_session=[session(1, 1, package=1, status="Cancelled")],
        payment=[payment(1, discount=9)],
        write_request=[
            *(
                make_request(n, "delete", "schedule_client", slot_id=k)
                for n, k in enumerate([1, 2, 2])
            ),
            *[make_request(3, "delete", "training_package", package_id=1)] * 2,
            *(
                make_request(n, "delete", "discount", discount_id=k)
                for n, k in enumerate([1, 9], 4)
            ),
            make_request(6, "delete", "discount"),
            make_request(7, "delete", "schedule_trainer", schedule_id=1),
            make_request(8, "delete", "trainer", trainer_id=1),
        ],
    )
    delete_slots_cascade(spark, source, target)
    delete_trainers_set_null(spark, [source, target], target)
    assert sorted_rows(delete_unreferenced_rows(spark, [source, target], target)) == [
        ("discount", 1, 1, 0, "deleted", 0),
        ("discount", 9, 1, 0, "no_row", 0),
        ("discount", None, 1, 0, "no_row", 0),
        ("schedule_client", 1, 1, 1, "blocked", 1),
        ("schedule_client", 2, 2, 0, "deleted", 1),
        ("training_package", 1, 1, 2, "blocked", 2),
    ]
    rerun_df = delete_unreferenced_rows(spark, [source, target], target)
    assert rerun_df.filter("outcome = 'deleted'").isEmpty()
    warehouse = Warehouse(spark, target)
    assert rows(warehouse["refused_slot_deletes"], "child_table") == [
        ("training_session",)
    ]
    assert rows(warehouse["refused_trainer_deletes"], "child_table") == [
        ("schedule_trainer",)
    ]


def test_merges_duplicate_accounts_and_reassigns_child_records(spark, database, target):
    source = database(
        client_profile=[
            client("+471", age=20, goal=""),
            client("00471", "X", age=21, goal="Slim"),
            client("471", "Y", gender="F"),
            client("+472"),
        ],
        schedule_client=[(1, 1, "471"), (2, 1, "+471"), (3, 1, None), (4, 1, "+47 1")],
        payment=[payment(1, "00471"), payment(2, "+472")],
        review=[
            ("+471", "1"),
            ("00471", "2", None, None, NOON),
            ("471", "3", None, None, NOON),
        ],
    )
    with stop_at_commit(1, after=True):
        merge_duplicate_clients(spark, source, target)
    assert sorted(
        map(written, rows(merge_duplicate_clients(spark, source, target)))
    ) == [
        "+471|~|X|~|~|20|F|~||3|2|0|1|0|2.0",
        "+472|~|~|~|~|30|~|~|~|1|0|0|1|0|~",
    ]
    warehouse = Warehouse(spark, target)
    bookings = sorted_rows(warehouse["schedule_client"], "slot_id", "client_phone")
    assert bookings == [(1, "+471"), (2, "+471"), (3, None), (4, "+47 1")]
    assert sorted_rows(warehouse["merged_accounts"]) == [
        ("00471", "+471"),
        ("471", "+471"),
    ]
    assert sorted_rows(warehouse["removed_reviews"], "client_phone") == [
        ("+471",),
        ("471",),
    ]


def test_archiving_retains_live_row_dependencies_and_is_idempotent(
    spark, database, target
):
    source = database(
        schedule_trainer=[slot(1, "2025-01-01"), *(slot(n, OLD) for n in (2, 3, 4))],
        schedule_client=[(1, 1), (2, 3), (3, 4), (4, 99)],
        training_package=[(n, "a", 1, "1", OLD) for n in (1, 2, 3)] + [(4,)],
        training_session=[
            session(1, 1, 1, 1),
            session(2, 2, 2, 1),
            session(3, 3, 4, 2),
        ],
        payment=[
            *(payment(n, package=n, at=f"{OLD} 23:59:59") for n in (1, 2, 9)),
            *(payment(n, package=package, at=None) for n, package in ((3, 3), (4, 9))),
        ],
    )
    expected = {
        "schedule_trainer": {1: "current", 2: "held", 3: "held", 4: "archived"},
        "schedule_client": {1: "current", 2: "held", 3: "archived", 4: "current"},
        "training_package": {1: "held", 2: "archived", 3: "held", 4: "current"},
        "training_session": {1: "current", 2: "held", 3: "archived"},
        "payment": {
            1: "held",
            2: "archived",
            9: "archived",
            3: "current",
            4: "current",
        },
    }
    with stop_at_commit(1, after=True):
        archive_history(spark, source, target)
    states = sorted_rows(archive_history(spark, source, target))
    assert states == sorted(
        (name, *item) for name in expected for item in expected[name].items()
    )

    later_cutoff_df = archive_history(spark, target, target, cutoff=date(2025, 1, 2))
    assert later_cutoff_df.filter("state = 'archived'").count() == 9
    source_db = open_database(spark, source)
    warehouse = Warehouse(spark, target)
    for name in expected:
        all_rows = rows(warehouse[name]) + rows(warehouse[f"{name}_archive"])
        assert sort_tuples(all_rows) == sorted_rows(source_db[name])


@pytest.mark.parametrize("as_frames", [False, True])
def test_archiving_handles_duplicate_and_null_keys(spark, database, target, as_frames):
    source = database(
        schedule_trainer=[
            slot(1, OLD),
            slot(1, "2025-01-01"),
            slot(2, OLD),
            slot(None, OLD),
        ],
        schedule_client=[(1, 1), (2, 2), (2, 2), (None, 2), (3, None)],
        training_session=[
            session(1, 2, None, None),
            session(2, 1, 1, None),
            session(2, 1, 1, 9),
        ],
    )
    job_input = dict(open_database(spark, source)) if as_frames else source
    assert sorted_rows(archive_history(spark, job_input, target)) == [
        ("schedule_client", 1, "archived"),
        ("schedule_client", 2, "held"),
        ("schedule_client", 2, "held"),
        ("schedule_client", 3, "current"),
        ("schedule_client", None, "archived"),
        ("schedule_trainer", 1, "archived"),
        ("schedule_trainer", 1, "current"),
        ("schedule_trainer", 2, "held"),
        ("schedule_trainer", None, "archived"),
        ("training_session", 1, "current"),
        ("training_session", 2, "archived"),
        ("training_session", 2, "archived"),
    ]
    warehouse = Warehouse(spark, target)
    assert rows(warehouse["training_session"], "session_id") == [(1,)]
    assert rows(warehouse["training_session_archive"], "session_id") == [(2,), (2,)]
    assert warehouse["payment"].isEmpty() and warehouse["payment_archive"].isEmpty()
