"""Tests comparing set-based replay with serial execution of the statements in plain Python."""

from pyspark.sql import functions as F

from coachlake import Warehouse, open_database
from coachlake.maintenance.batches import conform_to_schema
from coachlake.maintenance.replay import replay_all_requests
from coachlake.maintenance.touched import select_affected_rows
from coachlake.model import TABLES
from coachlake.quality.requests import with_payload_fields
from tests.serial import SerialDatabase
from tests.support import sort_tuples, make_request, rows, sorted_rows


def assert_replays_like_serial(spark, source, target) -> dict[int, str]:
    outcomes = dict(
        rows(replay_all_requests(spark, source, target), "request_id", "outcome")
    )
    serial_db = SerialDatabase(source)
    warehouse = Warehouse(spark, target)
    assert outcomes == serial_db.outcomes
    for name, table in serial_db.tables.items():
        expected = sort_tuples(tuple(row.values()) for row in table.values())
        assert sorted_rows(warehouse[name]) == expected
    return outcomes


def test_edge_case_requests_match_serial_execution(spark, odd, target):
    outcomes = set(assert_replays_like_serial(spark, odd, target).values())
    assert {
        "applied",
        "no_row",
        "duplicate",
        "no_parent",
        "blocked",
        "batch_rejected",
    } <= outcomes


def test_earlier_writes_are_visible_to_later_statements(
    spark, database, target, either_path
):
    start = "2026-01-05 09:00:00"
    slot = {"day": "2026-01-05", "start_at": start, "finish_at": start}
    post = {"title": "Tips", "date_news": "2026-01-01 08:00:00"}
    statements = [
        ("blocked", "delete", "schedule_trainer", {"schedule_id": 1}),
        ("applied", "update", "training_session", {"session_id": 1, "slot_id": 2}),
        ("blocked", "delete", "client_profile", {"client_phone": "a"}),
        ("applied", "delete", "schedule_trainer", {"schedule_id": 1}),
        ("no_row", "update", "schedule_client", {"slot_id": 1, "schedule_id": 2}),
        ("no_parent", "insert", "training_session", {"slot_id": 1}),
        ("blocked", "delete", "schedule_trainer", {"schedule_id": 2}),
        ("applied", "delete", "client_profile", {"client_phone": "a"}),
        ("applied", "insert", "trainer", {}),
        (
            "applied",
            "insert",
            "client_profile",
            {"client_phone": "a", "trainer_id": 2, "age": "9"},
        ),
        ("applied", "delete", "trainer", {"trainer_id": 2}),
        ("no_parent", "insert", "schedule_trainer", {"trainer_id": 2, **slot}),
        ("applied", "insert", "news", {"trainer_id": 1, **post}),
        ("duplicate", "insert", "news", {"trainer_id": 1, **post}),
        ("applied", "update", "news", {"news_id": 1, "title": None}),
        ("applied", "insert", "news", {"trainer_id": 1, **post}),
        ("duplicate", "update", "news", {"news_id": 1, "title": "Tips"}),
    ]
    source = database(
        trainer=[(1,)],
        client_profile=[
            {"phone": "a", "age": 30, "goal": "old goal"},
            {"phone": "b", "age": 30},
        ],
        schedule_trainer=[{"schedule_id": n, "trainer_id": 1, **slot} for n in (1, 2)],
        schedule_client=[(1, 1, "a"), (2, 2, "b")],
        training_session=[(1, 1)],
        write_request=[
            make_request(n, op, table, **values)
            for n, (_, op, table, values) in enumerate(statements)
        ],
    )
    outcomes = assert_replays_like_serial(spark, source, target)
    assert [outcomes[n] for n in range(len(statements))] == [
        outcome for outcome, *_ in statements
    ]
    reinserted_df = Warehouse(spark, target)["client_profile"].filter("phone = 'a'")
    assert rows(reinserted_df, "age", "goal", "trainer_id") == [(9, None, None)]


def test_long_dependency_chains_converge_in_few_passes(spark, database, target, caplog):
    # Post 0 keeps its title, so the first 200 updates fail in a chain of unique key conflicts.
    # The remaining updates compete for unused titles so that every other one succeeds.
    updates = [(n, f"T{n - 1}") for n in range(1, 201)]
    updates += [(300 + (n + 1) // 2, f"free {n // 2}") for n in range(200)]
    source = database(
        trainer=[(1,)],
        news=[(n, 1, f"T{n}", None, "2026-01-01") for n in range(401)],
        write_request=[
            make_request(n, "update", "news", news_id=news_id, title=title)
            for n, (news_id, title) in enumerate(updates)
        ],
    )
    with caplog.at_level("INFO", "coachlake.maintenance.decisions"):
        outcomes = assert_replays_like_serial(spark, source, target)
    expected = ["duplicate"] * 200 + ["applied", "duplicate"] * 100
    assert [outcomes[n] for n in range(400)] == expected
    assert caplog.text.count("a pass revised") <= 3


def test_selects_only_rows_that_can_affect_request_outcomes(spark, database):
    day = "2026-01-05"
    source = database(
        trainer=[(1,), (2,)],
        schedule_trainer=[(n, 2, day, day, day) for n in (1, 2)],
        schedule_client=[(1, 1), (2, 2)],
        training_session=[(1, 1), (2, 2)],
        news=[
            (1, 2, "A", None, day),
            (2, 2, "B", None, day),
            (3, 2, "B", None, "2020-01-01"),
        ],
        write_request=[
            make_request(1, "delete", "schedule_trainer", schedule_id=1),
            make_request(2, "update", "news", news_id=1, trainer_id=1),
        ],
    )
    db = open_database(spark, source)
    affected_dfs = select_affected_rows(db, with_payload_fields(db["write_request"]))
    ids_by_table = {
        name: [row[0] for row in sorted_rows(df)] for name, df in affected_dfs.items()
    }
    single_match_tables = [
        "trainer",
        "schedule_trainer",
        "schedule_client",
        "training_session",
    ]
    expected = dict.fromkeys(single_match_tables, [1])
    assert {name: ids for name, ids in ids_by_table.items() if ids} == expected | {
        "news": [1, 2]
    }


def test_unaffected_rows_are_not_shuffled(spark, database, target, as_if_large):
    def get_shuffle_write_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty(60_000)
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    day, num_rows = "2026-01-05", 1_000_000
    source_dir = database(
        schedule_trainer=[(1, 1, day, day, day)],
        write_request=[
            make_request(1, "delete", "schedule_trainer", schedule_id=1),
            make_request(2, "update", "schedule_client", slot_id=2, status="Confirmed"),
        ],
    )
    bookings_df = (
        spark.range(num_rows)
        .toDF("slot_id")
        .withColumn("schedule_id", F.col("slot_id"))
    )
    source = [
        source_dir,
        {"schedule_client": conform_to_schema(bookings_df, TABLES["schedule_client"])},
    ]
    bytes_before = get_shuffle_write_bytes()
    outcomes = rows(replay_all_requests(spark, source, target), "outcome")
    assert get_shuffle_write_bytes() - bytes_before < num_rows
    written_df = Warehouse(spark, target)["schedule_client"]
    assert outcomes == [("applied",)] * 2 and written_df.count() == num_rows - 1
    updated_df = written_df.filter("status IS DISTINCT FROM 'Pending'")
    assert rows(updated_df, "slot_id", "status") == [(2, "Confirmed")]
