"""Streams give the same tables however their input is cut, ordered and interrupted."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coachlake import Warehouse
from coachlake.model import CORE_TABLES
from coachlake.streaming.payments import (
    stream_daily_revenue,
    stream_payment_bursts,
    stream_payment_cadence,
)
from coachlake.streaming.requests import (
    stream_booking_status_history,
    stream_request_intake,
)
from coachlake.streaming.runner import Pace
from tests.support import (
    arrow_table,
    assert_matches_definition,
    make_request,
    rows,
    sorted_rows,
    stop_at_commit,
)

STREAMS = {
    stream_daily_revenue: "payment",
    stream_payment_cadence: "payment",
    stream_payment_bursts: "payment",
    stream_request_intake: "write_request",
    stream_booking_status_history: "write_request",
}


def write_input_file(inbox: Path, table: str, content) -> None:
    folder = inbox / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(content, folder / f"part{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_files_and_stops_on_either_side_of_a_commit(
    spark, odd, tmp_path, target, job
):
    table, inbox = STREAMS[job], tmp_path / "inbox"
    content = pq.read_table(f"{odd}/{table}.parquet")
    order = random.Random(1).sample(range(len(content)), len(content))

    def run():
        return job(spark, [odd, inbox], target, pace=Pace(max_files=1))

    for part in range(2):
        write_input_file(inbox, table, content.take(order[part::3]))
    with stop_at_commit(2, after=True):
        run()
    with stop_at_commit(1):
        run()
    write_input_file(inbox, table, content.take(order[2::3]))
    assert_matches_definition(run(), job.__name__, odd)


def test_a_late_failure_joins_two_bursts_into_one_alert(spark, tmp_path, target):
    def alerts_after(*times):
        failures = [
            (
                int(at.replace(":", "")),
                "a",
                int(at[:2]),
                None,
                f"2026-01-01 {at}",
                None,
                "Failed",
            )
            for at in times
        ]
        write_input_file(tmp_path, "payment", arrow_table("payment", failures))
        return rows(
            stream_payment_bursts(spark, tmp_path, target), "failures", "packages"
        )

    assert alerts_after("10:00", "10:01", "10:02", "11:02", "11:03", "11:04") == [
        (3, 1),
        (3, 1),
    ]
    assert alerts_after("10:32") == [(7, 2)]
    assert alerts_after() == [(7, 2)]


def make_failed_payment(number, phone, at):
    return number, phone, 1, None, at, None, "Failed"


def test_a_burst_that_lasts_for_days_grows_at_either_end(spark, tmp_path, target):
    def alerts_after(steps):
        start = datetime(2026, 1, 2)
        failures = [
            make_failed_payment(n, "a", str(start + timedelta(minutes=30 * n)))
            for n in steps
        ]
        write_input_file(tmp_path, "payment", arrow_table("payment", failures))
        return rows(
            stream_payment_bursts(spark, tmp_path, target), "first_at", "failures"
        )

    assert alerts_after([-3, -2, *range(200)]) == [(datetime(2026, 1, 2), 200)]
    assert alerts_after([200]) == [(datetime(2026, 1, 2), 201)]
    assert alerts_after([-1]) == [(datetime(2026, 1, 1, 22, 30), 204)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_payment_cadence, "payment_cadence"),
        (stream_payment_bursts, "payment_burst"),
    ],
)
def test_one_new_payment_writes_next_to_nothing(spark, tmp_path, target, job, table):
    days = [str(date(2024, 1, 1) + timedelta(days=n // 3)) for n in range(900)]
    history = [
        make_failed_payment(n, f"client{n // 3}" if n < 450 else "hot", at)
        for n, at in enumerate(days)
    ]
    for batch in (history, [make_failed_payment(900, "hot", days[600])]):
        write_input_file(tmp_path, "payment", arrow_table("payment", batch))
        result = job(spark, tmp_path, target)
    assert (
        result.count() > 150
        and Warehouse(spark, target).last_appended(table).count() <= 2
    )


def test_one_late_update_redoes_only_the_versions_after_it(
    spark, database, tmp_path, target
):
    def update(number, minute, status):
        at = str(datetime(2026, 1, 1) + timedelta(minutes=minute))
        return make_request(
            number, "update", "schedule_client", slot_id=1, issued_at=at, status=status
        )

    source = [
        database(schedule_client=[(1, None, None, "Pending")]),
        tmp_path / "inbox",
    ]
    for batch in (
        [update(n, n, f"step {n}") for n in range(300)],
        [update(300, 297.5, "late")],
    ):
        write_input_file(
            source[1], "write_request", arrow_table("write_request", batch)
        )
        history = stream_booking_status_history(spark, source, target)
    assert sorted_rows(history, "version", "status")[-4:] == [
        (298, "step 297"),
        (299, "late"),
        (300, "step 298"),
        (301, "step 299"),
    ]
    assert Warehouse(spark, target).last_appended("booking_status_history").count() == 7


def test_requests_are_routed_by_table(spark, database, target):
    requests = [
        make_request(1, "insert", "trainer"),
        make_request(2, "delete", "payment", payment_id=404, payload=None),
        make_request(3, "delete", "payment"),
        make_request(4, "insert", "../locker"),
    ]
    stream_request_intake(spark, database(write_request=requests * 2), target)
    warehouse = Warehouse(spark, target)
    routed = {
        name: sorted(rows(warehouse[name], "request_id", "outcome"))
        for name in warehouse
        if warehouse.paths(name)
    }
    assert len(warehouse) == len(CORE_TABLES) + 1
    assert routed == {
        "accepted_trainer": [(1, "accepted")],
        "accepted_payment": [(2, "accepted")],
        "quarantined_request": [(3, "missing_value"), (4, "unknown")],
    }
