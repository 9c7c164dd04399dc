"""Test the two first-come, first-served jobs against sequential reference implementations."""

from collections import Counter, defaultdict

import pytest

from coachlake.analytics.conflicts import resolve_booking_conflicts
from coachlake.analytics.packages import allocate_sessions_to_packages
from coachlake.definitions import build_query
from coachlake.session import TASK_ROWS
from tests.support import LARGE_SCALE_CONFIG, query, settings, sorted_rows


def allocated_one_by_one(folder):
    packages = defaultdict(list)
    usage = Counter()
    result = []
    for package in query(
        folder, "FROM training_package ORDER BY valid NULLS LAST, package_id"
    ):
        packages[package[1]].append(package)
    visits_sql = f"SELECT session_id, client_phone, day FROM ({build_query('visits')}) ORDER BY 3, 1"
    for session_id, phone, day in query(folder, visits_sql):
        allocation = (None, None)
        for package_id, _, capacity, _, valid_until in packages[phone]:
            if (valid_until is None or valid_until >= day) and usage[package_id] < (
                capacity or 0
            ):
                usage[package_id] += 1
                allocation = (package_id, usage[package_id])
                break
        result.append((session_id, phone, day, *allocation))
    return sorted(result)


def settled_one_by_one(folder):
    bookings_sql = """SELECT slot_id, schedule_id, client_phone, day
                  FROM schedule_client JOIN schedule_trainer USING (schedule_id)
                  WHERE status IN ('Pending', 'Confirmed') AND client_phone IS NOT NULL
                  ORDER BY slot_id"""
    accepted, result = {}, []
    for slot_id, schedule_id, phone, day in query(folder, bookings_sql):
        conflict_keys = [schedule_id, (phone, day)]
        blocked_by = min(
            (accepted[key] for key in conflict_keys if key in accepted), default=None
        )
        if blocked_by is None:
            accepted |= dict.fromkeys(conflict_keys, slot_id)
        result.append((slot_id, schedule_id, phone, blocked_by is None, blocked_by))
    return result


@pytest.mark.parametrize(
    ("job", "one_by_one"),
    [
        (allocate_sessions_to_packages, allocated_one_by_one),
        (resolve_booking_conflicts, settled_one_by_one),
    ],
)
def test_matches_sequential_reference(spark, business, odd, job, one_by_one):
    assert sorted_rows(job(spark, business)) == one_by_one(business)
    with settings(spark, LARGE_SCALE_CONFIG):
        assert sorted_rows(job(spark, odd)) == one_by_one(odd)


def test_resolves_conflict_chain_exceeding_task_row_limit(spark, database):
    day = "2026-01-05"
    source = database(
        schedule_trainer=[(n, 1, day, day, day) for n in range(150)],
        schedule_client=[
            (n, n // 2, f"client{(n + 1) // 2}", "Pending") for n in range(300)
        ],
    )
    with settings(spark, {TASK_ROWS: "101"}):
        actual = sorted_rows(resolve_booking_conflicts(spark, source))
    assert actual == settled_one_by_one(source)
    assert [is_accepted for _, _, _, is_accepted, _ in actual] == [True, False] * 150
