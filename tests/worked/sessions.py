"""Test cases for slots, bookings and sessions."""

from tests.worked.notation import (
    DAY,
    case,
    client,
    payment,
    session,
    slot,
    make_visit_tables,
)

CASES = {}

CASES["session_facts"] = case(
    schedule_trainer=[slot(1, trainer=7), slot(2, trainer=8)],
    schedule_client=[(1, 2, "a"), (2, 1, None)],
    training_package=[
        (1, "owner", 8, "100.20"),
        (2, "owner", 0, "50"),
        (3, "owner", -8, "100.20"),
    ],
    training_session=[
        (1, 1, 1, 1, "45.5", "Yoga", "Cancelled"),
        session(2, 2, 1, 2),
        session(3, 1, 2, 3),
        session(4, 9, 1, 1),
        session(5, 1, 9, 1),
        session(6, 1, 1, None),
    ],
    expected="""
        1|Yoga|Cancelled|45.50|7|a|100.20|8|12.53
        2|~|Completed|~|7|~|50.00|0|~
        3|~|Completed|~|8|a|100.20|-8|-12.53""",
)

CASES["session_locations"] = case(
    schedule_trainer=[
        slot(n, "2024-02-29", location=location)
        for n, location in enumerate(
            ["Outdoor GYM", "Homestead outdoors", "OutDoors", "Pool", None]
        )
    ],
    training_session=[
        *(session(n, slot=n, status="Planned") for n in range(5)),
        session(5, slot=0, status="Cancelled"),
        session(6, slot=9),
    ],
    expected="""
        0|Outdoor GYM|Planned|2024-02-01|Gym
        1|Homestead outdoors|Planned|2024-02-01|Online
        2|OutDoors|Planned|2024-02-01|Outdoor
        3|Pool|Planned|2024-02-01|Other
        4|~|Planned|2024-02-01|Other""",
)

CASES["session_reminders"] = case(
    client_profile=[client("a", first_name_client="Ada"), client("b")],
    schedule_trainer=[
        slot(1, "2025-12-31"),
        slot(2, "2026-01-01"),
        slot(3, "2026-01-03", "07:00"),
    ],
    schedule_client=[
        (1, 1, "a", None),
        (2, 1, "b", "Cancelled"),
        (3, 1, "b"),
        (4, 1, "unknown"),
    ],
    training_session=[
        session(n, booking_id, slot_id, status="Planned")
        for n, (booking_id, slot_id) in enumerate(
            [(1, 1), (1, 3), (1, 2), (1, 2), (2, 2), (3, 3), (4, 2)]
        )
    ],
    expected="""
        a|Ada|2|~|2026-01-01|2026-01-01 09:00|~|1|0|3
        b|~|5|~|2026-01-03|2026-01-03 07:00|~|1|2|1""",
)

CASES["session_consistency_audit"] = case(
    schedule_trainer=[slot(1), slot(2, "2025-03-04")],
    schedule_client=[
        (1, 1, "a", "Confirmed"),
        (2, 1, "b", "Cancelled"),
        (3, None, None),
    ],
    training_package=[(1, "a", 1, "1", DAY)],
    training_session=[
        session(1, 1, 1, 1),
        session(2, 2, 2, 1),
        session(3, 3, 1, 1),
        *(session(n, 9) for n in (4, 5)),
        *(session(n, None) for n in (6, 7)),
    ],
    expected="""
        2|slot_mismatch
        2|foreign_package
        2|expired_package
        2|cancelled_booking
        5|repeated_booking""",
)

CASES["next_open_slot"] = case(
    schedule_trainer=[
        slot(1),
        slot(2),
        slot(3, start="10:00", finish="10:00"),
        slot(4, start="11:00", finish="12:00", available=None),
        slot(5, start="12:00", finish="13:00"),
        *(slot(n, "2025-09-01") for n in (6, 7)),
        slot(8, start="09:30", trainer=2),
    ],
    schedule_client=[
        (1, 1, "a", "Cancelled"),
        (2, 5, "b", "Pending"),
        (3, 6, None, "Cancelled"),
        (4, 99, "a", "Cancelled"),
    ],
    expected="""
        1|a|1|6|2025-09-01 09:00
        3|~|1|~|~""",
)

CASES["booking_funnel"] = case(
    schedule_trainer=[slot(1)],
    schedule_client=[
        *((n, 1, "a", "Confirmed") for n in (1, 2, 3, 4)),
        (5, 1, "a", "Cancelled"),
        (6, 1, "a", None),
        (7, 9, "a", "Confirmed"),
    ],
    training_session=[
        *(session(n, 1, package=1) for n in (1, 2)),
        session(3, 2, package=2),
        session(4, 2, package=1, status="Planned"),
        session(5, 3, status="Cancelled"),
        session(6, 5, package=1),
    ],
    payment=[payment(1, "z"), payment(2), payment(3, package=2, status="Failed")],
    expected="1|2025-03-01|6|1|4|3|2|1",
)

CASES["slot_overlaps"] = case(
    schedule_trainer=[
        slot(1),
        slot(2),
        slot(3, start="10:00", finish="11:00"),
        slot(4, start="09:30", finish="09:30"),
        slot(5, trainer=2),
        (6, 1, "2025-03-02", "2025-03-02 23:00", f"{DAY} 09:01"),
    ],
    expected="""
        1|1|2025-03-03 09:00|2025-03-03 10:00|2
        2|1|2025-03-03 09:00|2025-03-03 10:00|2
        6|1|2025-03-02 23:00|2025-03-03 09:01|2""",
)

CASES["trainer_utilization"] = case(
    schedule_trainer=[
        slot(1, finish="11:00"),
        slot(2, start="09:30", finish="10:00"),
        slot(3, start="10:30", finish="13:00"),
        slot(4, start="15:00", finish="14:00"),
        slot(5, "2025-04-01"),
    ],
    schedule_client=[
        *((n, slot_id, "a", "Confirmed") for n, slot_id in enumerate([2, 2, 3, 4])),
        (9, 1, "a", "Pending"),
    ],
    expected="""
        1|2025-03-01|3|2|240|180|0.75
        1|2025-04-01|1|0|60|0|0""",
)

CASES["location_peak_load"] = case(
    schedule_trainer=[
        slot(1, location="Gym"),
        slot(2, start="10:00", finish="11:00", location="Gym"),
        slot(3, start="12:00", finish="13:00", location="Gym"),
        slot(4, location="gym"),
        slot(5),
    ],
    training_session=[
        *(session(n, slot=slot_id) for n, slot_id in enumerate([1, 2, 2, 3, 3, 4, 5])),
        session(9, slot=1, status="Cancelled"),
    ],
    expected="""
        Gym|2025-03-01|5|2|2025-03-03 10:00
        gym|2025-03-01|1|1|2025-03-03 09:00""",
)

# With 2000 sessions, a count of 2 exactly meets the 0.1% frequency threshold and 1 falls below it.
CASES["approx_popular_offers"] = case(
    schedule_trainer=[slot(1, location="Gym"), slot(2)],
    training_session=[
        *(session(n, slot=1, kind="Yoga") for n in range(1997)),
        *(
            session(-n, slot=1, kind=kind)
            for n, kind in enumerate(["Box", "Box", "yoga", None], 1)
        ),
        session(5000, slot=2, kind="Box"),
        session(5001, slot=1, kind="Box", status="Cancelled"),
    ],
    expected="""
        Gym|Yoga|1997|2000
        Gym|Box|2|2000""",
)

CASES["cohort_retention"] = case(
    **make_visit_tables(
        *((phone, "2024-12-31") for phone in "aabc"),
        ("a", "2025-01-01"),
        *((phone, "2025-03-15") for phone in "ab"),
        ("c", "2024-11-01", "Cancelled"),
        (None, "2024-12-01"),
    ),
    expected="""
        2024-12-01|0|3|3|100.00
        2024-12-01|1|1|3|33.33
        2024-12-01|3|2|3|66.67""",
)

# 29 December 2024 and 5 January 2025 are Sundays.
CASES["training_streaks"] = case(
    **make_visit_tables(
        *(
            ("a", day)
            for day in ("2024-12-29", "2024-12-30", "2025-01-05", "2025-01-20")
        ),
        ("a", "2025-01-08", "Planned"),
    ),
    expected="""
        a|2024-12-23|2024-12-30|2|3|~
        a|2025-01-20|2025-01-20|1|1|2""",
)
