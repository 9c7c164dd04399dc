"""Test cases for payments, packages and revenue."""

from tests.worked.notation import DAY, case, client, payment, session, slot

CASES = {}

CASES["priced_payments"] = case(
    training_package=[(1, "z", 1, "100.10"), (2, "z", 1, None)],
    discount=[(1, "", "15", None, "2001-01-01"), (2, "", None), (3, "", "120")],
    payment=[
        payment(1, discount=1),
        payment(2, None, discount=2),
        payment(3, discount=9),
        payment(4, package=2, discount=1),
        payment(5, package=9),
        payment(6, status="completed"),
        payment(7, discount=3),
    ],
    expected="""
        1|a|100.10|15.02|85.09
        2|~|100.10|0.00|100.10
        3|a|100.10|0.00|100.10
        4|a|~|~|~
        7|a|100.10|120.12|-20.02""",
)

# Revenue for country X grows from 0.01 to 100 times the maximum price, so the growth percentage
# scaled by 1000 overflows a signed 64-bit integer.
CASES["monthly_revenue"] = case(
    client_profile=[client("a", "X"), client("b"), client("c")],
    training_package=[
        (1, "a", 1, "0.01"),
        (2, "a", 1, "9999999999.99"),
        (3, "a", 1, "30"),
        (4,),
    ],
    payment=[
        payment(1, at="2025-01-31 23:59:59"),
        *(payment(100 + n, package=2, at="2025-02-01") for n in range(100)),
        *(payment(n, phone, 3, "2024-12-05") for n, phone in enumerate("bbc", 2)),
        payment(5, "b", 3, "2025-01-05"),
        payment(6, "b", 4, "2025-03-05"),
        payment(7, "b", 3, "2025-04-05"),
        payment(8, "b", 3, None),
        payment(9, "unknown", 3),
    ],
    expected="""
        X|2025-01-01|1|1|0.01|0.01|~
        X|2025-02-01|100|1|999999999999.00|999999999999.01|9999999999989900.00
        ~|2024-12-01|3|2|90.00|90.00|~
        ~|2025-01-01|1|1|30.00|120.00|-66.67
        ~|2025-03-01|1|1|0.00|120.00|~
        ~|2025-04-01|1|1|30.00|150.00|~""",
)

CASES["deferred_revenue"] = case(
    training_package=[(1, "a", 3, "100"), (2, "a", 0, "50")],
    discount=[(1, "", "10")],
    payment=[payment(1, at="2025-03-09", discount=1), payment(2, at=None)],
    schedule_trainer=[
        slot(1, "2025-01-20"),
        slot(2, "2025-03-01"),
        slot(3, "2025-05-01"),
    ],
    schedule_client=[(1, 3)],
    training_session=[
        *(session(n, 1, 1, 1) for n in (1, 2)),
        session(3, 1, 2, 1),
        session(4, 1, 3, 2),
        session(5, 9, 2, 1),
        session(6, 1, 2, 1, "Planned"),
    ],
    expected="""
        2025-01-01|0.00|66.66|-66.66
        2025-03-01|90.00|33.33|-9.99
        2025-05-01|0.00|0.00|-9.99""",
)

CASES["promotion_performance"] = case(
    discount=[
        (1, "Spring", "15", "2025-03-01", "2025-03-31"),
        (2, "Unused", "5"),
        (3, "Blank"),
    ],
    training_package=[(1, "a", 1, "100.10"), (2,)],
    payment=[
        payment(1, at="2025-03-31 23:59:59", discount=1),
        payment(2, at="2025-04-01", discount=1),
        payment(3, None, at=None, discount=1),
        payment(4, "b", 2, "2025-02-28", discount=1),
        payment(5, discount=1, status="Failed"),
        payment(6, discount=3),
    ],
    expected="""
        1|Spring|4|2|300.30|45.06|2|15.02
        2|Unused|0|0|0.00|0.00|0|0.00
        3|Blank|1|1|100.10|0.00|0|0.00""",
)

CASES["top_clients_by_country"] = case(
    client_profile=[
        *(client(phone, "X") for phone in "abcdefghijZ"),
        client("n"),
        client("idle"),
    ],
    training_package=[(1, "a", 1, "10"), (2,)],
    payment=[
        *(payment(n, phone) for n, phone in enumerate("abcdefghijZj")),
        payment(20, "n", 2),
    ],
    expected="X|1|j|20.00|16.67\n~|1|n|0.00|~\n"
    + "\n".join(
        f"X|{rank}|{phone}|10.00|8.33" for rank, phone in enumerate("Zabcdefgh", 2)
    ),
)

CASES["best_valid_discount"] = case(
    discount=[
        (1, "", "20", "2025-03-01", "2025-03-10"),
        (2, "", "20", "2025-03-10", None),
        (3, "", "90", "2025-03-20", "2025-03-01"),
        (4, "", None, None, None),
    ],
    payment=[
        payment(1, at="2025-03-10 23:00", status="Failed"),
        payment(2, at="2025-03-11", discount=1),
        payment(3, at="2025-02-28", discount=3),
        payment(4, at=None, discount=4),
    ],
    expected="""
        1|0.00|1|20.00|True
        2|20.00|2|20.00|False
        3|90.00|~|~|False
        4|0.00|~|~|False""",
)

CASES["failed_payment_recovery"] = case(
    payment=[
        payment(9, at=f"{DAY} 09:59:59", status="Failed"),
        payment(1, at=f"{DAY} 10:00", status="Pending"),
        payment(2, at=f"{DAY} 10:00", status="Failed"),
        payment(3, at=f"{DAY} 10:00"),
        payment(4, at=f"{DAY} 10:00", status="Failed"),
        payment(5, package=2, at=f"{DAY} 11:00"),
        payment(6, at=None, status="Failed"),
    ],
    expected="""
        9|a|1|3|1000000|2
        2|a|1|3|0|0
        4|a|1|~|~|~""",
)

CASES["payment_outcome_cube"] = case(
    client_profile=[client("a", "X")],
    payment=[
        payment(1, status="Failed"),
        payment(2),
        payment(3, None, status="Refunded"),
    ],
    expected="""
        0|X|~|2025-03-01|2|1|0|1|1|50.00
        1|X|~|~|2|1|0|1|1|50.00
        2|X|~|2025-03-01|2|1|0|1|1|50.00
        3|X|~|~|2|1|0|1|1|50.00
        0|~|~|2025-03-01|1|0|0|0|0|0.00
        1|~|~|~|1|0|0|0|0|0.00
        2|~|~|2025-03-01|1|0|0|0|0|0.00
        3|~|~|~|1|0|0|0|0|0.00
        4|~|~|2025-03-01|3|1|0|1|1|33.33
        5|~|~|~|3|1|0|1|1|33.33
        6|~|~|2025-03-01|3|1|0|1|1|33.33
        7|~|~|~|3|1|0|1|1|33.33""",
)

CASES["package_balances"] = case(
    training_package=[
        (1, "a", 3, "100", "2026-01-01"),
        (2, "a", -2, "50", "2025-12-31"),
        (3, "b", 1),
    ],
    training_session=[
        session(1, package=1),
        session(2, package=1, status="Planned"),
        session(3, package=1, status="Cancelled"),
        session(4, package=2),
    ],
    expected="""
        1|a|1|1|2|0|66.66|False
        2|a|1|0|0|1|~|True
        3|b|0|0|1|0|~|False""",
)

CASES["package_payment_reconciliation"] = case(
    training_package=[
        (1, "a", 1, "100"),
        (2, "a"),
        (3, "b", 1, "5"),
        (4, None, 1, "5"),
    ],
    discount=[(1, "", "10"), (2, "", "50")],
    payment=[
        payment(1, at=None),
        payment(2, "b", discount=1),
        payment(3, discount=2),
        payment(4, package=2),
        payment(5, package=3, status="Failed"),
    ],
    training_session=[session(1, package=3), session(2, package=4, status="Planned")],
    expected="""
        1|a|3|240.00|150.00|0|paid_repeatedly
        2|a|1|0.00|0.00|0|paid
        3|b|0|0.00|0.00|1|used_unpaid
        4|~|0|0.00|0.00|0|unpaid""",
)

# With three payers, ranking above one scores 1 + 5 // 3 = 2, and above two 1 + 10 // 3 = 4.
CASES["client_value_scores"] = case(
    training_package=[(1, "a", 1, "10"), (2,)],
    payment=[
        payment(1, at="2025-01-01"),
        payment(2, at="2025-01-02"),
        payment(3, "b", at="2025-02-01 08:00"),
        payment(4, "c", 2, "2025-02-01 20:00"),
        payment(5, None),
        payment(6, "d", at=None),
    ],
    expected="""
        a|2025-01-02|2|20.00|1|4|4
        b|2025-02-01|1|10.00|2|1|2
        c|2025-02-01|1|0.00|2|1|1""",
)

CASES["trainer_scorecard"] = case(
    trainer=[(1,), (2,), (3,)],
    client_profile=[client(phone, trainer_id=1) for phone in "abc"],
    review=[("a", "4.5"), ("b", "1"), ("c", "5.1")],
    schedule_trainer=[slot(1), slot(2, trainer=2), slot(3, trainer=9)],
    schedule_client=[(1, 3)],
    news=[(1, 2), (2, 2)],
    training_package=[(1, "a", 3, "100"), (2, "a", 0, "9")],
    training_session=[
        *(session(n, 1, n, 1) for n in (1, 2, 3)),
        session(4, 1, 2, 2),
        session(5, 9, 1, 1),
        session(6, 1, 3, 1),
    ],
    expected="""
        1|3|1|0|1|33.33|2|2.75|1
        2|0|1|2|2|33.33|0|~|1
        3|0|0|0|0|0.00|0|~|3""",
)
