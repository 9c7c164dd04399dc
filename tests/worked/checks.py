"""Test cases for data quality checks, including intentionally invalid stored rows and requests."""

from tests.support import make_request
from tests.worked.notation import DAY, case, client, payment, session, slot

CASES = {}
NOON = f"{DAY} 12:00:00"

CASES["check_primary_keys"] = case(
    client_profile=[client("a"), client("b")],
    write_request=[
        make_request(1, "insert", "client_profile", client_phone="a", payload="{"),
        *[make_request(2, "insert", "client_profile", client_phone="A")] * 2,
        make_request(3, "update", "client_profile", client_phone="b"),
        make_request(4, "insert", "review"),
        *(make_request(n, "insert", "review", client_phone="") for n in (5, 6)),
    ],
    expected="""
        client_profile|a|2|1
        review|~|1|0
        review||2|0""",
)

CASES["check_unique_news"] = case(
    news=[
        (1, 1, "", None, NOON),
        (2, 1, "", None, f"{NOON}.000001"),
        (3, 1, None, None, NOON),
    ],
    write_request=[
        *[make_request(1, "insert", "news", trainer_id=1, title="", date_news=NOON)]
        * 2,
        make_request(2, "insert", "news", trainer_id=1, title=None, date_news=NOON),
        make_request(3, "update", "news", trainer_id=1, title="", date_news=NOON),
        *(
            make_request(n, "insert", "news", trainer_id=1, title="T", date_news=DAY)
            for n in (4, 5)
        ),
    ],
    expected="1||2025-03-03 12:00|2|1",
)

CASES["check_not_null"] = case(
    write_request=[
        *[make_request(1, "insert", "client_profile", age=None)] * 2,
        make_request(2, "update", "schedule_trainer", day=None, start_at=""),
        make_request(3, "insert", "review", payload="cut off"),
        make_request(4, "insert", "client_profile", client_phone="a", age="old"),
    ],
    expected="""
        1|client_profile|phone|omitted
        1|client_profile|age|null
        2|schedule_trainer|day|null""",
)

CASES["check_foreign_keys"] = case(
    country=[("Norway", "+47")],
    client_profile=[client("a", "Atlantis", trainer_id=7)],
    progress=[(1, "a"), (2, "A"), (3, "A"), (4, None)],
    write_request=[
        *[make_request(1, "insert", "progress", client_phone="A", payload=None)] * 2,
        make_request(2, "insert", "client_profile", client_phone="A"),
        make_request(3, "update", "payment", package_id=5, trainer_id=8),
        make_request(4, "delete", "payment", package_id=6),
    ],
    expected="""
        client_profile|trainer_id|7|1|0
        progress|client_phone|A|2|1
        payment|package_id|5|0|1""",
)

CASES["check_value_types"] = case(
    write_request=[
        *[
            make_request(
                1,
                "insert",
                "training_package",
                price_package="12,5",
                valid="2026-02-30",
            )
        ]
        * 2,
        make_request(
            2, "update", "training_session", duration="47.125", age="x", status=""
        ),
        make_request(
            3, "update", "progress", weight_client="999.995", date_progress=None
        ),
        make_request(4, "insert", "client_profile", age="32768"),
        make_request(5, "insert", "trainer", payload=None),
        make_request(6, "delete", "trainer", payload="{"),
    ],
    expected="""
        1|training_package|price_package|12,5
        1|training_package|valid|2026-02-30
        3|progress|weight_client|999.995
        4|client_profile|age|32768
        5|trainer|payload|~""",
)

CASES["check_write_rights"] = case(
    write_request=[
        make_request(1, "delete", "payment"),
        make_request(2, "insert", "review", actor_role="client"),
        *[make_request(3, "update", "review", actor_role="client")] * 2,
        make_request(4, "delete", "news", actor_role="trainer"),
        make_request(5, "insert", "news", actor_role="Admin"),
        make_request(6, "insert", "country", actor_role=None),
    ],
    expected="""
        3|client|update|review|not_granted
        4|trainer|delete|news|not_granted
        5|Admin|insert|news|unknown_role
        6|~|insert|country|unknown_request""",
)

CASES["check_value_ranges"] = case(
    client_profile=[client("a", age=120), client("b", age=121)],
    review=[("a", "5"), ("b", "0.9"), ("c", None)],
    schedule_trainer=[
        slot(1, finish="09:00"),
        (2, 1, "2025-03-02", NOON, "2025-03-04 12:00:01"),
    ],
    discount=[(1, "", "100", DAY, DAY), (2, "", "-1", DAY, "2025-03-02")],
    expected="""
        client_profile|b|impossible_age
        review|b|impossible_rating
        schedule_trainer|1|no_length
        schedule_trainer|2|longer_than_a_day
        schedule_trainer|2|starts_on_another_day
        discount|2|impossible_percent
        discount|2|reversed_period""",
)

CASES["check_double_entries"] = case(
    payment=[
        *map(payment, (5, 3, 8)),
        payment(9, method=""),
        *(payment(n, at=None) for n in (1, 2)),
    ],
    schedule_trainer=[slot(1), slot(2), slot(3, trainer=2)],
    expected="""
        payment|5|3
        payment|8|3
        schedule_trainer|2|1""",
)

CASES["check_spellings"] = case(
    payment=[
        payment(n, method=method)
        for n, method in enumerate(["card", "card", "Card ", "Cash"])
    ],
    schedule_client=[
        (1, 1, "a", "pending"),
        (2, 1, "a", "Pending"),
        (3, 1, "a", "completed"),
    ],
    expected="""
        payment|method|Card |card|1
        schedule_client|status|pending|Pending|1""",
)

CASES["audit_bulk_load"] = case(
    country=[("X", "+1"), ("X", "+1")],
    trainer=[(1,)],
    client_profile=[client("a"), client("b", "Stored already")],
    news=[(1, 1, "Tips", None, NOON)],
    bulk_load=[
        {"table_name": "client_profile", **client("a", "X")},
        {"table_name": "client_profile", **client(None, "x")},
        *[{"table_name": "news", "news_id": 2, "trainer_id": 5, "phone": "b"}] * 2,
        {
            "table_name": "news",
            "news_id": 3,
            "trainer_id": 1,
            "title": "Tips",
            "date_news": NOON,
        },
        {"table_name": "News", "news_id": 1},
    ],
    expected="""
        client_profile|primary_key|a|2
        client_profile|not_null:phone|~|1
        client_profile|foreign_key:country_name|x|1
        news|primary_key|2|2
        news|foreign_key:trainer_id|5|2
        news|unique|1|Tips|2025-03-03 12:00:00|2""",
)

CASES["apply_defaults"] = case(
    write_request=[
        *[make_request(1, "insert", "schedule_client", Status="Confirmed")] * 2,
        make_request(2, "insert", "training_session", status=None),
        make_request(3, "insert", "schedule_trainer", is_available="maybe"),
        make_request(4, "insert", "schedule_trainer"),
        make_request(5, "update", "schedule_client"),
        make_request(6, "insert", "schedule_client", payload="{"),
    ],
    expected="""
        1|schedule_client|status|Pending|True
        2|training_session|status|~|False
        3|schedule_trainer|is_available|maybe|False
        4|schedule_trainer|is_available|true|True""",
)

CASES["assign_ids"] = case(
    payment=[(3,), (2**40,)],
    write_request=[
        *[make_request(1, "insert", "payment", payment_id=4)] * 2,
        make_request(2, "insert", "payment", payload=None),
        make_request(3, "insert", "payment", issued_at="2025-12-31"),
        make_request(4, "insert", "trainer"),
        make_request(5, "insert", "review"),
        make_request(6, "update", "payment"),
    ],
    expected=f"""
        3|payment|{2**40 + 1}
        1|payment|{2**40 + 2}
        2|payment|{2**40 + 3}
        4|trainer|1""",
)

CASES["delete_blockers"] = case(
    trainer=[(1,), (2,)],
    client_profile=[client("a", trainer_id=2)],
    schedule_trainer=[slot(1), slot(2)],
    schedule_client=[(11, 1), (12, 1), (13, 2)],
    training_session=[session(1, 11, 1, 5), session(2, 12)],
    write_request=[
        *(
            make_request(n, "delete", "schedule_trainer", schedule_id=s)
            for n, s in enumerate([1, 1, 2])
        ),
        *(
            make_request(n, "delete", "trainer", trainer_id=t)
            for n, t in enumerate([1, 2, None], 3)
        ),
        make_request(6, "delete", "training_package", package_id=5),
    ],
    expected="""
        schedule_trainer|1|training_session|schedule_id|1
        schedule_trainer|1|training_session|slot_id|2
        trainer|1|schedule_trainer|trainer_id|2""",
)
