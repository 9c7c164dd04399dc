"""Test cases for clients, body measurements and trainer news posts."""

from tests.worked.notation import DAY, case, client, session, make_visit_tables

CASES = {}

# Client a weighs 80, 77 and 77 kg in weeks 0, 1 and 2, so the least-squares slope is -1.5 kg/week.
CASES["weight_progress"] = case(
    progress=[
        (3, "a", "2025-01-01", "80"),
        (2, "a", "2025-01-08", "77"),
        (1, "a", "2025-01-15", "77"),
        (4, "a", "2025-02-01", "0"),
        (5, "a", None, "60"),
        (7, "b", DAY, "61"),
        (6, "b", DAY, "60"),
    ],
    expected="""
        a|3|2025-01-01 00:00|80.00|2025-01-15 00:00|77.00|-3.00|-1.5
        b|2|2025-03-03 00:00|60.00|2025-03-03 00:00|61.00|1.00|~""",
)

CASES["weight_moving_average"] = case(
    progress=[
        (1, "a", "2025-01-01 08:00", "70"),
        (2, "a", "2025-01-29 08:00", "70.01"),
        (3, "a", "2025-01-29 08:01", "71"),
        (4, "a", "2025-01-29 08:01", "72"),
        (5, "a", "2025-01-29 08:01", "0"),
    ],
    expected="""
        1|a|2025-01-01 08:00|70.00|1|70.00|0.00
        2|a|2025-01-29 08:00|70.01|2|70.01|0.00
        3|a|2025-01-29 08:01|71.00|3|71.00|0.00
        4|a|2025-01-29 08:01|72.00|3|71.00|1.00""",
)

CASES["weight_at_session"] = case(
    **make_visit_tables(("a", DAY), ("a", "2020-01-01"), ("a", DAY, "Planned")),
    progress=[
        (1, "a", f"{DAY} 09:00", "71"),
        (2, "a", f"{DAY} 09:00", "72"),
        (3, "a", f"{DAY} 09:00", "0"),
        (4, "a", f"{DAY} 09:00:01", "74"),
    ],
    expected="""
        1|a|2025-03-03 09:00|2|2025-03-03 09:00|72.00
        2|a|2020-01-01 09:00|~|~|~""",
)

# The lower median is 80 kg. 176 lb is 79.83 kg; 220 lb is 99.79 kg, outside the tolerance.
CASES["weights_in_pounds"] = case(
    progress=[
        (n, "a", DAY, weight) for n, weight in enumerate(["79", "80", "176", "220"])
    ],
    expected="2|a|176.00|80.00|79.83",
)

CASES["parse_measurements"] = case(
    progress=[
        (
            1,
            *[None] * 3,
            "Waist: 82,5 cm;; ARM0.25IN ;arm 1234 cm;hip\t9 cm;hüfte 9 cm;arm 7cm",
        ),
        (2, "a", None, None, None),
    ],
    expected="""
        1|1|~|waist|82.50
        1|3|~|arm|0.64
        1|7|~|arm|7.00""",
)

CASES["goal_outcomes"] = case(
    **make_visit_tables(("a", DAY), ("a", DAY, "Planned"), ("d", DAY)),
    client_profile=[
        client("a", goal="Slim"),
        client("b", goal="Slim", age=39),
        client("c", age=-1),
        client("d", goal="Slim"),
    ],
    progress=[
        *((n, phone, "2025-01-01", "80") for n, phone in enumerate("abcd")),
        (5, "a", DAY, "77.99"),
        (6, "b", DAY, "80"),
        (7, "c", DAY, "81"),
    ],
    expected="""
        Slim|30|2|1|-1.01|-1.005|0.50
        ~|-10|1|0|1.00|1.000|0.00""",
)

CASES["package_sharing_groups"] = case(
    client_profile=[client(phone) for phone in "abZde"],
    schedule_client=[(n, None, phone) for n, phone in enumerate("abZde")],
    training_package=[(0, "a"), (1, "b"), (9, "unknown")],
    training_session=[
        *(
            session(n, b, package=p)
            for n, (b, p) in enumerate([(0, 1), (1, 0), (2, 1), (0, 0)])
        ),
        session(5, 3, package=9),
        session(6, 4, package=9),
        session(7, 3, package=0, status="Planned"),
    ],
    expected="""
        a|Z|3|1
        b|Z|3|2
        Z|Z|3|1
        d|d|1|0
        e|e|1|0""",
)

CASES["duplicate_clients"] = case(
    client_profile=[
        ("0047 11", None, "X", "Åse", "Berg", 30),
        ("+4711", None, "Y", "Other", "Name", 50),
        ("+4722", None, "X", " åSE", "BERG ", 30),
        ("+4733", None, "X", "Ase", "Berg", 30),
        *((phone, None, None, "Bo", "Dahl", 30) for phone in ("none", "000")),
        *((phone, None, "X", " ", "Dahl", 30) for phone in ("+1", "+2")),
    ],
    expected="""
        0047 11|+4711|3
        +4711|+4711|3
        +4722|+4711|3""",
)

CASES["news_channel_activity"] = case(
    news=[
        (1, 1, "b", "😀é", DAY, "App"),
        (2, 1, "Z", None, DAY, "App"),
        *((n, None, None, "x", DAY, "App") for n in (3, 4)),
        (5, 2, None, None, None, None),
    ],
    expected="""
        App|2025-03-01|4|1|4|Z|1
        ~|~|1|1|0|~|0""",
)
