"""Generate a small synthetic test database with edge cases that the declared constraints allow.

Covers 64-bit IDs, skewed foreign keys (one parent has a third of all children), timestamps that tie
or fall in a daylight saving gap, frequent nulls in every nullable column, and malformed payloads.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    TimestampNTZType,
)

from coachlake.model import CORE_TABLES, TABLES, WRITE_REQUEST

_TABLE_SIZES = {
    "trainer": 12,
    "discount": 9,
    "client_profile": 60,
    "schedule_trainer": 160,
    "news": 40,
    "schedule_client": 400,
    "training_package": 70,
    "progress": 250,
    "review": 25,
    "training_session": 450,
    "payment": 400,
}
_BATCHES = 700
_REQUESTED_TABLES = [*CORE_TABLES, "client_profile", "payment", "schedule_client"]
_ROLES = ["admin"] * 9 + ["client", "trainer", "Admin", None]
_VERBS = ["insert", "update"] * 5 + ["delete"] * 2 + ["INSERT"]

_DAYS = [
    date(1969, 12, 31),
    date(2024, 2, 29),
    *(date(2024, 12, 23) + timedelta(days=offset) for offset in (0, 6, 7, 9, 14, 35)),
    date(2025, 2, 9),
    date(2025, 3, 9),
    *(date(2025, 5, 1) + timedelta(days=offset) for offset in range(0, 270, 16)),
    date(2026, 1, 1),
]
_MINUTES = [0, 90, 120, 150, 150, 180, 210, 600, 1439]
_POST_TIMES = ["2025-03-09 02:30:00", "2025-06-01 10:00:00"]

_CHOICES = {
    "country_name": ["Norland", "Norland", "norland", "Île", ""],
    "first_name_client": ["Ada", " ADA ", "Åse", "åse", "Bo\t", "", " "],
    "last_name_client": ["Berg", "BERG ", "Ødegård", ""],
    "age": ["30", "30", "30", "41", "-1", "32767"],
    "goal": ["Slim down", "slim down", ""],
    "location": [
        "Gym A",
        "Gym A",
        " outdoor GYM",
        "At HOME",
        "onLine",
        "Outdoors",
        "Pool",
        "",
    ],
    "is_available": ["true", "true", "false"],
    "title": ["Tips", "tips", "", "😀", "￮"],
    "text_news": ["line\nbreak 😀", "é", "x" * 30_000],
    "source": ["App", "app", ""],
    "date_news": _POST_TIMES,
    "number_sessions": ["-3", "0", "1", "2", "3", "8", "2147483647"],
    "price_package": [
        "0.00",
        "0.01",
        "100.10",
        "100.01",
        "-20.05",
        "333.33",
        "9999999999.99",
    ],
    "discount_value": ["0", "15", "15", "33.33", "100", "120.5", "-7.5"],
    "duration": ["0", "45", "60.01", "-5", "99999.99"],
    "type_session": ["Yoga", "yoga", "Boxing", "Rowing", "Rings", "Rehab", ""],
    "weight_client": ["0", "-1", "70.01", "70.02", "82.5", "999.99"],
    "measurements_client": [
        "waist 82.5 cm; hip: 38.0 in",
        ";;ARM:7,25IN ; arm 0.25 in",
        "neck 1234 cm; neck 12.345 cm;  chest  :  100  Cm  ",
        "hip 90 cm\n; hüfte 90 cm;hip\t90 cm",
        "",
    ],
    "rating": ["0.9", "1", "4.5", "5", "5.1"],
    "method": ["Card", "card", ""],
}
_STATUSES = {
    "schedule_client": ["Confirmed", "Confirmed", "Pending", "Cancelled", "confirmed"],
    "training_session": ["Completed"] * 4
    + ["Planned", "Planned", "Cancelled", "Completed "],
    "payment": ["Completed"] * 3 + ["Failed"] * 4 + ["Pending", "completed"],
}
_BOUNDARY_VALUES = {
    ShortType: ["-32768", "32768", "007", " 40", "4.0", "+4", "", "٤"],
    IntegerType: ["-2147483648", "2147483648", "1e2", "12\n"],
    BooleanType: ["TRUE", "t", ""],
    DecimalType: [
        "47.125",
        "99.95",
        "999.994",
        "999.995",
        "-0.005",
        "12,5",
        ".5",
        "5.",
        "NaN",
    ],
    DateType: [
        "2026-02-30",
        "2026-1-5",
        "0000-01-01",
        "0001-01-01",
        "2026-01-05 00:00:00",
    ],
    TimestampNTZType: [
        "2026-01-05",
        "2026-01-05 24:00:00",
        "2026-01-05T10:00:00",
        "now",
    ],
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "null",
    "[]",
    '[{"a": "b"}]',
    "{} {}",
    '{"a": "b"} x',
    "{'a': 'b'}",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.keys: dict[str, list] = {}

    def tables(self) -> dict[str, list[dict]]:
        tables = {}
        for name in CORE_TABLES:
            self.keys[name] = self._keys(name)
            tables[name] = [
                {**self._row(name), TABLES[name].key: key} for key in self.keys[name]
            ]
        return {**tables, "write_request": self._requests()}

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _keys(self, name: str) -> list:
        size = _TABLE_SIZES[name]
        if name == "client_profile":
            return [
                "+100",
                "",
                "00100",
                "1 00",
                "😀",
                "￮",
                *(f"+2{n}" for n in range(size - 6)),
            ]
        if name == "review":
            return [*self.random.sample(self.keys["client_profile"], size), "unknown"]
        return [
            0,
            -5,
            *(2**53 + n for n in self.random.sample(range(3 * size), size - 2)),
        ]

    def _pick_key(self, name: str, hot: float = 1 / 3, among: int | None = None):
        keys = self.keys[name]
        if self._chance(0.05):
            # A serial key that does not exist yet may later be assigned by an insert request.
            offset = self.random.randint(1, 4)
            return max(keys) + offset if TABLES[name].serial else f"+9{offset}"
        return keys[0] if self._chance(hot) else self.random.choice(keys[:among])

    def _time(self, day: date | None = None) -> datetime:
        day = day or (
            date(2025, 3, 9) if self._chance(0.3) else self.random.choice(_DAYS)
        )
        midnight = datetime(day.year, day.month, day.day)
        return midnight + timedelta(minutes=self.random.choice(_MINUTES))

    def _row(self, name: str, stored: bool = True) -> dict:
        table, day = TABLES[name], self._time().date()
        parents = {
            fk.column: fk.parent
            for fk in table.foreign_keys
            if fk.parent in CORE_TABLES
        }
        row = {}
        for column, data_type in table.columns.items():
            if column not in table.required and self._chance(0.1):
                row[column] = None
            elif column in parents:
                # Only some trainers own slots and posts, so that the others can be deleted.
                key_limit = 5 if name in ("schedule_trainer", "news") else None
                row[column] = self._pick_key(parents[column], among=key_limit)
            elif column in _CHOICES or column == "status":
                row[column] = self.random.choice(
                    _CHOICES.get(column) or _STATUSES[name]
                )
            elif isinstance(data_type, DateType):
                row[column] = str(day if column == "day" else self.random.choice(_DAYS))
            elif isinstance(data_type, TimestampNTZType):
                timestamp = self._time(None if self._chance(0.05) else day)
                row[column] = str(
                    timestamp + timedelta(microseconds=stored and self._chance(0.1))
                )
            else:
                row[column] = self.random.choice(["text", ""])
        return row

    def _requests(self) -> list[dict]:
        requests = []
        for batch_id in range(_BATCHES):
            name = self.random.choice(_REQUESTED_TABLES)
            envelope = {
                "batch_id": batch_id,
                "issued_at": self._time(date(2026, 1, self.random.randint(1, 3))),
                "actor_role": self.random.choice(_ROLES),
                "verb": self.random.choice(_VERBS),
                "table_name": "country" if self._chance(0.02) else name,
            }
            batch_size = self.random.choice([1, 1, 1, 3])
            requests += [self._request(name, envelope) for _ in range(batch_size)]
        self.random.shuffle(requests)
        with_ids = [
            {**request, "request_id": 2**40 + n} for n, request in enumerate(requests)
        ]
        return with_ids + self.random.choices(with_ids, k=80)

    def _request(self, name: str, envelope: dict) -> dict:
        table, verb = TABLES[name], envelope["verb"]
        fill_rate = 0.9 if verb == "insert" else 0.5
        row = {
            c: v
            for c, v in self._row(name, stored=False).items()
            if self._chance(fill_rate)
        }
        key_table = "client_profile" if name == "review" else name
        row[table.key] = self._pick_key(key_table, hot=0 if verb == "delete" else 0.2)
        if name == "client_profile" and self._chance(0.4):
            row[table.key] = f"+9{self.random.randint(1, 9)}"
        if self._chance(0.04):
            row[table.key] = None
        keys = {"client_phone" if c == "phone" else c: v for c, v in row.items()}
        keys = {
            column: v for column, v in keys.items() if column in WRITE_REQUEST.names
        }
        fields = {c: v for c, v in row.items() if c not in keys and c != "phone"}
        for column in fields:
            if self._chance(0.12):
                boundary_values = _BOUNDARY_VALUES.get(
                    type(table.columns[column]), [None]
                )
                fields[column] = self.random.choice(boundary_values)
        # Payload fields and key columns that do not apply to the table must be ignored.
        fields |= {"Status": "x", "trainer_id": "x", "phone": None}
        extra_keys = {
            key: 77 for key in ("trainer_id", "package_id") if key not in table.columns
        }
        ensure_ascii = self._chance(0.5)
        indent = self.random.choice([None, 1])
        payload = json.dumps(fields, ensure_ascii=ensure_ascii, indent=indent)
        if self._chance(0.07):
            payload = self.random.choice([*_MALFORMED_PAYLOADS, payload[:-1]])
        return {**envelope, **extra_keys, **keys, "payload": payload}
