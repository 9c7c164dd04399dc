"""Helpers for defining input tables and expected results in a compact format."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

DAY = "2025-03-03"


class Case(NamedTuple):
    """Input tables and expected output (one row per line, `|`-delimited, `~` for null)."""

    tables: dict[str, list]
    expected: str

    @property
    def expected_rows(self) -> list[str]:
        return sorted(line.strip() for line in self.expected.strip().splitlines())


def case(expected: str, **tables: list) -> Case:
    return Case(tables, expected)


def written(row: tuple) -> str:
    def format_value(value) -> str:
        if isinstance(value, datetime):
            return str(value).removesuffix(":00")
        return (
            "~"
            if value is None
            else f"{value:g}" if isinstance(value, float) else str(value)
        )

    return "|".join(map(format_value, row))


def client(phone, country=None, **overrides) -> dict:
    return {"phone": phone, "country_name": country, "age": 30, **overrides}


def slot(
    number,
    day=DAY,
    start="09:00",
    finish="10:00",
    trainer=1,
    location=None,
    available=True,
):
    return (
        number,
        trainer,
        day,
        f"{day} {start}",
        f"{day} {finish}",
        location,
        available,
    )


def session(
    number, booking=None, slot=None, package=None, status="Completed", kind=None
):
    return number, booking, slot, package, None, kind, status


def payment(
    number, phone="a", package=1, at=DAY, discount=None, status="Completed", method=None
):
    return number, phone, package, discount, at, method, status


def make_visit_tables(*visits: tuple) -> dict[str, list]:
    """Build a slot, booking and session row per (phone, day[, status]), with IDs starting at 1."""
    indexed_visits = list(enumerate(visits, 1))
    return {
        "schedule_trainer": [slot(n, day) for n, (_, day, *_) in indexed_visits],
        "schedule_client": [(n, n, phone) for n, (phone, *_) in indexed_visits],
        "training_session": [
            session(n, n, n, None, *status) for n, (_, _, *status) in indexed_visits
        ],
    }
