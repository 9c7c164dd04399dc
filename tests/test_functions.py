"""Tests for column expressions. The malformed inputs are synthetic test data."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    ShortType,
    TimestampNTZType,
)

from coachlake.functions.money import exact_mean, ratio
from coachlake.functions.parsing import strict_cast, text_object
from coachlake.functions.times import micros_between, timestamp_ntz_lit
from tests.support import df_from_tuples, rows

CENTS = st.integers(-(10**15), 10**15)


def evaluate(spark, inputs, expression) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(inputs, pa.string())}))
    return [value for (value,) in rows(df.select(expression(F.col("text"))))]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(CENTS, st.integers(-(10**18), 10**18)), min_size=1))
@example([(1, 2), (-1, 2), (1, -2), (7, 0), (10**15, 2 * 10**15 + 1)])
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs):
    def expected_ratio(cents, divisor):
        exact = Fraction(cents, divisor)
        return (
            Decimal(math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1))
            / 100
        )

    df = df_from_tuples(spark, pairs, "cents", "divisor")
    actual = rows(df.select(ratio(F.col("cents") * Decimal("0.01"), "divisor")))
    assert actual == [(expected_ratio(*pair) if pair[1] else None,) for pair in pairs]


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(12,2)) AS a"
    )
    assert rows(amounts.agg(exact_mean("a"))) == [(0,)]


def test_micros_between_ignores_daylight_saving(spark, as_if_large):
    start = timestamp_ntz_lit(datetime(2025, 3, 9, 1, 30))
    end = timestamp_ntz_lit(datetime(2025, 3, 9, 3, 30, 0, 1))
    assert rows(spark.range(1).select(micros_between(start, end))) == [(7_200_000_001,)]


@pytest.mark.parametrize(
    ("kind", "accepted", "rejected"),
    [
        (
            ShortType(),
            {"-32768": -32768, "007": 7},
            ["32768", " 40", "+4", "4.0", "4\n", "", "٤"],
        ),
        (
            BooleanType(),
            {"true": True, "false": False},
            ["TRUE", "t", "1", "truefalse"],
        ),
        (
            DecimalType(5, 2),
            {
                "47.125": Decimal("47.13"),
                "-0.005": Decimal("-0.01"),
                "999.994": Decimal("999.99"),
            },
            ["999.995", "12,5", "1e2", ".5", "5.", "NaN", "9" * 50],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-30", "2026-1-5", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00.5",
            ],
        ),
    ],
)
def test_strict_casts(spark, either_path, kind, accepted, rejected):
    actual = evaluate(
        spark, [*accepted, *rejected], lambda text: strict_cast(text, kind)
    )
    assert actual == [*accepted.values(), *[None] * len(rejected)]


def test_parses_only_single_valid_json_object(spark):
    invalid_json = [
        None,
        "",
        "[]",
        "null",
        "{} {}",
        '{"a": "b"} x',
        "{'a': 'b'}",
        '{"a": "b",}',
    ]
    valid_json = {" { } ": [], '{"a": null, "\\u00e9": "}"}': [("a", None), ("é", "}")]}
    actual = evaluate(spark, [*valid_json, *invalid_json], text_object)
    assert actual == [*valid_json.values(), *[None] * len(invalid_json)]


def test_parses_large_escaped_payload_without_truncation(spark):
    body = 'line "one"\n😀' * 100_000
    assert evaluate(spark, [json.dumps({"text": body})], text_object) == [
        [("text", body)]
    ]
