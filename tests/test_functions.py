"""Tests for text conversion and calendar expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.functions import text
from calltally.functions.dates import (
    CALENDAR_ATTRIBUTES,
    calendar_columns,
    seconds_between,
)

CASES = {
    text.first_number: {
        **dict.fromkeys(
            ["A2007", "2007", "AGT-2007", "A002007", "0" * 30 + "2007", "2007.5"], 2007
        ),
        **dict.fromkeys(["UNKNOWN", "", None, "A２０４７", "9223372036854775808"]),
        "R2-1042": 2,
        "9223372036854775807": 2**63 - 1,
    },
    text.parse_integer: {
        **{" 12 ": 12, "+5": 5, "-3": -3, "\t7\r\n": 7, "-2147483648": -(2**31)},
        **dict.fromkeys(
            [
                "12.5",
                "12.0",
                "1e2",
                "",
                None,
                "2147483648",
                "1_000",
                "- 1",
                "\x011",
                "1\u00a0",
                "١",
            ]
        ),
    },
    text.parse_flag: {
        "0": False,
        "-0": False,
        "1": True,
        "2": True,
        "-1": True,
        "true": None,
        "Y": None,
        "1.0": None,
    },
    text.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-29",
                "2026",
                "2026-1-5",
                "2026-01-05 ",
                "2026-01-05\n",
                "0000-01-01",
                "05/01/2026",
            ]
        ),
    },
    text.parse_timestamp: {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                "2026-01-05",
                "2026-01-05T09:00:00",
                "2026-01-05 24:00:00",
                "2026-01-05 23:59:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-01-05 09:00",
                "2026-01-05 09:00:00Z",
                "2026-01-05 09:00:00.5",
                "2026-02-30 09:00:00",
            ]
        ),
    },
    text.clean_note: {
        **{
            "": None,
            None: None,
            "  ": "",
            "\tBilling\u3000": "Billing",
            "a  b": "a  b",
            "\u200b": "\u200b",
        },
        **{"\x1c a\x1db\x1f": "a\x1db", "\x1e": "", "\x1b": "\x1b"},
    },
    text.topic_of: {" Billing ": "billing", "\tX": "\tx", "  ": None, None: None},
}


def apply_conversion(spark, convert, values) -> dict:
    input_df = create_literal_df(spark, [[value] for value in values], "x string")
    return dict(input_df.select("x", convert(F.col("x"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", CASES, ids=lambda function: function.__name__)
def test_conversions(spark, convert, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert apply_conversion(session, convert, CASES[convert]) == CASES[convert]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+- \t\n.e", max_size=12), min_size=30, max_size=60))
def test_parse_integer_matches_python(spark, values):
    def parse_with_python(value: str) -> int | None:
        is_valid = (
            re.fullmatch(r"\s*[+-]?\d+\s*", value) and -(2**31) <= int(value) < 2**31
        )
        return int(value) if is_valid else None

    assert apply_conversion(spark, text.parse_integer, values) == {
        value: parse_with_python(value) for value in values
    }


def test_calendar_columns_match_python(spark):
    days = [date(2026, 12, 20) + timedelta(days=offset) for offset in range(400)]
    dates_df = create_literal_df(spark, [[day] for day in days], "date_key date")
    rows = dates_df.withColumns(
        calendar_columns("date_key", *CALENDAR_ATTRIBUTES)
    ).collect()
    assert [tuple(row) for row in rows] == [
        (
            day,
            day.isoweekday(),
            f"{day:%A}",
            day.isoweekday() <= 5,
            day - timedelta(days=day.weekday()),
            day.isocalendar().week,
            day.month,
            f"{day:%B}",
            day.year,
            f"{day:%Y-%m}",
        )
        for day in days
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    timestamps = [[datetime(2026, 3, 8, 1, 0, 0, 250_000), datetime(2026, 3, 8, 2, 30)]]
    input_df = create_literal_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    assert input_df.select(seconds_between(F.col("a"), F.col("b"))).first()[0] == 5399
