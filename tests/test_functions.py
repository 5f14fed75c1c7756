"""Unit tests for the column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cityvane.functions import calendar, colour, numeric, text
from cityvane.functions.links import link_date
from cityvane.operators.sentiment import polarity
from tests.support import create_isolated_session


def _assert_cases(spark, schema: str, expression, cases: dict) -> None:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_parses_integers(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "-4", "+4", "4.0", "4\n", "\t4", "0000000004", "4 4", "٤"]
    )
    _assert_cases(
        spark,
        "t string",
        text.integer("t"),
        {" 004 ": 4, "999999999": 999_999_999} | invalid_cases,
    )


def test_parses_decimals(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "1e3",
            ".5",
            "5.",
            "+5",
            "12,5",
            "0.1234567",
            "1234567890123",
            "- 5",
        ]
    )
    valid_cases = {
        " -07.50 ": Decimal("-7.5"),
        "999999999999.999999": Decimal("999999999999.999999"),
    }
    _assert_cases(spark, "t string", text.number("t"), valid_cases | invalid_cases)
    _assert_cases(
        spark,
        "t string",
        text.parse_comma_decimal("t"),
        {"57,4": Decimal("57.4"), "57.4": Decimal("57.4"), "1.057,4": None},
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Lisbon", "Pacific/Kiritimati"])
def test_timestamp_parsing_ignores_session_time_zone(spark, zone):
    cases = {"2024-03-31T01:30": datetime(2024, 3, 31, 1, 30)}
    cases |= dict.fromkeys(
        ["2024-03-31T24:00", "2024-02-30T01:00", "2024-03-31T01:30Z", "2024-03-31"]
    )
    _assert_cases(
        create_isolated_session(spark, {"spark.sql.session.timeZone": zone}),
        "t string",
        text.parse_iso_minute("t"),
        cases,
    )


def test_sum_is_null_unless_all_inputs_are_numeric(spark):
    cases = {(" 1.5", "-2 "): Decimal("-0.5")} | dict.fromkeys(
        [("1", None), ("1", "1e1"), ("1;2", None), ("1", "")]
    )
    _assert_cases(
        spark, "a string, b string", text.sum_numeric_strings(["a", "b"]), cases
    )


def test_date_from_string_parts(spark):
    cases = {
        ("2024", " 04", "9"): date(2024, 4, 9),
        ("2024", "2", "29"): date(2024, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            ("2023", "2", "29"),
            ("1899", "12", "31"),
            ("10000", "1", "1"),
            ("999999999", "1", "1"),
        ]
    )
    cases |= dict.fromkeys(
        [("2024", None, "1"), ("2024", "0", "1"), ("2024", "1", "999999999")]
    )
    _assert_cases(
        spark,
        "y string, m string, d string",
        calendar.date_from_string_parts("y", "m", "d"),
        cases,
    )


def test_date_from_path_prefers_file_name_over_directory(spark):
    cases = {
        "/1999_01_01/raw/air_2024_05_27.csv": date(2024, 5, 27),
        "/raw/file_date=2024_05_28/part-0.csv": date(2024, 5, 28),
        "/raw/2024_05_01/air_2024_05_29.csv": date(2024, 5, 29),
        "/1999_01_01/raw/air.csv": None,
        "/raw/air_2024_13_01.csv": None,
    }
    _assert_cases(spark, "p string", calendar.extract_date_from_path("p"), cases)


@given(st.dates(date(1900, 1, 8), date(9999, 1, 1)))
def test_weekly_load_window_contains_date_and_ends_on_sunday(day):
    run_date = calendar.get_weekly_load_date(day)
    window = calendar.get_previous_week_dates(run_date)
    assert run_date.isoweekday() == 1 and day in window and len(window) == 7
    assert (
        calendar.last_sunday(run_date) == window[-1] == calendar.last_sunday(window[-1])
    )
    assert (
        calendar.extract_date_from_name(f"air_{calendar.format_file_date(day)}.csv")
        == day
    )


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (Decimal(3), 24): Decimal("0.13"),
        (Decimal(-3), 24): Decimal("-0.13"),
        (Decimal(1), 0): None,
    }
    cases[Decimal("4999.999999"), 10**6] = Decimal(0)
    _assert_cases(
        spark, "total decimal(28,6), n long", numeric.rounded_ratio("total", "n"), cases
    )


def test_colour_scale_interpolates_and_clamps(spark):
    expected_colours = {
        -5: "#008000",
        0: "#008000",
        10: "#80c000",
        20: "#ffff00",
        30: "#ff8000",
        40: "#ff0000",
        10**11: "#ff0000",
    }
    colour_expr = colour.scale_colour(colour.scale_fraction(col("v"), lit(0), lit(40)))
    _assert_cases(
        spark,
        "v decimal(18,6)",
        colour_expr,
        {Decimal(value): expected_colours[value] for value in expected_colours},
    )


def test_extracts_date_from_link(spark):
    cases = {
        ("https://a.example/city/2024-01-15/river.html", "EL_BRUMAL"): date(
            2024, 1, 15
        ),
        ("https://b.example/city/river-20240115093000-nt.html", "ZQD"): date(
            2024, 1, 15
        ),
        ("https://a.example/city/2024-1-15/river.html", "EL_BRUMAL"): None,
        ("https://b.example/x-20240115-y/about", "ZQD"): None,
        ("2024-01-15", "EL_BRUMAL"): None,
        (None, "ZQD"): None,
    }
    _assert_cases(
        spark,
        "link string, journal string",
        link_date(col("link"), col("journal")),
        cases,
    )


def test_polarity(spark):
    cases = {
        ("LABEL_0", 0.75): -0.5,
        ("LABEL_1", 0.75): 0.5,
        ("other", 1.0): 1.0,
        ("LABEL_1", 0.5): 0.0,
    }
    _assert_cases(
        spark, "label string, score double", polarity(col("label"), col("score")), cases
    )
