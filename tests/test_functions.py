"""Tests for column expressions on well-formed and malformed values."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import array, col, expr

from finpanel.functions import companies, dates, parsing
from finpanel.functions.sql import sum_or_zero, sum_or_null
from finpanel.session import create_small_dataframe


def assert_expression_results(spark, expression, data_type: str, cases: dict) -> None:
    rows = (
        create_small_dataframe(spark, [(value,) for value in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_parse_compact_date_accepts_floats_and_rejects_invalid_dates(spark):
    cases = {
        20100331.0: date(2010, 3, 31),
        20101340.0: None,
        20230229.0: None,
        2010331.0: None,
        None: None,
    }
    assert_expression_results(spark, dates.parse_compact_date("x"), "double", cases)


def test_iso_date_parsing_is_strict(spark):
    malformed = [
        "2020-2-1",
        "2020-02-30",
        "2020-02-01 10:00",
        " 2020-02-01",
        "2020-02-01\n",
        "2020",
        "",
    ]
    assert_expression_results(
        spark,
        dates.parse_iso_date(col("x")),
        "string",
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(malformed)},
    )


def test_parse_utc_date_returns_previous_day_for_midnight_east_of_utc(spark):
    cases = {
        "2015-03-02 00:00:00-05:00": date(2015, 3, 2),
        "2015-03-01 00:00:00+01:00": date(2015, 2, 28),
        "2015-03-02 00:00:00": None,
        "2015-03-02 00:00:00Z": None,
        "2015-02-30 00:00:00-05:00": None,
        "2015-03-02 00:00:00+99:00": None,
    }
    assert_expression_results(spark, dates.parse_utc_date(col("x")), "string", cases)


def test_quarter_functions_use_calendar_quarters(spark):
    assert_expression_results(
        spark,
        dates.quarter_label("x"),
        "date",
        {date(2020, 3, 31): "2020-Q1", date(2020, 10, 1): "2020-Q4"},
    )
    assert_expression_results(
        spark, dates.quarter_end("x"), "date", {date(2020, 4, 1): date(2020, 6, 30)}
    )
    assert_expression_results(
        spark, dates.quarter_of_year("x"), "string", {"2020-Q3": "Q3"}
    )


def test_number_parsing_is_strict(spark):
    double_cases = {
        "1.5": 1.5,
        "-.5": -0.5,
        "2e3": 2000.0,
        **dict.fromkeys([".", "NaN", "inf", "1d", " 1", ""]),
    }
    assert_expression_results(
        spark, parsing.parse_double(col("x")), "string", double_cases
    )
    assert_expression_results(
        spark,
        parsing.parse_long(col("x")),
        "string",
        {"-7": -7, "7.0": None, "9" * 30: None},
    )


def test_json_number_requires_valid_json_and_numeric_value(spark):
    invalid = [
        '{"a": "5"}',
        '{"a": true}',
        '{"a": [5]}',
        '{"a": 5',
        '{"a": 5} x',
        '{"a": 5}]',
        '{"a": 5},1',
        "",
    ]
    cases = {
        '{"a": 5, "b": "?"}': 5.0,
        ' {"a": 1.5e3}\n': 1500.0,
        None: None,
        **dict.fromkeys(invalid),
    }
    assert_expression_results(
        spark,
        parsing.json_number(parsing.parse_strict_json("x"), "$.a"),
        "string",
        cases,
    )


def test_parse_strict_json_rejects_trailing_text(spark):
    assert_expression_results(
        spark,
        parsing.json_number(parsing.parse_strict_json("x"), "$.a"),
        "string",
        {'{"a": 5},{"a": 6}]': None},
    )


def test_parse_strict_json_accepts_duplicate_keys(spark):
    cases = {'{"a": 5, "b": 1, "b": 2}': 5.0, '{"a": 5, "a": 6}': 6.0}
    assert_expression_results(
        spark,
        parsing.json_number(parsing.parse_strict_json("x"), "$.a"),
        "string",
        cases,
    )


def test_size_flags_at_market_cap_thresholds(spark):
    flags = companies.size_flags("x")
    cases = {299.99: [1, 1], 300.0: [1, 0], 2000.0: [1, 0], 2000.01: [0, 0]}
    assert_expression_results(
        spark, array(flags["small_cap"], flags["micro_cap"]), "double", cases
    )


def test_industry_group_is_not_zero_padded(spark):
    assert_expression_results(
        spark, companies.industry_group("x"), "int", {2834: "28", 100: "10", None: "na"}
    )


def test_sum_or_zero_and_sum_or_null_differ_on_all_null_input(spark):
    assert_expression_results(
        spark, expr(sum_or_zero("x", "NULL")), "double", {2.0: 2.0, None: 0.0}
    )
    assert_expression_results(
        spark, expr(sum_or_null("x", "NULL")), "double", {2.0: 2.0, None: None}
    )
