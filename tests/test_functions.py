"""Test the SQL expressions that parse formatted text."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.functions.cells import cell_under
from bourselake.functions.dates import (
    COMMON_TIMES,
    combine_date_time,
    calendar_parts,
    month_number,
    parse_date,
)
from bourselake.functions.numbers import (
    MONEY_TYPE,
    PRICE_TYPE,
    parse_accounting_number,
    parse_number,
    price_return,
)
from bourselake.functions.sql import comma_join, literal
from bourselake.functions.statistics import correlation, slope
from bourselake.functions.text import split_csv_line, lowercase, single_spaced, trimmed
from bourselake.functions.windows import rolling_extreme
from tests.builders import make_df, collect_sorted

few_examples = settings(max_examples=8, deadline=None, database=None)


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    """Assert that an expression over the `text` column maps each key in `cases` to its expected value."""
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(input_df.selectExpr("text", expression).collect()) == cases


def test_parses_accounting_numbers(spark):
    valid_cases = {
        "1,234": 1234,
        "(1,234)": -1234,
        "(1.50)": -1.5,
        "(0)": 0,
        "12%": 12,
        ".5": 0.5,
        "5.": 5,
    }
    edge_cases = {
        "1e5": 15,
        "Rs. 12": Decimal("0.12"),
        "(12": 12,
        "(0.00005)": Decimal("-0.0001"),
    }
    edge_cases |= {
        "((5))": -5,
        "(1(2)": -12,
        "(1)2(": -12,
        ")3(": 3,
        f"({' ' * 500}(5)": -5,
    }
    invalid_cases = dict.fromkeys(
        [None, "", " ", "(1)(2)", "---", "-", ".", "(-5)", "1.2.3", "5-", "9" * 21]
    )
    assert_expression_results(
        spark,
        parse_accounting_number("text", MONEY_TYPE),
        valid_cases | edge_cases | invalid_cases,
    )


@few_examples
@given(st.lists(st.decimals(-(10**19), 10**19, places=4), min_size=20))
def test_accounting_format_round_trips(spark, amounts):
    cases = {
        f"({-amount:,})" if amount < 0 else f"{amount:,}": amount for amount in amounts
    }
    assert_expression_results(spark, parse_accounting_number("text", MONEY_TYPE), cases)


def test_parse_number_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    assert_expression_results(
        spark,
        parse_number("text", PRICE_TYPE),
        {" 1.5\r\n": 1.5, "-0.00005": Decimal("-0.0001"), "9" * 15: None},
    )
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "9" * 50: None,
        "0" * 50 + "7": 7,
    }
    assert_expression_results(
        spark,
        parse_number("text", "bigint"),
        {"2.5": 3, "-2.5": -3, "2.49": 2, "0040": 40, **boundary_cases},
    )


def test_parse_number_returns_null_for_unsupported_formats(spark):
    texts = [
        None,
        "",
        "+1",
        "1e5",
        ".5",
        "5.",
        "1,000",
        "NaN",
        "Infinity",
        "1 2",
        "٣",
        "1 ",
        "\x0b1",
    ]
    assert_expression_results(
        spark, parse_number("text", PRICE_TYPE), dict.fromkeys(texts)
    )


def test_parse_date_requires_matching_format_and_valid_calendar_date(spark):
    valid_cases = dict.fromkeys(
        ["29-Feb-2024", " 29-fEB-2024\t", "2024-02-29"], date(2024, 2, 29)
    )
    invalid_inputs = [
        None,
        "29-Feb-2023",
        "9-Feb-2024",
        "29-February-2024",
        "2024-2-29",
        "2024-02-29 10:00",
        "0000-01-01",
    ]
    assert_expression_results(
        spark,
        parse_date("text", "dd-MMM-yyyy", "yyyy-MM-dd"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_expression_results(
        spark,
        parse_date("text", "dd-MMM-yy", "MMM yyyy"),
        {"01-Jan-99": date(2099, 1, 1), "mar 2024": date(2024, 3, 1)},
    )


def test_fixed_width_date_parsing_matches_try_to_date(spark):
    month_expr = "explode(array('Jan', 'feb', 'APR', 'Oct', 'Dec', 'Foo', '00', '02', '10', '13')) AS month"
    date_parts_df = spark.range(33).selectExpr(
        "lpad(id, 2, 0) AS day",
        month_expr,
        "explode(array(1582, 1900, 2023, 2024)) AS year",
    )
    for date_format in (
        "dd-MMM-yyyy",
        "ddMMMyyyy",
        "dd-MMM-yy",
        "MMM dd, yyyy",
        "MM/dd/yyyy",
        "yyyyMMdd",
    ):
        with_year_expr = (
            f"replace(replace('{date_format}', 'yyyy', year), 'yy', right(year, 2))"
        )
        input_df = date_parts_df.selectExpr(
            f"regexp_replace(replace({with_year_expr}, 'dd', day), 'M+', month) AS text"
        )
        results = input_df.selectExpr(
            parse_date("text", date_format), f"try_to_date(text, '{date_format}')"
        ).collect()
        assert all(actual == expected for actual, expected in results) and any(
            actual for actual, _ in results
        )


def test_times_of_day_ignore_daylight_saving(spark):
    times = {
        "02:30": (2, 30),
        "23:59": (23, 59),
        "12:00 AM": (0, 0),
        " 12:30 PM ": (12, 30),
        "01:05 PM": (13, 5),
    }
    valid_cases = {text: datetime(2024, 3, 10, *time) for text, time in times.items()}
    invalid_cases = dict.fromkeys(
        [None, "TBA", "24:00", "9:00", "13:00 PM", "00:30 AM", "10:00AM"]
    )
    assert_expression_results(
        spark,
        combine_date_time("DATE'2024-03-10'", "text"),
        valid_cases | invalid_cases,
    )


def test_parses_common_time_formats(spark):
    times = {
        "9:00": (9, 0),
        "09:00:59": (9, 0, 59),
        "12:05am": (0, 5),
        "9:30 AM": (9, 30),
        "1:02:03 Pm": (13, 2, 3),
    }
    valid_cases = {text: datetime(2024, 3, 10, *time) for text, time in times.items()}
    invalid_cases = dict.fromkeys(
        ["9", "9:5", "24:00", "0:30 AM", "9:30  AM", "9:30:60"]
    )
    assert_expression_results(
        spark,
        combine_date_time("DATE'2024-03-10'", "text", COMMON_TIMES),
        valid_cases | invalid_cases,
    )


def test_month_names_and_calendar_parts(spark):
    assert_expression_results(
        spark,
        month_number("text"),
        {"JAN": 1, "dec": 12, "JANB": 0, "JAN,FEB": 0, "": 0, None: 0},
    )
    assert collect_sorted(spark.range(1), *calendar_parts("DATE'2024-12-09'")) == [
        (2024, 12, 0, 4)
    ]


def test_normalizes_whitespace_and_case(spark):
    assert_expression_results(
        spark, trimmed("text"), {" \ta b\r\n": "a b", "\xa0a": "\xa0a", None: None}
    )
    assert_expression_results(spark, single_spaced("text"), {" a\n\t b": " a b"})
    assert_expression_results(spark, lowercase("text"), {".XLS": ".xls", ".ÄB": ".äb"})


@few_examples
@given(st.lists(st.lists(st.text(' a,"\\é'), min_size=1), min_size=20))
def test_quoted_csv_fields_round_trip(spark, records):
    def quote_field(field):
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    assert_expression_results(
        spark,
        split_csv_line("text"),
        {",".join(map(quote_field, fields)): fields for fields in records},
    )


def test_malformed_csv_quotes_parse_like_stdlib_reader(spark):
    lines = [
        '"ab"c,d',
        'a,"b,c',
        'a "b,c" d',
        ' "a,b"',
        '"',
        ',"",',
        '"a"' + "," * 30000,
    ]
    assert_expression_results(
        spark,
        split_csv_line("text"),
        {line: next(csv.reader([line])) for line in lines},
    )


def test_rolling_min_and_max_match_sliding_window(spark):
    rng = random.Random(8)
    rows = [
        (1, date(1969, 6, 1) + timedelta(days=offset), rng.randrange(99))
        for offset in rng.sample(range(400), 150)
    ]
    window_clause = "OVER (PARTITION BY key ORDER BY day RANGE 6 PRECEDING)"
    matches_expr = " AND ".join(
        f"{rolling_extreme(agg_func, 'value', ['key'], 'day', 7)} = {agg_func}(value) {window_clause}"
        for agg_func in ("max", "min")
    )
    assert set(
        collect_sorted(
            make_df(spark, "key int, day date, value int", rows), matches_expr
        )
    ) == {(True,)}


def test_cell_lookup_uses_first_matching_header(spark):
    df = make_df(
        spark,
        "header array<string>, cells array<string>",
        [([None, "A", "A", "B"], ["x", "y", "z"])],
    )
    assert collect_sorted(df, *map(cell_under, "ABC")) == [("y", None, None)]


@few_examples
@given(st.lists(st.text(), min_size=10))
def test_sql_literals_round_trip(spark, texts):
    values = [
        *texts,
        "it's \\ ${java.home} \\u0041 \\%",
        -7,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert (
        list(spark.sql(f"SELECT {comma_join(map(literal, values))}").first()) == values
    )


def test_equal_price_ratios_give_identical_returns(spark):
    assert (
        len(
            set(
                spark.range(1)
                .selectExpr(price_return("1.1", "1.0"), price_return("3.3", "3.0"))
                .first()
            )
        )
        == 1
    )


def test_correlation_and_slope_are_null_for_constant_predictor(spark):
    points_df = make_df(
        spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]
    )
    assert collect_sorted(
        points_df, correlation("x", "y"), slope("y", "x"), slope("x", "y")
    ) == [(None, None, 0.0)]
