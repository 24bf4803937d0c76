"""Parse dates in unknown formats by inferring the field order from each file's values.

A date consists of three numeric or alphabetic tokens with arbitrary separators. A token's format and value determine
which fields it can represent: 25 cannot be a month, March cannot be a day, and 2024 can only be a year. Each file is
assigned the field order that parses the most of its dates. The remaining values do not fall back to another order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bourselake.functions.dates import FULL_MONTH_NAMES, MONTH_NAMES
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.functions.text import ascii_upper
from bourselake.operators.columns import with_parsed
from bourselake.operators.joins import look_up

# Listed by priority: if two orders parse the same number of dates in a file, the first is chosen.
FIELD_ORDERS = ("MDY", "DMY", "YMD")


def _parse_day(run: str) -> str:
    return f"IF(length({run}) <= 2 AND {run} < 'A', int({run}), NULL)"


def _parse_month(run: str) -> str:
    month_name_index = f"nullif(find_in_set({ascii_upper(run)}, '{MONTH_NAMES},{FULL_MONTH_NAMES}'), 0)"
    return f"IF({run} < 'A', {_parse_day(run)}, ({month_name_index} - 1) % 12 + 1)"


def _parse_year(run: str) -> str:
    return f"IF({run} < 'A', CASE length({run}) WHEN 4 THEN int({run}) WHEN 2 THEN 2000 + int({run}) END, NULL)"


def _make_valid_date(year: str, month: str, day: str) -> str:
    days_in_month = f"day(last_day(make_date({year}, {month}, 1)))"
    date_if_valid_day = f"IF({day} >= 1 AND {day} <= {days_in_month}, make_date({year}, {month}, {day}), NULL)"
    return (
        f"IF({year} >= 1 AND {month} >= 1 AND {month} <= 12, {date_if_valid_day}, NULL)"
    )


def _with_candidate_dates(df: DataFrame, text_expr: str) -> DataFrame:
    """Add a column named after each field order, holding the date parsed in that order or null if parsing fails."""
    parsers = {"D": _parse_day, "M": _parse_month, "Y": _parse_year}
    field_exprs = {
        f"_{field}{position}": f"IF(size(_runs) = 3, {parsers[field](f'get(_runs, {position})')}, NULL)"
        for order in FIELD_ORDERS
        for position, field in enumerate(order)
    }
    date_exprs = {
        order: _make_valid_date(*(f"_{field}{order.index(field)}" for field in "YMD"))
        for order in FIELD_ORDERS
    }
    tokenized_df = with_parsed(
        df, _runs=f"regexp_extract_all({text_expr}, '[0-9]+|[A-Za-z]+', 0)"
    )
    return with_parsed(with_parsed(tokenized_df, **field_exprs), **date_exprs).drop(
        "_runs", *field_exprs
    )


def infer_field_orders(
    df: DataFrame, file_keys: Sequence[str], text_expr: str
) -> DataFrame:
    """Return the `field_order` that parses the most values in each file, with that count as `dated_lines`.

    `field_order` is null if no value parses; otherwise `ambiguous` flags a tie with another order. Counts are
    partially aggregated before the shuffle, so this scales to files of any size.
    """
    count_exprs = comma_join(f"count({order})" for order in FIELD_ORDERS)
    best_order = f"get(array({comma_join(map(literal, FIELD_ORDERS))}), int(array_position(counts, dated_lines)) - 1)"
    return (
        _with_candidate_dates(df, text_expr)
        .groupBy(*file_keys)
        .agg(
            *exprs(
                f"array({count_exprs}) AS counts",
                f"greatest({count_exprs}) AS dated_lines",
            )
        )
        .selectExpr(
            *file_keys,
            f"IF(dated_lines > 0, {best_order}, NULL) AS field_order",
            "dated_lines > 0 AND sort_array(counts, false)[1] = dated_lines AS ambiguous",
            "dated_lines",
        )
    )


def with_parsed_date(
    df: DataFrame,
    field_orders_df: DataFrame,
    file_keys: Sequence[str],
    text_expr: str,
    output_col: str,
) -> DataFrame:
    """Join `field_order` and `ambiguous` from stored `infer_field_orders` output, and parse each date in that order."""
    joined_df = look_up(
        df,
        field_orders_df.select(*file_keys, "field_order", "ambiguous"),
        file_keys,
        "left",
        spread_by="*",
    )
    when_clauses = " ".join(f"WHEN '{order}' THEN {order}" for order in FIELD_ORDERS)
    return (
        _with_candidate_dates(joined_df, text_expr)
        .selectExpr("*", f"CASE field_order {when_clauses} END AS {output_col}")
        .drop(*FIELD_ORDERS)
    )
