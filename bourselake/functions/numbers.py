"""Numeric parsing and price arithmetic."""

from __future__ import annotations

from bourselake.functions.text import PADDING, matches

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(24,4)"
TOTAL = "decimal(38,4)"
VOLUME_SUM_TYPE = "decimal(38,0)"


def _cast_rounded(text: str, data_type: str) -> str:
    """Cast a decimal string, rounding half up. Return null if it is malformed or overflows the type."""
    if not data_type.startswith("decimal"):
        text = f"try_cast({text} AS decimal(19,0))"
    return f"try_cast({text} AS {data_type})"


def parse_number(text: str, data_type: str) -> str:
    """Parse digits with an optional minus sign and fraction. Other forms (`1e5`, `+1`, `1,000`) return null."""
    is_plain_number = matches(text, rf"{PADDING}-?\d+(?:\.\d+)?{PADDING}")
    return f"CASE WHEN {is_plain_number} THEN {_cast_rounded(text, data_type)} END"


def parse_field(text: str, data_type: str) -> str:
    """Parse a field as `data_type`. Strings are returned unchanged and all other types use `parse_number`."""
    return text if data_type == "string" else parse_number(text, data_type)


def parse_accounting_number(text: str, data_type: str) -> str:
    """Parse a number such as `1,250` or `(1,250)`. Parentheses mean negative and other formatting is stripped."""
    signed = rf"regexp_replace({text}, r'\((.*?)\)', '-$1')"
    return _cast_rounded(f"regexp_replace({signed}, '[^0-9.-]', '')", data_type)


def total(amount: str) -> str:
    """Sum amounts, ignoring nulls. Return null if there are no non-null values."""
    return f"CAST(sum({amount}) AS {TOTAL})"


def sum_or_zero(amount: str) -> str:
    """Sum amounts, ignoring nulls. Return zero if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})"


def sum_volume_as_decimal(volume: str) -> str:
    """Sum integers for further aggregation, using a decimal wide enough that bad values cannot overflow it."""
    return f"sum(CAST({volume} AS {VOLUME_SUM_TYPE}))"


def sum_volume_as_bigint(volume: str) -> str:
    """Sum integers, ignoring nulls. On bigint overflow, return null instead of failing the job."""
    return f"try_cast({sum_volume_as_decimal(volume)} AS bigint)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def price_return(price: str, base_price: str) -> str:
    """Return `price / base_price - 1`.

    Both prices are scaled by 10,000 and rounded to integers, which doubles represent exactly, so equal
    ratios give equal returns.
    """
    return f"(try_divide(rint(double({price}) * 1e4), rint(double({base_price}) * 1e4)) - 1)"
