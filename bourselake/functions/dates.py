"""Date and time parsing, and calendar column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from bourselake.functions.sql import literal
from bourselake.functions.text import PADDING, ascii_upper, matches, trimmed

ISO_DATE = "yyyy-MM-dd"
NAMED_MONTH_DATE = "dd-MMM-yyyy"

PADDED_TIMES = ("HH:mm", "hh:mm a")
COMMON_TIMES = ("H:mm", "H:mm:ss", "h:mm a", "h:mma", "h:mm:ss a", "h:mm:ssa")

MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
FULL_MONTH_NAMES = "JANUARY,FEBRUARY,MARCH,APRIL,MAY,JUNE,JULY,AUGUST,SEPTEMBER,OCTOBER,NOVEMBER,DECEMBER"

_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "hh": "(?:0[1-9]|1[0-2])",
    "h": "(?:0?[1-9]|1[0-2])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "a": "(?i:AM|PM)",
}
_FORMAT_TOKEN = re.compile(r"([A-Za-z])\1*|.")


def date_format_regex(date_format: str) -> str:
    """Convert a date or time format to a regex that matches strings in that format."""
    tokens = (token.group() for token in _FORMAT_TOKEN.finditer(date_format))
    return "".join(
        _FIELD_PATTERNS[token] if token.isalpha() else re.escape(token)
        for token in tokens
    )


def _to_date(text: str, date_format: str) -> str:
    """Parse a string known to match the format. Fixed-width formats use substr and cast, which is much faster."""
    tokens = _FORMAT_TOKEN.finditer(date_format)
    fields = {
        token[0]: f"substr({text}, {token.start() + 1}, {len(token[0])})"
        for token in tokens
        if token[0].isalpha()
    }
    if len(fields) != 3 or not fields.keys() <= {"yyyy", "yy", "MMM", "MM", "dd"}:
        return f"try_to_date({text}, {literal(date_format)})"
    year = fields.get("yyyy") or f"'20' || {fields['yy']}"
    month = fields.get("MM") or month_number(fields["MMM"])
    return f"try_cast(concat({year}, '-', {month}, '-', {fields['dd']}) AS date)"


def parse_date(text: str, *date_formats: str) -> str:
    """Parse a date in any of the formats, ignoring surrounding whitespace. Invalid dates return null.

    Strings are checked against a regex first because failures in the date parser are slow.
    """
    branches = []
    for date_format in date_formats:
        matches_format = matches(
            text, PADDING + date_format_regex(date_format) + PADDING
        )
        branches.append(
            f"WHEN {matches_format} THEN {_to_date(trimmed(text), date_format)}"
        )
    return f"CASE {' '.join(branches)} END"


def extract_date(text: str, *date_formats: str) -> str:
    """Parse the first date-like substring, trying the formats in order. Return null if it is missing or invalid."""
    branches = []
    for date_format in date_formats:
        pattern = literal(date_format_regex(date_format))
        extracted = f"regexp_extract({text}, {pattern}, 0)"
        branches.append(
            f"WHEN {text} RLIKE {pattern} THEN try_to_date({extracted}, {literal(date_format)})"
        )
    return f"CASE {' '.join(branches)} END"


def combine_date_time(
    date_col: str, time_text: str, time_formats: Sequence[str] = PADDED_TIMES
) -> str:
    """Combine a date and a time string in any of the formats into a TIMESTAMP_NTZ."""
    time = trimmed(time_text)
    branches = " ".join(
        f"WHEN {matches(time, date_format_regex(time_format))} "
        f"THEN to_timestamp_ntz(concat(string({date_col}), ' ', {time}), '{ISO_DATE} {time_format}')"
        for time_format in time_formats
    )
    return f"CASE {branches} END"


def month_number(month_name: str) -> str:
    """Map JAN-DEC (case-insensitive) to 1-12, and anything else, including null, to 0."""
    return f"coalesce(find_in_set({ascii_upper(month_name)}, '{MONTH_NAMES}'), 0)"


def month_start(date_col: str) -> str:
    """Return the first day of the date's month."""
    return f"trunc({date_col}, 'month')"


def month_index(date_col: str) -> str:
    """Return a sequential month index, so that consecutive months map to consecutive integers."""
    return f"(12 * year({date_col}) + month({date_col}))"


def week_start(date_col: str) -> str:
    """Return the Monday of the date's week."""
    return f"trunc({date_col}, 'week')"


def calendar_parts(date_col: str) -> list[str]:
    """Return the columns `year`, `month`, `weekday` (Monday is 0) and `quarter` of a date."""
    return [
        f"{part}({date_col}) AS {part}"
        for part in ("year", "month", "weekday", "quarter")
    ]
