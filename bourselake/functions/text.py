"""String cleaning expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from bourselake.functions.sql import literal

PADDING = r"[ \t\r\n]*"


def trimmed(text: str) -> str:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return rf"btrim({text}, ' \t\r\n')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_blank(text: str) -> str:
    """Check whether the string is empty or contains only spaces, tabs, carriage returns and line feeds."""
    return matches(text, PADDING)


def null_if_empty(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def lowercase(text: str) -> str:
    """Lowercase a string. An ASCII fast path avoids the Unicode case tables, which take seconds to load."""
    ascii_lower = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({text}) = octet_length({text}), {ascii_lower}, lower({text}))"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF, keeping blank lines."""
    # Splitting on a single literal character avoids the regex engine.
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def split_csv_line(line: str) -> str:
    """Split a CSV line on commas outside double quotes and unquote the fields. Malformed lines never raise."""
    quoted_content = '(?:[^"]++|"")*+'
    field_regex = literal(f',("{quoted_content}"?[^,]*|[^,]*)')
    quoted_regex = literal(f'^"({quoted_content})"?')
    unquoted = f"""IF(startswith(field, '"'), replace(regexp_replace(field, {quoted_regex}, '$1'), '""', '"'), field)"""
    parsed_fields = f"transform(regexp_extract_all(concat(',', {line}), {field_regex}), field -> {unquoted})"
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def without_commas(text: str) -> str:
    """Remove all commas."""
    return f"replace({text}, ',')"


def on_one_line(text: str) -> str:
    """Replace each line feed with a space."""
    return rf"replace({text}, '\n', ' ')"


def single_spaced(text: str) -> str:
    """Collapse each run of whitespace into a single space."""
    return rf"regexp_replace({text}, r'(?U)\s+', ' ')"


def before_last_hyphen(text: str) -> str:
    """Return the prefix before the last hyphen, such as a futures symbol's underlying stock, or null if no hyphen."""
    prefix_length = f"length({text}) - length(substring_index({text}, '-', -1)) - 1"
    return f"IF(contains({text}, '-'), left({text}, {prefix_length}), NULL)"
