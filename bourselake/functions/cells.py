"""Expressions over a table row stored as an array of cells."""

from __future__ import annotations

from collections.abc import Callable

from bourselake.functions.sql import literal


def transform_cells(cells: str, func: Callable[[str], str]) -> str:
    """Apply a string function to every cell."""
    return f"transform({cells}, cell -> {func('cell')})"


def any_cell_contains(cells: str, substring: str) -> str:
    """Check whether any cell contains the substring."""
    return f"coalesce(exists({cells}, cell -> contains(cell, {literal(substring)})), false)"


def drop_first_cell(cells: str) -> str:
    """Drop the first cell, which report tables use for a serial number."""
    return f"slice({cells}, 2, size({cells}))"


def column_index(header: str, title: str) -> str:
    """Return the zero-based index of the first header cell equal to `title`, or -1 if there is none."""
    return f"int(array_position({header}, {literal(title)}) - 1)"


def cell_under(title: str, header: str = "header", cells: str = "cells") -> str:
    """Return the cell in the column named `title`, or null if the column or the cell is missing."""
    return f"get({cells}, {column_index(header, title)})"
