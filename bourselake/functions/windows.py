"""Rolling window aggregates whose per-row cost is independent of the window size.

Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from bourselake.functions.sql import CUMULATIVE_FRAME, comma_join, over


def rolling_extreme(
    aggregate: Literal["max", "min"],
    value: str,
    keys: Sequence[str],
    date_col: str,
    days: int,
) -> str:
    """Return the rolling max or min over the last `days` calendar days. Requires one row per key and date.

    Dates are split into blocks of `days` days. Each window is then a prefix of the current block plus a
    suffix of the previous one, and both are cumulative aggregates (van Herk, 1992). To compute the suffix,
    adjacent blocks are paired, once from even and once from odd blocks, and each pair is scanned in reverse.
    """
    day_index = f"datediff({date_col}, DATE'0001-01-01')"
    block = f"({day_index} div {days})"
    offset = f"{day_index} % {days}"
    partial_aggs = [
        f"{aggregate}({value}) {over([*keys, block], date_col, CUMULATIVE_FRAME)}"
    ]
    for shift in (0, 1):
        is_second_block = f"({block} + {shift}) % 2 = 1"
        reverse_window = over(
            [*keys, f"({block} + {shift}) div 2"],
            f"{offset} DESC, {date_col} DESC",
            CUMULATIVE_FRAME,
        )
        partial_aggs.append(
            f"IF({is_second_block}, {aggregate}(IF({is_second_block}, NULL, {value})) {reverse_window}, NULL)"
        )
    return (
        f"{'greatest' if aggregate == 'max' else 'least'}({comma_join(partial_aggs)})"
    )
