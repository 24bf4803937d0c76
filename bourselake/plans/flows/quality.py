"""Data quality checks for investor flow files: invalid rows, totals reconciliation and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.numbers import TOTAL
from bourselake.functions.sql import exprs, comma_join
from bourselake.operators.ranking import find_duplicates_with_original
from bourselake.operators.sequences import (
    LINES_PER_BLOCK,
    with_next_values,
    with_position,
)
from bourselake.plans.flows.cleaning import (
    FILE_KEY,
    IS_DETAIL,
    LINE_KEY,
    MEASURES,
    SKIP_REASON,
    parse_measure_exprs,
    with_flow_date,
)
from bourselake.sources.tables import FLOW_FIELDS

# Measures whose reported totals are reconciled, mapped to the data type of their difference column.
_TOTAL_COLUMNS = {
    "buy_volume": "bigint",
    "sell_volume": "bigint",
    "buy_value": TOTAL,
    "sell_value": TOTAL,
}


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's load status and count its cleaned rows with unparseable or inconsistent measures.

    The reported net value has a tolerance of 1 because each measure is rounded independently.
    """
    conditions = {
        "clean_rows": "true",
        "null_measure_rows": " OR ".join(f"{name} IS NULL" for name in MEASURES),
        "net_mismatch_rows": """net_volume != CAST(buy_volume AS decimal(20,0)) + sell_volume
                                OR abs(net_value - buy_value - sell_value) > 1""",
    }
    count_exprs = (
        f"count_if(is_detail AND ({condition})) AS {name}"
        for name, condition in conditions.items()
    )
    file_stats = (
        lines.selectExpr(
            *FILE_KEY, f"{IS_DETAIL} AS is_detail", *parse_measure_exprs(MEASURES)
        )
        .groupBy(*FILE_KEY)
        .agg(*exprs("count(*) AS line_count", *count_exprs))
    )
    return with_flow_date(file_stats).selectExpr(
        *FILE_KEY,
        f"IF(flow_date IS NULL, {SKIP_REASON}, IF(clean_rows = 0, 'no_data', 'loaded')) AS status",
        "kind",
        "flow_date",
        "line_count",
        *(f"IF(flow_date IS NULL, 0, {name}) AS {name}" for name in conditions),
    )


def _detail_sum_exprs(condition: str) -> list[str]:
    sum_exprs = (
        f"sum(CAST({name} AS {TOTAL})) FILTER (WHERE {condition}) AS {name}_sum"
        for name in _TOTAL_COLUMNS
    )
    return [f"count_if({condition}) AS detail_rows", *sum_exprs]


def _reconcile_subtotals(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Group lines by their closing `TOTAL` line and return the reported subtotals alongside the detail sums."""
    with_closing_line = with_next_values(
        lines,
        FILE_KEY,
        f"line_no div {lines_per_block}",
        "line_no",
        closing_line="IF(total_kind = 'TOTAL', line_no, NULL)",
    )
    reported_exprs = (
        f"max({name}) FILTER (WHERE line_no = closing_line) AS {name}"
        for name in _TOTAL_COLUMNS
    )
    return (
        with_closing_line.where("closing_line IS NOT NULL")
        .groupBy(*FILE_KEY, "closing_line")
        .agg(
            *exprs(
                "'TOTAL' AS total_kind",
                *reported_exprs,
                *_detail_sum_exprs("is_detail AND line_no < closing_line"),
            )
        )
        .withColumnRenamed("closing_line", "line_no")
    )


def _reconcile_grand_totals(lines: DataFrame) -> DataFrame:
    file_sums = lines.groupBy(*FILE_KEY).agg(*exprs(*_detail_sum_exprs("is_detail")))
    return (
        lines.where("total_kind = 'GRAND-TOTAL'")
        .drop("is_detail")
        .join(file_sums, list(FILE_KEY))
    )


def reconcile_totals(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Reconcile each reported total against its detail rows.

    A `TOTAL` covers the rows since the previous one, and a `GRAND-TOTAL` covers the whole file. Volumes must
    match exactly; values have a rounding tolerance of 1 per detail row.
    """
    parsed_lines = lines.selectExpr(
        *LINE_KEY,
        "market_type AS total_kind",
        f"{IS_DETAIL} AS is_detail",
        *parse_measure_exprs(_TOTAL_COLUMNS),
    )
    diff_exprs = (
        f"try_cast({name} - coalesce({name}_sum, 0) AS {data_type}) AS {name}_diff"
        for name, data_type in _TOTAL_COLUMNS.items()
    )
    return (
        with_flow_date(
            _reconcile_subtotals(parsed_lines, lines_per_block).unionByName(
                _reconcile_grand_totals(parsed_lines)
            )
        )
        .where("flow_date IS NOT NULL")
        .selectExpr(*LINE_KEY, "total_kind", "detail_rows", *diff_exprs)
        .selectExpr(
            "*",
            """coalesce(buy_volume_diff = 0 AND sell_volume_diff = 0
                        AND abs(buy_value_diff) <= detail_rows AND abs(sell_value_diff) <= detail_rows,
                        false) AS balanced""",
        )
    )


def repeated_days(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Find files that are line-for-line duplicates of an earlier day's file for the same exchange and kind.

    Each line is hashed together with its position, and a file's fingerprint is the 180-bit XOR of those
    hashes. Partial aggregates can be merged in any order, so no file has to be shuffled to a single task.
    """
    hash_parts = {
        f"fingerprint_{i}": f"bigint(conv(substr(digest, {1 + 15 * i}, 15), 16, 10))"
        for i in range(3)
    }
    fingerprints = (
        with_position(
            lines.select(*LINE_KEY, *FLOW_FIELDS),
            FILE_KEY,
            f"line_no div {lines_per_block}",
            "line_no",
        )
        .selectExpr(
            *FILE_KEY,
            f"{IS_DETAIL} AS is_detail",
            f"sha2(concat(position, to_json(array({comma_join(FLOW_FIELDS)}))), 256) AS digest",
        )
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "any(is_detail) AS has_data",
                *(f"bit_xor({part}) AS {name}" for name, part in hash_parts.items()),
            )
        )
    )
    loaded_files = with_flow_date(fingerprints.where("has_data")).where(
        "flow_date IS NOT NULL"
    )
    return (
        find_duplicates_with_original(
            loaded_files,
            ["exchange_id", "kind", *hash_parts],
            ["flow_date", "file_path"],
        )
        .where("flow_date > original.flow_date")
        .selectExpr(
            *FILE_KEY,
            "kind",
            "flow_date",
            "original.file_path AS original_path",
            "original.flow_date AS original_date",
        )
    )
