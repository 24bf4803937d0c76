"""Parse the raw lines of investor flow files into typed detail rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from bourselake.functions.dates import month_number, parse_date
from bourselake.functions.numbers import MONEY_TYPE, parse_accounting_number
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.functions.text import matches
from bourselake.operators.columns import with_parsed
from bourselake.operators.ranking import top_n_per_group
from bourselake.storage.warehouse import Table, Warehouse

FLOW_KINDS = ("fipi", "lipi")
FUTURES_MARKET_TYPE = "FUTURE CONTRACT"

FILE_KEY = ("exchange_id", "file_path")
LINE_KEY = (*FILE_KEY, "line_no")
LABEL_COLUMNS = ("client_type", "sec_code", "sector_name", "market_type")
MEASURES = {
    "buy_volume": "bigint",
    "buy_value": MONEY_TYPE,
    "sell_volume": "bigint",
    "sell_value": MONEY_TYPE,
    "net_volume": "bigint",
    "net_value": MONEY_TYPE,
    "usd": MONEY_TYPE,
}
LINE_COLUMNS = {"exchange_id": "bigint", "file_path": "string", "line_no": "int"}
CLEAN_COLUMNS = {
    **LINE_COLUMNS,
    "kind": "string",
    "flow_date": "date",
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    **MEASURES,
    "market_type_name": "string",
    "contract_month": "int",
    "year": "int",
    "month": "int",
}
# Each file covers one day, so reloading it rewrites only one partition.
FLOW_DATE_PARTITIONING = {"partition_by": ("flow_date",), "cluster_by": ("flow_date",)}

INVESTOR_FLOWS = Table("investor_flows", CLEAN_COLUMNS, **FLOW_DATE_PARTITIONING)
SKIPPED_FLOW_FILES = Table(
    "skipped_flow_files",
    {"exchange_id": "bigint", "file_path": "string", "reason": "string"},
)

# Subtotals and no-data placeholder rows have no sector; the grand total's client type is a single space.
IS_DETAIL = "(sec_code IS NOT NULL AND sector_name IS NOT NULL AND client_type IS DISTINCT FROM ' ')"
IS_CLEAN = f"({IS_DETAIL} AND flow_date IS NOT NULL)"

_KIND_PATTERN = "|".join(FLOW_KINDS)
_IS_VALID_LOCATION = matches("file_path", rf"(?:{_KIND_PATTERN})/[^/]+/[^/]*\.csv")
# KIND/FOLDER/NAME.csv, where NAME starts with the date followed by the same kind (case-insensitive).
_DATED_PATH_PATTERN = rf"^({_KIND_PATTERN})/[^/]+/([\d-]+)(?i:\1)[^/]*\.csv\z"
_FUTURES_MONTH_PATTERN = rf"(?U){FUTURES_MARKET_TYPE}-(\w+)"

# Applies only to files with a null `flow_date`.
SKIP_REASON = f"IF({_IS_VALID_LOCATION}, 'bad_name', 'ignored')"


def parse_measure_exprs(names: Iterable[str]) -> list[str]:
    """Return SQL expressions that parse the given measures from accounting format."""
    return [
        f"{parse_accounting_number(name, MEASURES[name])} AS {name}" for name in names
    ]


def with_flow_date(df: DataFrame) -> DataFrame:
    """Add `flow_date` and `kind` from `file_path`; both are null if the file's location or name is invalid."""
    date_text = f"regexp_extract(file_path, {literal(_DATED_PATH_PATTERN)}, 2)"
    return with_parsed(df, flow_date=parse_date(date_text, "d-M-yyyy")).selectExpr(
        "*", "IF(flow_date IS NULL, NULL, substring_index(file_path, '/', 1)) AS kind"
    )


def clean_flows(lines: DataFrame) -> DataFrame:
    """Filter to the detail lines of files with valid paths and parse their measures, without a shuffle.

    Labels keep their source values. Futures of all months share one `market_type_name`, and `contract_month`
    is the month parsed from the market type, or 0 if there is none.
    """
    return clean_dated_lines(with_flow_date(lines))


def clean_dated_lines(lines: DataFrame) -> DataFrame:
    """Clean lines already processed by `with_flow_date`; see `clean_flows`."""
    month_text = f"regexp_extract(market_type, {literal(_FUTURES_MONTH_PATTERN)}, 1)"
    return lines.where(IS_CLEAN).selectExpr(
        *LINE_KEY,
        "kind",
        "flow_date",
        *LABEL_COLUMNS,
        *parse_measure_exprs(MEASURES),
        f"IF(startswith(market_type, '{FUTURES_MARKET_TYPE}'), '{FUTURES_MARKET_TYPE}', market_type) AS market_type_name",
        f"{month_number(month_text)} AS contract_month",
        "year(flow_date) AS year",
        "month(flow_date) AS month",
    )


def get_file_keys(lines: DataFrame) -> DataFrame:
    """Return the key and `flow_date` partition value of each file with a valid path."""
    return (
        with_flow_date(lines.select(*FILE_KEY).distinct())
        .where("flow_date IS NOT NULL")
        .drop("kind")
    )


def find_skipped_files(lines: DataFrame) -> DataFrame:
    """Return the files skipped because of an invalid location (`ignored`) or name (`bad_name`)."""
    files = with_flow_date(lines.select(*FILE_KEY).distinct())
    return files.where("flow_date IS NULL").selectExpr(
        *FILE_KEY, f"{SKIP_REASON} AS reason"
    )


def store_clean_flows(
    warehouse: Warehouse, lines: DataFrame, kinds: Sequence[str] = FLOW_KINDS
) -> None:
    """Write the cleaned rows of the given kinds and record skipped files; reloading a file replaces its rows."""
    if not set(kinds) <= set(FLOW_KINDS):
        raise ValueError(
            f"The kinds of flows are {comma_join(FLOW_KINDS)}, not {comma_join(kinds)}."
        )
    for excluded_kind in set(FLOW_KINDS) - set(kinds):
        lines = lines.where(f"NOT startswith(file_path, '{excluded_kind}/')")
    with warehouse.load() as load:
        load.delete(INVESTOR_FLOWS, get_file_keys(lines))
        load.delete(SKIPPED_FLOW_FILES, find_skipped_files(lines).select(*FILE_KEY))
        load.append_each(
            {
                INVESTOR_FLOWS: clean_flows(lines),
                SKIPPED_FLOW_FILES: find_skipped_files(lines),
            }
        )


def count_by_market_type(flows: DataFrame) -> DataFrame:
    """Return the row count and date range per kind and raw market type, with each kind's total row count."""
    return (
        flows.groupBy("kind", "market_type")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(flow_date) AS first_date",
                "max(flow_date) AS last_date",
            )
        )
        .selectExpr("*", "sum(row_count) OVER (PARTITION BY kind) AS kind_row_count")
    )


def preview(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest `limit` cleaned rows per kind in deterministic order, parsing measures only for those rows."""
    details = with_flow_date(lines).where(IS_CLEAN)
    first_rows = top_n_per_group(
        details, ["kind"], comma_join(("flow_date", *LINE_KEY)), limit, "row_rank"
    )
    return first_rows.selectExpr(
        "kind",
        "row_rank",
        "flow_date",
        *LINE_KEY,
        *LABEL_COLUMNS,
        *parse_measure_exprs(MEASURES),
    )
