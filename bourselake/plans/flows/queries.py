"""Named queries on investor flows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.operators.columns import AUDIT_COLUMNS, AuditInfo
from bourselake.plans import defaults
from bourselake.plans.flows import (
    analytics,
    cleaning,
    forecast,
    lists,
    quality,
    reload,
    star,
)
from bourselake.plans.prices.bars import build_daily_bars
from bourselake.plans.prices.market import (
    compute_exchange_returns,
    compute_market_returns,
)
from bourselake.sources.tables import read_table, read_tables
from bourselake.storage.warehouse import Warehouse


def _read_clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_flows(read_table(spark, data_dir, "flow_rows"))


def investor_flows_clean(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = cleaning.FLOW_KINDS
) -> DataFrame:
    """Parse the accounting-formatted daily flow files and load them into a single typed table."""
    warehouse = Warehouse.temporary(spark)
    cleaning.store_clean_flows(
        warehouse, read_table(spark, data_dir, "flow_rows", missing_ok=True), kinds
    )
    return warehouse.read(cleaning.INVESTOR_FLOWS)


def flow_warehouse_load(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Load the flow files into the star schema and return the facts joined to their dimension combination."""
    warehouse = Warehouse.temporary(spark)
    lines = read_table(spark, data_dir, "flow_rows")
    star.load_flow_star(warehouse, lines, star.read_dimensions(spark, data_dir), audit)
    return star.read_labelled_facts(warehouse.snapshot()).selectExpr(
        *cleaning.LINE_KEY,
        "kind",
        "combo_id",
        "client_type_id",
        "market_type_name",
        "sector_id",
        *cleaning.MEASURES,
        "contract_month",
        "month",
        "year",
        "flow_date",
        *AUDIT_COLUMNS,
    )


def market_type_dimension_load(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Insert new market types from the flows into their dimension and return the inserted rows."""
    warehouse = Warehouse.temporary(spark)
    initial = star.read_dimensions(spark, data_dir)
    with warehouse.load() as load:
        star.add_market_types(load, _read_clean_flows(spark, data_dir), initial, audit)
    new_lookups = warehouse.read(star.FLOW_LOOKUPS).join(
        initial.lookups, "lookup_id", "left_anti"
    )
    return new_lookups.selectExpr(
        "lookup_key AS market_type_name",
        "lookup_id AS market_type_id",
        "description",
        "status",
        *AUDIT_COLUMNS,
    )


def client_combo_upsert(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Get or create a stable surrogate key for each combination of client type, market type and sector in the flows."""
    warehouse = Warehouse.temporary(spark)
    initial = star.read_dimensions(spark, data_dir)
    with warehouse.load() as load:
        label_counts = star.update_dimensions(
            load, _read_clean_flows(spark, data_dir), initial, audit
        )
    return star.compute_combo_usage(warehouse.snapshot(), label_counts, initial.combos)


def unmapped_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow rows that the star schema load would quarantine, with flags for the failed lookups."""
    resolved = star.resolve_labels(
        _read_clean_flows(spark, data_dir), read_table(spark, data_dir, "flow_lookups")
    )
    return resolved.where(star.IS_UNMAPPED).selectExpr(
        *cleaning.LINE_KEY,
        "flow_date",
        "client_type",
        "market_type_name",
        "sec_code",
        *star.MISSING_FLAGS,
    )


def flow_lookup_list_load(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Load new client types and sectors from the CSV lists and return each with its quarantined row count."""
    warehouse = Warehouse.temporary(spark)
    initial = star.read_dimensions(spark, data_dir)
    with warehouse.load() as load:
        lists.load_lists(
            load, read_table(spark, data_dir, "lookup_lists"), initial, audit
        )
    new_lookups = warehouse.read(star.FLOW_LOOKUPS).join(
        initial.lookups, "lookup_id", "left_anti"
    )
    return lists.with_quarantined_row_counts(
        new_lookups, _read_clean_flows(spark, data_dir)
    )


def flow_quarantine_replay(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Load the flows and then the CSV lists, replay the quarantined rows, and return each row's outcome."""
    warehouse = Warehouse.temporary(spark)
    initial = star.read_dimensions(spark, data_dir)
    star.load_flow_star(
        warehouse, read_table(spark, data_dir, "flow_rows"), initial, audit
    )
    quarantined_rows = warehouse.read(star.UNMAPPED_FLOWS)
    with warehouse.load() as load:
        lists.load_lists(
            load, read_table(spark, data_dir, "lookup_lists"), initial, audit
        )
        star.replay_quarantine(load, initial, audit)
    return star.get_replay_outcomes(warehouse.snapshot(), quarantined_rows)


def flow_day_reload(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FILE_CUTOFF
) -> DataFrame:
    """Load the files that arrived before the cutoff, merge late and corrected files, and summarize each day."""
    warehouse = Warehouse.temporary(spark)
    lines = read_table(spark, data_dir, "flow_rows")
    for files in defaults.split_by_cutoff(reload.list_dated_files(lines), cutoff):
        reload.reload_days(warehouse, lines, files)
    return reload.summarize_days(warehouse.snapshot())


def flow_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flow file's load status or skip reason, with its invalid row counts."""
    return quality.audit_files(read_table(spark, data_dir, "flow_rows"))


def flow_market_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows by raw market type to profile the data before loading."""
    return cleaning.count_by_market_type(_read_clean_flows(spark, data_dir))


def flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned rows of each kind in deterministic order."""
    return cleaning.preview(read_table(spark, data_dir, "flow_rows"))


def flow_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the subtotals and grand totals reported in the files against their detail rows."""
    return quality.reconcile_totals(read_table(spark, data_dir, "flow_rows"))


def flow_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier day's content under a new date."""
    return quality.repeated_days(read_table(spark, data_dir, "flow_rows"))


def flow_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys, sells and net flows by client type, sector and month."""
    return analytics.compute_monthly_net(_read_clean_flows(spark, data_dir))


def flow_star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star schema's monthly flow totals over a cube of client type, market type and sector."""
    cells = analytics.aggregate_monthly_cells(_read_clean_flows(spark, data_dir))
    return analytics.compute_star_totals(
        analytics.filter_loadable_cells(
            cells, read_table(spark, data_dir, "flow_lookups")
        )
    )


def flow_running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client type's daily, month-to-date, year-to-date, trailing 30-day and cumulative net USD flow."""
    return analytics.compute_running_position(_read_clean_flows(spark, data_dir))


def flow_foreign_vs_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare foreign and local flows per day and sector, with the foreign share of trading."""
    return analytics.compare_foreign_and_local(_read_clean_flows(spark, data_dir))


def flow_futures_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client type's futures flows by contract month, with the net value traded before that month."""
    return analytics.aggregate_futures_by_contract(_read_clean_flows(spark, data_dir))


def flow_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each client type's daily net USD flow with market returns."""
    lines, stocks, industries = read_tables(
        spark, data_dir, "price_rows", "stocks", "industries"
    )
    market_returns = compute_market_returns(
        compute_exchange_returns(build_daily_bars(lines, stocks), stocks, industries)
    )
    return analytics.compute_return_correlation(
        _read_clean_flows(spark, data_dir), market_returns
    )


def flow_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast whether a client type is a net buyer of a sector for the latest 20% of dates."""
    return forecast.forecast_direction(_read_clean_flows(spark, data_dir)).rows
