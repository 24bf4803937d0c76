"""Test that the ledger accounts for every row and that loads failing reconciliation are not published."""

from __future__ import annotations

from datetime import date

import pytest

from bourselake.operators.columns import AuditInfo
from bourselake.plans.accounts import queries
from bourselake.plans.accounts.loads import run_pending_loads, load_flows, read_inputs
from bourselake.plans.flows import star
from bourselake.sources.tables import read_table
from bourselake.storage import ledger as ledgers
from bourselake.storage.ledger import REJECTED_LOADS, Ledger, UnbalancedLoadError
from tests.builders import (
    make_price_bar,
    write_source_tables,
    make_flow_line,
    make_flow_file,
    make_landing_file,
    make_off_market_file,
    make_price_file,
    collect_sorted,
)

AUDIT = AuditInfo(date(2025, 3, 1), user=7)
TRADE_LINE = "02-Jan-25,03-Jan-25,(+) 007 (-) 120,A,,5,2.50,12"
HUGE_QUANTITY = 9 * 10**18

# Each entry holds a name, row counts (read, stored, quarantined, skipped) and the stored quantity.
FLOWS = ("investor_flows", 5, 2, 1, 2, 6)
PRICES = ("stock_daily", 7, 2, 3, 2, 2 * HUGE_QUANTITY)
EXPECTED_DAILY_ENTRIES = [
    ("broker_trades", 3, 2, 1, 0, 10),
    ("cross_trades", 1, 1, 0, 0, 5),
    *(
        (name, 0, 0, 0, 0, 0)
        for name in ("futures_market", "index_weights", "open_interest")
    ),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    mapped_line = make_flow_line("FUNDS", "S1", "REGULAR")
    unmapped_line = make_flow_line("BANKS", "S1", "REGULAR")
    total_line = make_flow_line(None, None, None)
    flows = make_flow_file(
        "fipi/2024/01-03-2024Fipi.csv",
        [mapped_line, mapped_line, unmapped_line, total_line],
    )
    accepted_prices = make_price_file(
        "b.csv",
        [
            make_price_bar("A", "2024-01-02", 1, HUGE_QUANTITY),
            make_price_bar("A", "2024-01-03", 1, HUGE_QUANTITY),
        ],
    )
    excluded_prices = make_price_file(
        "a.csv",
        [
            make_price_bar("A", "2024-01-02", 2),
            make_price_bar("A", "never", 2),
            make_price_bar("Z", "2024-01-02", 2),
        ],
    )
    trades = make_off_market_file(
        [TRADE_LINE, TRADE_LINE, TRADE_LINE.replace(",A,", ",Z,")], [TRADE_LINE]
    )
    return read_inputs(
        spark,
        write_source_tables(
            tmp_path_factory.mktemp("ledger"),
            flow_rows=flows + make_flow_file("misplaced.csv", [mapped_line]),
            flow_lookups=[
                {"lookup_id": 0, "lookup_kind": "client_type", "lookup_key": "FUNDS"},
                {"lookup_id": 1, "lookup_kind": "sector", "lookup_key": "S1"},
            ],
            price_rows=[
                *accepted_prices,
                accepted_prices[0],
                *excluded_prices,
                excluded_prices[2],
            ],
            stocks=[{"stock_id": 1, "symbol": "A"}],
            exchanges=[{"exchange_id": 1}],
            landing_files=[make_landing_file(1, "omts2025-01-02.csv", trades)],
        ),
    )


def test_load_that_loses_rows_is_reported_and_rolled_back(
    warehouse, inputs, monkeypatch
):
    load_flows(
        Ledger(warehouse, "sound", AUDIT), inputs.flow_lines, inputs.flow_dimensions
    )
    facts_before = collect_sorted(warehouse.read(star.FLOW_FACT))
    original_clean = star.clean_dated_lines
    monkeypatch.setattr(
        star,
        "clean_dated_lines",
        lambda lines_df: original_clean(lines_df).where("line_no != 2"),
    )
    lossy_run_ledger = Ledger(warehouse, "lossy", AUDIT)
    with pytest.raises(UnbalancedLoadError, match="investor_flows"):
        run_pending_loads(lossy_run_ledger, inputs)
    assert collect_sorted(warehouse.read(star.FLOW_FACT)) == facts_before
    assert collect_sorted(
        warehouse.read(REJECTED_LOADS), "run_id", "rows_read", *ledgers.OUTCOME_METRICS
    ) == [("lossy", 5, 1, 1, 2)]
    assert collect_sorted(lossy_run_ledger.entries()) == sorted(
        [PRICES, *EXPECTED_DAILY_ENTRIES]
    )


def test_empty_input_produces_seven_all_zero_entries(spark, tmp_path):
    assert [
        row[1:]
        for row in collect_sorted(
            queries.warehouse_load_ledger(spark, write_source_tables(tmp_path))
        )
    ] == [(0,) * 5] * 7
