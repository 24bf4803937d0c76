"""Test investor flow reloads, incremental loads and failure recovery."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from bourselake.operators.columns import AuditInfo
from bourselake.plans import crosscheck
from bourselake.plans.flows import (
    analytics,
    cleaning,
    lists,
    quality,
    queries,
    reload,
    star,
)
from bourselake.sources.tables import read_table
from tests.builders import (
    EARLY_ARRIVAL,
    LATE_ARRIVAL,
    write_source_tables,
    make_flow_line,
    make_flow_file,
    make_df,
    out_of_reach,
    count_written_rows,
    collect_sorted,
)
from tests.crosscheck import assert_same_rows, connect

AUDIT = AuditInfo(date(2025, 3, 1), user=7)
FOREIGN = "fipi/2024/01-03-2024Fipi.csv"
LOCAL = "lipi/2024/01-03-2024Lipi.csv"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    lookups = [
        (0, "client_type", "FUNDS "),
        (1, "sector", "S1"),
        (2, "market_type", "REGULAR"),
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("flows"),
        flow_rows=[
            *make_flow_file(
                FOREIGN,
                [
                    make_flow_line("FUNDS", "S1", "REGULAR"),
                    make_flow_line("FUNDS", "S1", "FUTURE CONTRACT-MAR", "(5)"),
                ],
            ),
            *make_flow_file(LOCAL, [make_flow_line("BANKS", "S1", "REGULAR")]),
            *make_flow_file(
                "lipi/2024/misnamed.csv", [make_flow_line("BANKS", "S1", "REGULAR")]
            ),
        ],
        flow_lookups=[
            dict(zip(("lookup_id", "lookup_kind", "lookup_key"), row))
            for row in lookups
        ],
        flow_combos=[
            {"combo_id": 9, "client_type_id": 0, "market_type_id": 2, "sector_id": 1}
        ],
    )


def load_star(warehouse, data_dir):
    lines_df = read_table(warehouse.spark, data_dir, "flow_rows")
    star.load_flow_star(
        warehouse, lines_df, star.read_dimensions(warehouse.spark, data_dir), AUDIT
    )


def test_cleaning_avoids_shuffle_and_prunes_unused_columns(spark, data_dir, capsys):
    cleaning.clean_flows(read_table(spark, data_dir, "flow_rows")).select(
        "usd"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "buy_value" not in plan
    assert "IsNotNull(sec_code)" in plan


def test_cleaning_can_run_per_kind_and_is_idempotent(spark, warehouse, data_dir):
    lines_df = read_table(spark, data_dir, "flow_rows")
    cleaning.store_clean_flows(warehouse, lines_df, ["lipi"])
    assert collect_sorted(warehouse.read(cleaning.INVESTOR_FLOWS), "kind") == [
        ("lipi",)
    ]
    cleaning.store_clean_flows(warehouse, lines_df)
    assert collect_sorted(
        warehouse.read(cleaning.INVESTOR_FLOWS),
        "kind",
        "market_type_name",
        "contract_month",
        "usd",
    ) == [
        ("fipi", "FUTURE CONTRACT", 3, -5),
        ("fipi", "REGULAR", 0, 10),
        ("lipi", "REGULAR", 0, 10),
    ]
    assert collect_sorted(warehouse.read(cleaning.SKIPPED_FLOW_FILES)) == [
        (1, "lipi/2024/misnamed.csv", "bad_name")
    ]


def test_missing_input_returns_empty_dataframe_with_schema(spark, tmp_path):
    flows_df = queries.investor_flows_clean(spark, str(tmp_path / "missing"))
    assert (
        flows_df.dtypes == list(cleaning.CLEAN_COLUMNS.items())
        and flows_df.collect() == []
    )


def test_star_load_resumes_idempotently_and_recovers_quarantined_rows(
    spark, warehouse, data_dir, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("stopped before the facts")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(star, "append_facts", raise_connection_error)
        load_star(warehouse, data_dir)
    combos = collect_sorted(warehouse.read(star.FLOW_COMBOS))
    assert len(combos) == 2 and not warehouse.snapshot().has(star.FLOW_FACT)

    load_star(warehouse, data_dir)
    assert collect_sorted(warehouse.read(star.FLOW_COMBOS)) == combos
    assert collect_sorted(warehouse.read(star.FLOW_FACT), "combo_id", "added_by") == [
        (9, 7),
        (combos[1][0], 7),
    ]
    assert collect_sorted(
        warehouse.read(star.UNMAPPED_FLOWS), "client_type", *star.MISSING_FLAGS
    ) == [("BANKS", True, False, False)]

    banks_lookup_df = make_df(
        spark,
        "lookup_kind string, lookup_key string, description string",
        [("client_type", "BANKS", None)],
    )
    with warehouse.load() as load:
        star.add_lookups(
            load, banks_lookup_df, star.read_dimensions(spark, data_dir), AUDIT
        )
    load_star(warehouse, data_dir)
    totals_df = analytics.compute_star_totals(
        analytics.aggregate_monthly_cells(
            star.read_labelled_facts(warehouse.snapshot())
        )
    )
    client_totals_df = totals_df.where(
        "client_type IS NOT NULL AND market_type_name IS NULL AND sec_code IS NULL"
    )
    assert collect_sorted(client_totals_df, "client_type", "row_count", "usd") == [
        ("BANKS", 1, 10),
        ("FUNDS", 2, 5),
    ]
    assert collect_sorted(warehouse.read(star.UNMAPPED_FLOWS)) == []


def test_file_reload_reads_and_writes_only_its_date_partition(
    spark, warehouse, data_dir, tmp_path
):
    def load_files(batch_name, net_by_path):
        rows = [
            row
            for path in net_by_path
            for row in make_flow_file(
                path, [make_flow_line("FUNDS", "S1", "REGULAR", net_by_path[path])] * 3
            )
        ]
        lines_df = read_table(
            spark,
            write_source_tables(tmp_path / batch_name, flow_rows=rows),
            "flow_rows",
        )
        star.load_flow_star(
            warehouse, lines_df, star.read_dimensions(spark, data_dir), AUDIT
        )
        cleaning.store_clean_flows(warehouse, lines_df)

    load_files(
        "history",
        {
            LOCAL: "1",
            **{f"fipi/2024/{day:02}-03-2024Fipi.csv": "1" for day in range(1, 21)},
        },
    )
    rows_written_before = count_written_rows(warehouse)
    with out_of_reach(
        warehouse.read(star.FLOW_FACT), lambda path: "2024-03-01" not in path
    ):
        load_files("correction", {FOREIGN: "2"})
    assert count_written_rows(warehouse) - rows_written_before == 2 * 6
    for table in (star.FLOW_FACT, cleaning.INVESTOR_FLOWS):
        assert collect_sorted(warehouse.read(table), "count(*)", "sum(usd)") == [
            (63, 66)
        ]


def test_lookup_list_load_is_idempotent_and_failed_replay_can_be_retried(
    spark, warehouse, data_dir, tmp_path
):
    csv_by_list_id = {1: ",client_type_name\n0,BANKS\n", 2: ",colour\n0,red\n"}
    rows = [
        {
            "list_id": list_id,
            "file_name": f"{list_id}.csv",
            "arrived_at": EARLY_ARRIVAL,
            "file_text": csv_by_list_id[list_id],
        }
        for list_id in csv_by_list_id
    ]
    lookup_lists_df = read_table(
        spark, write_source_tables(tmp_path, lookup_lists=rows), "lookup_lists"
    )
    initial_dimensions = star.read_dimensions(spark, data_dir)
    lookup_files_per_run = []
    load_star(warehouse, data_dir)
    for _ in range(2):
        with warehouse.load() as load:
            lists.load_lists(load, lookup_lists_df, initial_dimensions, AUDIT)
        lookup_files_per_run.append(set(warehouse.read(star.FLOW_LOOKUPS).inputFiles()))
    assert lookup_files_per_run[0] == lookup_files_per_run[1] and collect_sorted(
        warehouse.read(lists.INVALID_LOOKUP_LISTS), "file_name"
    ) == [("2.csv",)]

    with pytest.raises(ConnectionError), warehouse.load() as load:
        star.replay_quarantine(load, initial_dimensions, AUDIT)
        raise ConnectionError("stopped before publishing")
    assert [
        warehouse.read(table).count() for table in (star.FLOW_FACT, star.UNMAPPED_FLOWS)
    ] == [2, 1]
    with warehouse.load() as load:
        star.replay_quarantine(load, initial_dimensions, AUDIT)
    assert [
        warehouse.read(table).count() for table in (star.FLOW_FACT, star.UNMAPPED_FLOWS)
    ] == [3, 0]


def test_keeps_latest_file_per_day_regardless_of_merge_order(
    spark, warehouse, tmp_path
):
    deliveries = [
        make_flow_file(FOREIGN, [make_flow_line("FUNDS", "S1", "REGULAR", "1")] * 2)
        + make_flow_file(LOCAL, [make_flow_line("BANKS", "S1", "REGULAR")]),
        make_flow_file(
            "fipi/2024/01-03-2024Fipi (1).csv",
            [make_flow_line("FUNDS", "S1", "REGULAR", "4")],
            arrived_at=LATE_ARRIVAL,
        ),
        make_flow_file(
            "fipi/old/01-03-2024Fipi.csv",
            [make_flow_line("FUNDS", "S1", "REGULAR", "8")],
            arrived_at=datetime(2024, 3, 1),
        ),
    ]
    for batch_no, rows in enumerate(
        [deliveries[0], deliveries[1], deliveries[1] + deliveries[2]]
    ):
        lines_df = read_table(
            spark,
            write_source_tables(tmp_path / str(batch_no), flow_rows=rows),
            "flow_rows",
        )
        reload.reload_days(warehouse, lines_df, reload.list_dated_files(lines_df))
    assert collect_sorted(
        reload.summarize_days(warehouse.snapshot()),
        "file_path",
        "file_count",
        "row_count",
        "usd",
    ) == [
        ("fipi/2024/01-03-2024Fipi (1).csv", 3, 1, 4),
        (LOCAL, 1, 1, 10),
    ]
    assert collect_sorted(
        warehouse.read(reload.FLOW_FILES).where("kind = 'lipi'"), "arrived_at"
    ) == [(EARLY_ARRIVAL,)]


@pytest.mark.parametrize(
    ("check", "name"),
    [
        (quality.reconcile_totals, "flow_totals_reconciliation"),
        (quality.repeated_days, "flow_repeated_days"),
    ],
)
def test_quality_checks_match_reference_sql_when_files_span_many_blocks(
    spark, awkward_dir, check, name
):
    actual_df = check(read_table(spark, awkward_dir, "flow_rows"), lines_per_block=3)
    assert_same_rows(
        actual_df.toArrow(),
        connect(awkward_dir).sql(crosscheck.statement(name)).to_arrow_table(),
    )
