"""The flow star schema: lookups, their combinations and the fact table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.numbers import total, sum_volume_as_decimal
from bourselake.functions.sql import exprs, comma_join
from bourselake.functions.text import trimmed
from bourselake.operators.columns import AUDIT_COLUMNS, AuditInfo, union_by_name
from bourselake.operators.joins import broadcast_if_small
from bourselake.operators.keys import get_latest_ids
from bourselake.plans.flows.cleaning import (
    FLOW_DATE_PARTITIONING,
    CLEAN_COLUMNS,
    IS_CLEAN,
    LINE_KEY,
    LINE_COLUMNS,
    MEASURES,
    clean_dated_lines,
    clean_flows,
    get_file_keys,
    with_flow_date,
)
from bourselake.sources.tables import read_table
from bourselake.storage.dimensions import read_dimension, extend_dimension
from bourselake.storage.ledger import MetricsRecorder, uncounted
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load, Snapshot, Table, Warehouse

# Maps each lookup kind to the flow label column used as its join key.
LOOKUP_LABELS = {
    "client_type": "client_type",
    "market_type": "market_type_name",
    "sector": "sec_code",
}
COMBO_KEY = tuple(f"{kind}_id" for kind in LOOKUP_LABELS)
MISSING_FLAGS = {
    "client_missing": "client_type_id IS NULL",
    "market_missing": "market_type_name IS NULL",
    "sector_missing": "sector_id IS NULL",
}
IS_UNMAPPED = f"({' OR '.join(MISSING_FLAGS)})"

FLOW_LOOKUPS = Table(
    "flow_lookups",
    {
        "lookup_id": "bigint",
        "lookup_kind": "string",
        "lookup_key": "string",
        "description": "string",
        "status": "int",
        **AUDIT_COLUMNS,
    },
    key=("lookup_id",),
)
FLOW_COMBOS = Table(
    "flow_combos",
    {"combo_id": "bigint", **dict.fromkeys(COMBO_KEY, "bigint"), **AUDIT_COLUMNS},
    key=("combo_id",),
)
FLOW_FACT = Table(
    "flow_fact",
    {
        **LINE_COLUMNS,
        "kind": "string",
        "combo_id": "bigint",
        **MEASURES,
        "contract_month": "int",
        "month": "int",
        "year": "int",
        "flow_date": "date",
        **AUDIT_COLUMNS,
    },
    **FLOW_DATE_PARTITIONING,
)
UNMAPPED_FLOWS = Table(
    "unmapped_flows",
    {**CLEAN_COLUMNS, **dict.fromkeys(MISSING_FLAGS, "boolean")},
    **FLOW_DATE_PARTITIONING,
)
LEDGER_ENTRY = "investor_flows"


class FlowDimensions(NamedTuple):
    """Seed lookups and combinations, read only until the warehouse has its own dimension tables."""

    lookups: DataFrame
    combos: DataFrame


def read_dimensions(spark: SparkSession, data_dir: str) -> FlowDimensions:
    """Read the source tables `flow_lookups` and `flow_combos`; a missing table yields an empty dimension."""
    return FlowDimensions(
        lookups=read_table(spark, data_dir, "flow_lookups", missing_ok=True),
        combos=read_table(spark, data_dir, "flow_combos", missing_ok=True),
    )


def resolve_labels(flows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the lookup id for each of the three labels, and a flag for each quarantine reason.

    Labels and keys are trimmed before joining, and the highest matching id is used. An unknown market type is
    not flagged because the load inserts it, but a null one is.
    """
    # Prefix the join key with the lookup kind so that all three joins can reuse one table.
    join_key = f"concat(lookup_kind, ':', {trimmed('lookup_key')})"
    lookup_ids = broadcast_if_small(get_latest_ids(lookups, [join_key], "lookup_id"))
    for kind, label in LOOKUP_LABELS.items():
        join_condition = F.expr(f"concat('{kind}:', {trimmed(label)}) = _key")
        flows = flows.join(
            lookup_ids.toDF("_key", f"{kind}_id"), join_condition, "left"
        ).drop("_key")
    return flows.selectExpr(
        "*", *(f"{condition} AS {flag}" for flag, condition in MISSING_FLAGS.items())
    )


def count_by_labels(flows: DataFrame) -> DataFrame:
    """Count rows per distinct label combination, which is all that the dimension updates need."""
    return flows.groupBy("client_type", "market_type_name", "sec_code").agg(
        *exprs("count(*) AS row_count")
    )


def add_lookups(
    load: Load, labels: DataFrame, initial: FlowDimensions, audit: AuditInfo
) -> None:
    """Insert the rows of `labels(lookup_kind, lookup_key, description)` whose trimmed key does not exist yet.

    Ids still referenced by a combination are never reused, even if their lookup row has been deleted.
    """
    key_exprs = ["lookup_kind", f"{trimmed('lookup_key')} AS lookup_key"]
    candidates = (
        labels.where("lookup_key IS NOT NULL")
        .groupBy(*exprs(*key_exprs))
        .agg(*exprs("min(description) AS description", "1 AS status"))
    )
    reserved_ids = read_dimension(load, FLOW_COMBOS, initial.combos).selectExpr(
        f"greatest({comma_join(COMBO_KEY)}) AS lookup_id"
    )
    extend_dimension(
        load,
        FLOW_LOOKUPS,
        initial.lookups,
        audit.stamp(candidates),
        key_exprs,
        reserved=reserved_ids,
    )


def add_market_types(
    load: Load, flows: DataFrame, initial: FlowDimensions, audit: AuditInfo
) -> None:
    """Insert each `market_type_name` from the flows that is not yet in the dimension."""
    name_expr = trimmed("market_type_name")
    market_types = flows.selectExpr(
        "'market_type' AS lookup_kind",
        f"{name_expr} AS lookup_key",
        f"concat({name_expr}, '_lipi') AS description",
    )
    add_lookups(load, market_types, initial, audit)


def update_dimensions(
    load: Load, flows: DataFrame, initial: FlowDimensions, audit: AuditInfo
) -> DataFrame:
    """Insert new market types and then new combinations from the flows, and return the label counts."""
    label_counts = materialize(count_by_labels(flows))
    add_market_types(load, label_counts, initial, audit)
    required_combos = (
        resolve_labels(label_counts, load.read(FLOW_LOOKUPS))
        .where(f"NOT {IS_UNMAPPED}")
        .select(*COMBO_KEY)
    )
    extend_dimension(
        load,
        FLOW_COMBOS,
        initial.combos,
        audit.stamp(required_combos.distinct()),
        COMBO_KEY,
    )
    return label_counts


def append_facts(
    load: Load, flows: DataFrame, audit: AuditInfo, count: MetricsRecorder = uncounted
) -> None:
    """Route each flow row to the fact table or the quarantine table; the dimensions must be up to date."""
    combos = broadcast_if_small(
        get_latest_ids(load.read(FLOW_COMBOS), COMBO_KEY, "combo_id")
    )
    routed = (
        resolve_labels(flows, load.read(FLOW_LOOKUPS))
        .join(combos, list(COMBO_KEY), "left")
        .selectExpr(
            "*",
            f"IF({IS_UNMAPPED}, '{UNMAPPED_FLOWS.name}', '{FLOW_FACT.name}') AS table_name",
        )
    )
    write_metrics = {
        "rows_stored": f"count_if(table_name = '{FLOW_FACT.name}')",
        "rows_quarantined": f"count_if(table_name = '{UNMAPPED_FLOWS.name}')",
        "stored_quantity": sum_volume_as_decimal(
            f"IF(table_name = '{FLOW_FACT.name}', buy_volume, NULL)"
        ),
    }
    load.distribute(
        audit.stamp(routed),
        (FLOW_FACT, UNMAPPED_FLOWS),
        lambda rows: count(rows, LEDGER_ENTRY, **write_metrics),
    )


def replace_file_facts(
    load: Load, lines: DataFrame, audit: AuditInfo, count: MetricsRecorder = uncounted
) -> None:
    """Load complete files, replacing their existing rows; total lines and misnamed files count as skipped."""
    load.delete_from((FLOW_FACT, UNMAPPED_FLOWS), get_file_keys(lines))
    dated_lines = count(
        with_flow_date(lines),
        LEDGER_ENTRY,
        rows_read="count(*)",
        rows_skipped=f"count_if(NOT {IS_CLEAN})",
    )
    append_facts(load, clean_dated_lines(dated_lines), audit, count)


def load_flow_star(
    warehouse: Warehouse, lines: DataFrame, initial: FlowDimensions, audit: AuditInfo
) -> None:
    """Load complete flow files into the star schema; reloading a file replaces its rows.

    The dimensions are committed first, so their ids survive a failure of the much larger fact load.
    """
    with warehouse.load() as load:
        update_dimensions(load, clean_flows(lines), initial, audit)
    with warehouse.load() as load:
        replace_file_facts(load, lines, audit)


def replay_quarantine(load: Load, initial: FlowDimensions, audit: AuditInfo) -> None:
    """Reprocess the quarantined rows, moving those whose labels now resolve to the fact table."""
    quarantined_rows = load.read(UNMAPPED_FLOWS).drop(*MISSING_FLAGS)
    update_dimensions(load, quarantined_rows, initial, audit)
    load.clear(UNMAPPED_FLOWS)
    append_facts(load, quarantined_rows, audit)


def get_replay_outcomes(
    snapshot: Snapshot, previous_quarantine: DataFrame
) -> DataFrame:
    """Return each previously quarantined row's current status (`loaded` or `quarantined`) and missing-lookup flags."""
    labels = previous_quarantine.selectExpr(
        *LINE_KEY, *(f"{trimmed(name)} AS {name}" for name in LOOKUP_LABELS.values())
    )
    current_rows = union_by_name(
        snapshot.read(FLOW_FACT).selectExpr(
            "*", "'loaded' AS status", *(f"false AS {flag}" for flag in MISSING_FLAGS)
        ),
        snapshot.read(UNMAPPED_FLOWS)
        .drop(*LOOKUP_LABELS.values())
        .selectExpr("*", "'quarantined' AS status"),
    )
    return current_rows.join(labels.distinct(), list(LINE_KEY)).select(
        *LINE_KEY,
        "kind",
        "flow_date",
        *LOOKUP_LABELS.values(),
        "net_volume",
        "net_value",
        "usd",
        *MISSING_FLAGS,
        "status",
        "combo_id",
    )


def _with_labels(rows: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the three lookup ids of each row's combination, with their trimmed keys as the label columns."""
    lookup_keys = broadcast_if_small(
        snapshot.read(FLOW_LOOKUPS).selectExpr("lookup_id", trimmed("lookup_key"))
    )
    rows = rows.join(
        broadcast_if_small(snapshot.read(FLOW_COMBOS).select("combo_id", *COMBO_KEY)),
        "combo_id",
    )
    for kind, label in LOOKUP_LABELS.items():
        rows = rows.join(lookup_keys.toDF(f"{kind}_id", label), f"{kind}_id", "left")
    return rows


def read_labelled_facts(snapshot: Snapshot) -> DataFrame:
    """Return the stored facts with the ids and labels of their combination."""
    return _with_labels(snapshot.read(FLOW_FACT), snapshot)


def compute_combo_usage(
    snapshot: Snapshot, labels: DataFrame, previous_combos: DataFrame
) -> DataFrame:
    """Return the id and row count of each combination in use; `stored_combo_id` is null if the id is new."""
    usage_counts = (
        resolve_labels(labels, snapshot.read(FLOW_LOOKUPS))
        .groupBy(
            *exprs(*COMBO_KEY, f"{trimmed('market_type_name')} AS market_type_name")
        )
        .agg(*exprs("sum(row_count) AS row_count"))
    )
    combos = (
        snapshot.read(FLOW_COMBOS)
        .groupBy(*COMBO_KEY)
        .agg(
            *exprs(
                "max(combo_id) AS combo_id",
                "max_by(added_date, combo_id) AS added_date",
            )
        )
    )
    previous_ids = previous_combos.selectExpr("combo_id AS stored_combo_id")
    return (
        usage_counts.join(combos, list(COMBO_KEY))
        .join(previous_ids, F.expr("combo_id = stored_combo_id"), "left")
        .select(
            "client_type_id",
            "market_type_name",
            "sector_id",
            "stored_combo_id",
            "combo_id",
            "added_date",
            "row_count",
        )
    )


def compute_combo_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate the stored facts by kind and combination."""
    totals = (
        snapshot.read(FLOW_FACT)
        .groupBy("kind", "combo_id")
        .agg(
            *exprs(
                "count(*) AS fact_rows",
                f"{total('net_value')} AS net_value",
                f"{total('usd')} AS usd",
                "max(flow_date) AS last_date",
            )
        )
    )
    return _with_labels(totals, snapshot).selectExpr(
        "kind",
        "client_type_id",
        "market_type_name",
        "sector_id",
        "combo_id",
        "fact_rows",
        "net_value",
        "usd",
        "last_date",
    )
