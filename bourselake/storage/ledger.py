"""Row count reconciliation for loads, based on metrics observed during writes.

A load passes its rows through a `MetricsRecorder` wherever their outcome is known. Spark collects the metrics during
the writes themselves, so no extra scan is needed. The load is committed, together with its ledger entries, only if the
stored, quarantined and skipped row counts add up to the number of rows read.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation

from bourselake.functions.numbers import VOLUME_SUM_TYPE
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.operators.columns import AUDIT_COLUMNS, AuditInfo
from bourselake.storage.warehouse import Load, Table, Warehouse

logger = logging.getLogger(__name__)

OUTCOME_METRICS = ("rows_stored", "rows_quarantined", "rows_skipped")
METRIC_COLUMNS = {
    **dict.fromkeys(("rows_read", *OUTCOME_METRICS), "bigint"),
    "stored_quantity": VOLUME_SUM_TYPE,
}

_ENTRY_COLUMNS = {"run_id": "string", "entry": "string", **METRIC_COLUMNS}
LEDGER = Table("load_ledger", {**_ENTRY_COLUMNS, **AUDIT_COLUMNS})
REJECTED_LOADS = Table("refused_loads", LEDGER.columns)

# Observed metrics arrive through a listener event, which a busy driver may delay or drop.
_METRICS_TIMEOUT_SECONDS = 30


class UnbalancedLoadError(RuntimeError):
    """A load's row counts do not reconcile. The load is not committed, and its counts are logged to `refused_loads`."""


class MetricsRecorder(Protocol):
    """Adds aggregates over `rows` to an entry's `METRIC_COLUMNS`. The returned DataFrame must be written exactly once."""

    def __call__(self, rows: DataFrame, entry: str, **aggregates: str) -> DataFrame: ...


def uncounted(rows: DataFrame, entry: str, **aggregates: str) -> DataFrame:
    """No-op `MetricsRecorder` for loads without a ledger."""
    return rows


class _MetricsObserver(NamedTuple):
    entry: str
    rows: DataFrame
    aggregates: list[Column]
    observation: Observation

    def observed(self) -> Mapping:
        """Return the metrics observed during the write; empty on timeout or if Spark pruned a step with no rows."""
        deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
        while not self.observation._jo.future().isCompleted():
            if time.monotonic() > deadline:
                return {}
            time.sleep(0.01)
        return self.observation.get if self.observation._jo.getRow().size() else {}

    def recounted(self) -> Mapping:
        return self.rows.agg(*self.aggregates).first().asDict()


def _is_balanced(entries: Mapping[str, Counter]) -> bool:
    return all(
        entry["rows_read"] == sum(entry[metric] for metric in OUTCOME_METRICS)
        for entry in entries.values()
    )


def _aggregate_entries(
    names: Sequence[str],
    observers: Sequence[_MetricsObserver],
    get_metrics: Callable[[_MetricsObserver], Mapping],
) -> dict[str, Counter]:
    entries = {name: Counter() for name in names}
    for observer in observers:
        entries[observer.entry].update(
            {metric: int(value or 0) for metric, value in get_metrics(observer).items()}
        )
    return entries


class Ledger(NamedTuple):
    """A warehouse's load ledger, scoped to a single run."""

    warehouse: Warehouse
    run_id: str
    audit: AuditInfo

    def entries(self) -> DataFrame:
        """Return the ledger entries this run has committed so far, identified by `table_name`."""
        run_entries = self.warehouse.read(LEDGER).where(
            f"run_id = {literal(self.run_id)}"
        )
        return run_entries.selectExpr("entry AS table_name", *METRIC_COLUMNS)

    @contextmanager
    def load(self, *names: str) -> Iterator[tuple[Load, MetricsRecorder]]:
        """Begin a load that either commits with the named ledger entries or raises `UnbalancedLoadError`.

        A task retried after losing its shuffle files has its rows observed twice. A load is therefore rejected only
        if its counts still do not reconcile after being recomputed with separate scans.
        """
        observers = []

        def record_metrics(rows: DataFrame, entry: str, **aggregates: str) -> DataFrame:
            agg_columns = exprs(
                *(f"{expr} AS {name}" for name, expr in aggregates.items())
            )
            observation = Observation()
            observers.append(_MetricsObserver(entry, rows, agg_columns, observation))
            return rows.observe(observation, *agg_columns)

        with self.warehouse.load() as load:
            yield load, record_metrics
            entries = _aggregate_entries(
                names,
                observers,
                lambda observer: observer.observed() or observer.recounted(),
            )
            if not _is_balanced(entries):
                logger.warning(
                    "The observed counts of %s do not add up, and are taken again.",
                    comma_join(names),
                )
                entries = _aggregate_entries(
                    names, observers, _MetricsObserver.recounted
                )
            if not _is_balanced(entries):
                with self.warehouse.load() as rejection_load:
                    rejection_load.log(REJECTED_LOADS, self._rows(entries))
                raise UnbalancedLoadError(
                    f"The counts of {comma_join(names)} do not add up; see {REJECTED_LOADS.name}."
                )
            load.log(LEDGER, self._rows(entries))

    def _rows(self, entries: Mapping[str, Counter]) -> DataFrame:
        rows = (
            (self.run_id, name, *(entry[metric] for metric in METRIC_COLUMNS))
            for name, entry in entries.items()
        )
        values = comma_join(f"({comma_join(map(literal, row))})" for row in rows)
        return self.audit.stamp(
            self.warehouse.spark.sql(f"VALUES {values}").toDF(*_ENTRY_COLUMNS)
        ).coalesce(1)
