"""Registry of all named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.accounts import queries as accounts
from bourselake.plans.flows import queries as flows
from bourselake.plans.ingest import queries as ingest
from bourselake.plans.landing import queries as landing
from bourselake.plans.master import queries as master
from bourselake.plans.off_market import queries as off_market
from bourselake.plans.prices import queries as prices
from bourselake.plans.quotes import queries as quotes
from bourselake.plans.reports import queries as reports
from bourselake.plans.workbooks import queries as workbooks
from bourselake.streaming import queries as streaming

# Every public function defined in a `queries` module is registered as a named query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        flows,
        prices,
        landing,
        ingest,
        quotes,
        off_market,
        workbooks,
        reports,
        master,
        accounts,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
