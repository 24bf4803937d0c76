"""Looking at the physical plans that jobs run."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(rows: DataFrame) -> str:
    """Return a DataFrame's physical plan, in which every step stands above its inputs."""
    return rows._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(
    patch: pytest.MonkeyPatch, note: Callable[[str], object]
) -> None:
    """Hand the plan of everything that is written as Parquet to `note`."""
    write = DataFrameWriter.parquet

    def noting(writer: DataFrameWriter, path: str) -> None:
        note(get_physical_plan(writer._df))
        write(writer, path)

    patch.setattr(DataFrameWriter, "parquet", noting)
