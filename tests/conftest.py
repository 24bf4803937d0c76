"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from bourselake.session import build_session
from bourselake.sources.tables import SOURCE_TABLES
from bourselake.storage.warehouse import Warehouse
from tests.builders import write_source_tables
from tests.odd_rows import make_edge_case_tables
from tests.plans import capture_write_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use an unusual time zone to check that results do not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The tests run many tiny jobs, which are faster with only the C1 JIT compiler.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_source_tables(folder, **make_edge_case_tables())
    for name in SOURCE_TABLES:
        shutil.copyfile(
            Path(sample_dir, f"{name}.parquet"),
            folder / f"{name}.parquet" / "sample.parquet",
        )
    return str(folder)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write during a test."""
    plans = []
    capture_write_plans(monkeypatch, plans.append)
    return plans


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, so joins are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse whose path requires both URI and glob escaping."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"))
