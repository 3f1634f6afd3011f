"""Shared fixtures for the Spark session, input tables and warehouse."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.builders import DataFolder
from touchline.operators import ordered
from touchline.session import build_session
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST and a large UTC offset to expose zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Tests read stage metrics, and Spark evicts skipped stages immediately past this limit.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create an empty directory for input tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the thresholds so that small groups are split into blocks like very large ones."""
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 3)
    monkeypatch.setattr(ordered, "WHOLE_UP_TO_BLOCKS", 1)


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def fail_writing(monkeypatch):
    """Simulate a job crash: allow `after` writes to a table, then fail the next `times` writes."""

    def inject_failures(table, times: int = 1, after: int = 0) -> None:
        original_write = Warehouse._write
        failure_schedule = iter([False] * after + [True] * times)

        def failing_write(self, target, df, kind):
            if target.name == table.name and next(failure_schedule, False):
                raise OSError("simulated stop")
            return original_write(self, target, df, kind)

        monkeypatch.setattr(Warehouse, "_write", failing_write)

    return inject_failures
