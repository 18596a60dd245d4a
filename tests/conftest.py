"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from seriesmill.session import build_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import read_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use all cores and retry a failed task once.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset so tests catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes, in write order."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_with_plan_capture(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_with_plan_capture))
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dataset(data_root, tmp_path_factory) -> str:
    """Write the smallest supplied dataset with the edge-case rows appended and return its path."""
    base_tables = read_dataset(data_root / "sf0.001")
    tables = {name: rows + EDGE_CASE_ROWS[name] for name, rows in base_tables.items()}
    return write_dataset(tmp_path_factory.mktemp("mixed"), **tables)
