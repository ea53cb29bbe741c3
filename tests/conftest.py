"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quoteloom.operators.series import SPLIT_ROWS_KEY
from quoteloom.session import build_session
from tests.builders import session_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in an unusual time zone, to catch results that depend on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("quoteloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory of realistic test tables."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return a data directory a tenth the size of `data_dir`, for training and brute-force tests."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables covering ties, nulls and other edge cases."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture
def split_series(spark: SparkSession) -> Iterator[None]:
    """Force splitting of any series that exceeds one task's share of the rows, regardless of its length."""
    with session_settings(spark, {SPLIT_ROWS_KEY: "1"}):
        yield


@pytest.fixture
def work(tmp_path) -> str:
    """Return an empty directory for job output."""
    return str(tmp_path)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
