import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests import odd_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tables are tiny, so favor fast JIT compilation over fully optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:MetaspaceSize=1g"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample grocery dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset with enough stores to measure forecast accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture
def inputs(spark, tmp_path) -> Path:
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
