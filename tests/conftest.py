"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from meterline import build_session, workspace
from tests.odd_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Tests run thousands of tiny stages, so cache generated code and use small memory pages.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("meterline-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the snapshots the test has left in the checkpoint root."""
    root = Path(workspace.get_checkpoint_root(spark).removeprefix("file:"))
    existing_snapshots = set(root.glob("*-snapshot-*"))
    return lambda: set(root.glob("*-snapshot-*")) - existing_snapshots


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("odd")), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
