from __future__ import annotations

import os

import pytest

from paytally.session import build_session, temporary_settings
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import SMALL_PARTITION_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["groups_fit_a_task", "groups_are_oversized"])
def any_group_size(request, spark):
    """Run a test twice: with default settings, and with groups over three rows treated as skewed."""
    simulate_skew = request.param == "groups_are_oversized"
    with temporary_settings(spark, SMALL_PARTITION_CONF if simulate_skew else {}):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
