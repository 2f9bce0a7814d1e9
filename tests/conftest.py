"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.compare import connect
from tests.helpers import simulate_large_tables, exhaustive
from tillbook import Warehouse
from tillbook.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # Limit JIT compilation: on tables this small, optimizing generated code takes far longer than running it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=[exhaustive("small"), "large"])
def any_size(request, spark):
    """Run a test with the default query plans and with those for tables too large to broadcast or sort in one task."""
    if request.param == "small":
        yield
    else:
        with simulate_large_tables(spark):
            yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def ask(spark, folder):
    """Yield a helper that runs a Spark query and returns a DuckDB SQL runner over its `result` and the `folder` tables."""
    with connect(folder) as conn:

        def run_query(query):
            conn.register("result", query(spark, folder).toArrow())
            return conn.sql

        yield run_query
