"""Compare named queries with their reference SQL on generated, edge-case and empty data, using small- and large-table plans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import ArithmeticException

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.compare import assert_matches_sql
from tests.helpers import simulate_large_tables, exhaustive, get_query_plan, settings
from tillbook.queries.catalog import has_sql, discover_queries, load_sql

QUERIES = discover_queries()
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ExistingRDD",
)
# These queries return a row for every day, so their edge-case tables span a few years instead of millennia.
DAILY_SERIES_QUERIES = ("unusual_order_days", "daily_recency_segments", "order_backlog")


@pytest.fixture(
    scope="module",
    params=[
        "generated",
        exhaustive("awkward"),
        "awkward_as_if_large",
        exhaustive("empty"),
    ],
)
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Return a future for each selected query's check. Checks run concurrently, since each uses only about one core."""
    kind = request.param
    tmp_dir = tmp_path_factory.mktemp(request.param)
    folder, session_context = {
        "generated": lambda: (str(data_dir / "sf0.01"), nullcontext()),
        "awkward": lambda: (
            write_edge_case_tables(tmp_dir, seed=2),
            settings(spark, {"spark.sql.session.timeZone": "America/New_York"}),
        ),
        "awkward_as_if_large": lambda: (
            write_edge_case_tables(tmp_dir, seed=3),
            simulate_large_tables(spark),
        ),
        "empty": lambda: (write_empty_tables(tmp_dir), nullcontext()),
    }[kind]()
    folders = dict.fromkeys(QUERIES, folder)
    if kind.startswith("awkward"):
        short_range_folder = write_edge_case_tables(
            tmp_dir / "near", seed=3, stray_days=("2013-03-01", "2018-03-01")
        )
        folders.update(dict.fromkeys(DAILY_SERIES_QUERIES, short_range_folder))
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with session_context, ThreadPoolExecutor(6) as pool:
        query_names = [
            params["name"] for params in selected_params if params["outcomes"] == kind
        ]
        return {
            name: pool.submit(check, spark, name, folders[name], kind)
            for name in query_names
        }


def check(spark, name: str, folder: str, kind: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not [node for node in UNSCALABLE_NODES if node in get_query_plan(result_df)]
    if name == "assign_serial" and kind.startswith("awkward"):
        # These tables already contain the maximum possible row ID, so assigning another overflows.
        with pytest.raises(ArithmeticException):
            result_df.collect()
    elif has_sql(name):
        assert_matches_sql(result_df, load_sql(name), folder)
    else:
        assert bool(result_df.collect()) == (kind != "empty")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
