"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from tillbook.schema import TABLES
from tillbook.sources.tables import table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(table_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `table_dir`."""
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(
            f"create view {name} as select * from '{table_path(table_dir, name)}'"
        )
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, table_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, comparing floats with a small tolerance."""
    with connect(table_dir) as conn:
        expected = conn.sql(sql)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, dtypes)
        ]
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing rows, such as {missing[:3]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
