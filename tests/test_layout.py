"""Tests that clustered tables preserve all rows and that file statistics let lookups skip most files."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.helpers import collect_rows, get_query_plan, settings
from tillbook import read_star
from tillbook.jobs.layout import ClusteredTables, compact
from tillbook.runtime.session import SPLIT_ROWS_KEY

MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "128",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SPLIT_ROWS_KEY: "50",
}


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def location(spark, star, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("clustered")
    with settings(spark, MANY_FILES_CONF):
        ClusteredTables(spark, str(output_dir)).write(star)
    return output_dir


def test_clustering_does_not_drop_or_duplicate_rows(spark, star, location):
    clustered_df = ClusteredTables(spark, str(location)).by_date(
        date(1900, 1, 1), date(2100, 1, 1)
    )
    assert_same_rows(clustered_df.collect(), star.sales_orders.collect())


@pytest.mark.parametrize("column", ["customer_id", "product_id"])
def test_min_max_bounds_let_average_id_lookup_skip_most_files(star, location, column):
    ids_per_file = [
        pq.read_table(file)[column].drop_null().to_pylist()
        for file in location.glob("sales_orders/*/*.parquet")
    ]
    bounds = [(min(ids), max(ids)) for ids in ids_per_file if ids]
    lookup_keys = collect_rows(star.sales_orders.select(column).dropna().distinct())
    avg_files_scanned = sum(
        low <= key <= high for key in lookup_keys for low, high in bounds
    ) / len(lookup_keys)
    assert avg_files_scanned < 0.4 * len(ids_per_file)


def test_date_lookup_prunes_partitions_by_year(spark, location):
    plan = get_query_plan(
        ClusteredTables(spark, str(location)).by_date(
            date(2016, 3, 1), date(2016, 3, 31)
        )
    )
    assert "order_year" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_reading_incomplete_clustered_copy_raises(spark, star, tmp_path):
    star.sales_orders.write.parquet(str(tmp_path / "sales_orders"))
    with pytest.raises(FileNotFoundError):
        ClusteredTables(spark, str(tmp_path)).by_customer("C1")


def test_compaction_merges_small_files_in_key_order(spark, warehouse):
    with warehouse.transaction() as tx:
        for start in range(3):
            tx.append("numbers", spark.range(start, 30, 3))
        compact(tx, "numbers")
    assert len(warehouse.read("numbers").inputFiles()) == 1
    assert collect_rows(warehouse.read("numbers")) == list(range(30))
