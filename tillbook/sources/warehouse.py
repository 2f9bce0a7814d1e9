"""Versioned Parquet tables with atomic multi-table commits.

Data directories are immutable. Each version is a small JSON manifest listing the directories of every
table, so a commit updates all tables atomically and a job that fails before committing changes nothing.
The manifest also stores progress markers (`marks`), which let a job commit its progress together with
its output and restart safely. Earlier versions remain readable. Use one writer at a time.

Order lines are partitioned by order year, so reads and rewrites can skip unrelated years.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.keys import (
    get_last_per_key,
    semi_join_stored,
    union_all,
    without_keys,
)
from tillbook.runtime.files import Location, read_parquet
from tillbook.runtime.scratch import materialize, temporary_scratch
from tillbook.runtime.session import open_output_files
from tillbook.schema import SALES_ORDERS, STAR_TABLES, Star, Table

logger = logging.getLogger(__name__)

_YEAR_PARTITION_COLUMN = "order_year"
# Once a task has this many year partitions open, it sorts its remaining rows instead of opening more files.
_MAX_OPEN_PARTITIONS = 16


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this transaction began."""


class UnknownTableError(LookupError):
    """The requested table does not exist in the warehouse."""


class StoredTable(NamedTuple):
    """Table metadata: column types by name and the paths of the Parquet data directories."""

    types: dict[str, str]
    paths: list[str]

    @classmethod
    def of(cls, table: Table, *paths: str) -> StoredTable:
        """Build metadata from a table definition and, optionally, existing Parquet paths."""
        return cls({field.name: field.type for field in table.fields}, list(paths))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(
            spark,
            ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items()),
            *self.paths,
        )

    def in_years(self, years: Container[int] | None) -> StoredTable:
        """Prune the paths to those that may contain rows for `years`. Keep all paths if `years` is None."""
        if years is None:
            return self
        return self._replace(
            paths=[
                path
                for path in self.paths
                if (year := _parse_partition_year(path)) is None or year in years
            ]
        )


class Snapshot:
    """The tables and progress markers of one version, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, StoredTable],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, including any lineage columns added by jobs (such as `file_name` and `change_id`).

        If `keys_df` is given, filter to those keys first so that other rows skip the join with amendments.
        """
        if name not in self.tables:
            raise UnknownTableError(
                f"no table {name!r}; the warehouse holds {sorted(self.tables)}"
            )
        df = self.tables[name].read(self.spark)
        return self._amended(
            name,
            df if keys_df is None else semi_join_stored(df, keys_df, keys_df.columns),
            keys_df,
        )

    def rows(self, table: Table, years: Container[int] | None = None) -> DataFrame:
        """Read a table's declared columns, returning an empty DataFrame if it does not exist yet.

        If `years` is given, partitions for other order years are pruned.
        """
        paths = (
            self.tables[table.name].in_years(years).paths
            if table.name in self.tables
            else []
        )
        return self._amended(table.name, read_parquet(self.spark, table.ddl, *paths))

    def appended_since(self, earlier: Snapshot, name: str) -> DataFrame:
        """Return the rows appended since an earlier snapshot. The table must not have been rewritten in between."""
        table = self.tables[name]
        old_paths = set(earlier.tables[name].paths) if name in earlier.tables else set()
        if not old_paths.issubset(table.paths):
            raise ValueError(f"{name!r} was rewritten after version {earlier.version}")
        return StoredTable(
            table.types, [path for path in table.paths if path not in old_paths]
        ).read(self.spark)

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def star(self) -> Star:
        """Return the five star schema tables, pinned to their current state."""
        return Star(Snapshot(self.spark, self.version, self.tables, self.marks).rows)

    def _amended(
        self, name: str, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if _amendments(name) not in self.tables:
            return df
        latest_df = self._latest_amendments(name, keys_df)
        return df.join(latest_df, df.columns[0], "left_anti").union(
            latest_df.filter("not is_gone").select(*df.columns)
        )

    def _latest_amendments(
        self, name: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        amendments_df = self.read(_amendments(name), keys_df)
        return get_last_per_key(
            amendments_df, amendments_df.columns[0], ["amended_in"]
        ).drop("amended_in")


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, warehouse: Warehouse, base: Snapshot):
        super().__init__(base.spark, base.version + 1, base.tables, base.marks)
        self.base = base
        self._warehouse = warehouse
        self._lock = Lock()

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema, replacing any table with the same name."""
        self.drop(table.name)
        self.tables[table.name] = StoredTable.of(table)

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)
        self.tables.pop(_amendments(name), None)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the rows read back from storage."""
        self.tables[name] = self._warehouse.write(name, _sort_for_write(name, df))
        self.tables.pop(_amendments(name), None)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df`, adding any new columns to the schema. Return the appended rows read back from storage."""
        self.fold_in_amendments(name)
        added = self._warehouse.write(name, _sort_for_write(name, df))
        with self._lock:
            self.tables[name] = _merge_table_metadata(
                self.tables.get(name, StoredTable({}, [])), added
            )
        return added.read(self.spark)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        affected_df: DataFrame | None = None,
    ) -> None:
        """Rewrite a table by applying `transform` to its rows.

        For order lines, `affected_df` may supply the stored `order_date` of every updated or deleted
        row. Partitions for other years are then left unchanged and are not passed to `transform`.
        Rows are written to their year partitions in input order, so tasks need not buffer them for a sort.
        """
        self.fold_in_amendments(name)
        table = to_rewrite = self.tables[name]
        if affected_df is not None and any(
            _parse_partition_year(path) is not None for path in table.paths
        ):
            to_rewrite = table.in_years(
                {
                    row[0]
                    for row in affected_df.select(F.year("order_date"))
                    .distinct()
                    .collect()
                }
            )
        unchanged = table._replace(
            paths=[path for path in table.paths if path not in to_rewrite.paths]
        )
        df = transform(to_rewrite.read(self.spark))
        with (
            open_output_files(df.sparkSession, _MAX_OPEN_PARTITIONS)
            if name == SALES_ORDERS.name
            else nullcontext()
        ):
            self.tables[name] = _merge_table_metadata(
                unchanged, self._warehouse.write(name, df)
            )

    def delete(
        self, name: str, keys_df: DataFrame, affected_df: DataFrame | None = None
    ) -> None:
        """Delete the rows matching the distinct keys in `keys_df`. See `rewrite` for `affected_df`."""
        self.rewrite(
            name,
            lambda stored_df: stored_df.join(keys_df, keys_df.columns, "left_anti"),
            affected_df,
        )

    def upsert(
        self, name: str, df: DataFrame, key: str, affected_df: DataFrame | None = None
    ) -> None:
        """Upsert `df` by `key`, replacing matching rows and inserting the rest."""
        if name in self.tables:
            self.rewrite(
                name,
                lambda stored_df: union_all([without_keys(stored_df, df, key), df]),
                affected_df,
            )
        else:
            self.replace(name, df)

    def amend(self, name: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert the row in `df` for each key in `keys_df`, deleting keys that have no row in `df`.

        `keys_df` must contain distinct values of the table's first column. Only the changes are written,
        to the merge-on-read table `<name>_amendments`. This suits streaming micro-batches, one per
        transaction. Any other write to the base table compacts its amendments.
        """
        amendments_df = keys_df.join(
            df.withColumn("is_gone", F.lit(False)), keys_df.columns, "left"
        ).fillna({"is_gone": True})
        self.append(
            _amendments(name),
            amendments_df.withColumn("amended_in", F.lit(self.version).cast("bigint")),
        )
        self.tables[name] = _merge_table_metadata(
            self.tables[name], StoredTable(dict(df.dtypes), [])
        )

    def fold_in_amendments(self, name: str) -> None:
        """Compact any amendments into the base table."""
        if _amendments(name) in self.tables:
            latest_df = materialize(self._latest_amendments(name))
            keys_df = latest_df.select(latest_df.columns[0])
            upserts_df = latest_df.filter("not is_gone").drop("is_gone")
            self.drop(_amendments(name))
            affected_df = self.read(name, keys_df)
            self.rewrite(
                name,
                lambda df: union_all(
                    [df.join(keys_df, keys_df.columns, "left_anti"), upserts_df]
                ),
                affected_df,
            )


class Warehouse:
    """The versioned tables under `location`, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, Location(spark, location).qualified())

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse. Raise if it is missing, so a mistyped path is not treated as empty."""
        warehouse = cls(spark, location)
        if not warehouse._version_file(1).exists():
            raise FileNotFoundError(f"no warehouse at {location}")
        return warehouse

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a snapshot of `version` (default: latest). Version 0 is the state before the first commit."""
        if version is None:
            version = self._latest_version()
        elif version and not self._version_file(version).exists():
            raise FileNotFoundError(f"{self.location} has no version {version}")
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self._version_file(version).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def star(self, version: int | None = None) -> Star:
        """Return the five star schema tables as of `version` (default: latest)."""
        return self.snapshot(version).star()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block as one version, or none if the block raises.

        Intermediate results are only valid inside the block; afterwards, read its output from the warehouse.
        """
        base = self.snapshot()
        tx = Transaction(self, base)
        with temporary_scratch(self.spark):
            yield tx
        if (tx.tables, tx.marks) == (base.tables, base.marks):
            return
        manifest = {
            "tables": {name: table._asdict() for name, table in tx.tables.items()},
            "marks": tx.marks,
        }
        try:
            self._version_file(tx.version).publish_text(json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {tx.version} of {self.location} exists already"
            ) from error
        changed_tables = sorted(
            name
            for name in tx.tables | base.tables
            if tx.tables.get(name) != base.tables.get(name)
        )
        logger.info(
            "published version %d of %s, changing %s",
            tx.version,
            self.location,
            changed_tables,
        )

    def run_once(self, step: str, job: Callable[[Transaction], Any]) -> bool:
        """Run `job` in a transaction unless `step` has already been committed. Return whether it ran."""
        with self.transaction() as tx:
            if step in tx.marks:
                logger.info("%s was done in version %d", step, tx.marks[step])
                return False
            job(tx)
            tx.marks[step] = tx.version
        return True

    def adopt(self, source: Snapshot) -> Warehouse:
        """Shallow-clone the five star schema tables from `source` without copying or modifying their files."""
        with self.transaction() as tx:
            for table in STAR_TABLES:
                tx.create(table)
                for name in source.tables.keys() & {
                    table.name,
                    _amendments(table.name),
                }:
                    tx.tables[name] = source.tables[name]
                # Compact now: amendments are ordered by the source's version numbers, which don't apply here.
                tx.fold_in_amendments(table.name)
        return self

    def write(self, name: str, df: DataFrame) -> StoredTable:
        """Write `df` to new data directories, which are invisible to readers until a transaction commits them.

        Data is retained for every version, so it is compressed with Zstandard unless the session sets a codec.
        """
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        data_dir = self.location / "data" / name / uuid4().hex
        if name != SALES_ORDERS.name:
            df.write.parquet(str(data_dir), compression=codec)
            return StoredTable(dict(df.dtypes), [str(data_dir)])
        with_year_df = df.withColumn(_YEAR_PARTITION_COLUMN, F.year("order_date"))
        with_year_df.write.partitionBy(_YEAR_PARTITION_COLUMN).parquet(
            str(data_dir), compression=codec
        )
        return StoredTable(
            dict(df.dtypes),
            [
                str(data_dir / year)
                for year in data_dir.subfolders(f"{_YEAR_PARTITION_COLUMN}=")
            ],
        )

    def _version_file(self, version: int) -> Location:
        return self.location / "versions" / f"{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _amendments(name: str) -> str:
    return f"{name}_amendments"


def _sort_for_write(name: str, df: DataFrame) -> DataFrame:
    """Sort order lines within partitions by year and row ID to enable data skipping on ID range scans."""
    return (
        df.sortWithinPartitions(F.year("order_date"), SALES_ORDERS.key)
        if name == SALES_ORDERS.name
        else df
    )


def _parse_partition_year(path: str) -> int | None:
    """Parse the order year from a partition path. Return None for other paths, which may contain any year."""
    column, _, value = path.rpartition("/")[2].partition("=")
    return int(value) if column == _YEAR_PARTITION_COLUMN and value.isdigit() else None


def _merge_table_metadata(table: StoredTable, added: StoredTable) -> StoredTable:
    mismatched_columns = [
        name
        for name, dtype in added.types.items()
        if table.types.get(name, dtype) != dtype
    ]
    if mismatched_columns:
        raise TypeError(
            f"the types of {mismatched_columns} differ from the stored ones"
        )
    return StoredTable(table.types | added.types, table.paths + added.paths)
