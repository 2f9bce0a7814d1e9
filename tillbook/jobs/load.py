"""Load flat order files into a warehouse.

Every load validates before writing, never modifies an existing row, and skips keys that are already
stored or appear earlier in the input, so loads are idempotent. Invalid records are written to the
`quarantine` table as received, with their validation errors. Each inserted row records its source in the
lineage columns `file_name` and `record_no`. Lines of a merged account are assigned to the surviving account.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import names
from tillbook.operators.components import relabel
from tillbook.operators.keys import (
    anti_join_stored,
    get_first_per_key,
    semi_join_stored,
    union_all,
)
from tillbook.operators.lookup import lookup
from tillbook.plans import normalize
from tillbook.plans.records import checked_records, invalid_records, cast_extract
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.schema import CUSTOMERS, PRODUCTS, REGIONS, SALES_ORDERS, Table
from tillbook.sources.csv_files import read_records, parse_records
from tillbook.sources.warehouse import Transaction, Warehouse

FILES_PER_COMMIT = 10_000

_ADDED_COUNT_COLUMNS = {
    SALES_ORDERS: "lines_added",
    CUSTOMERS: "customers_added",
    PRODUCTS: "products_added",
    REGIONS: "regions_added",
}


def load_csv_folder(spark: SparkSession, folder: str, location: str) -> Warehouse:
    """Load a folder of Latin-1 CSV files into the warehouse at `location`. Each file is loaded atomically."""
    warehouse = Warehouse(spark, location)
    with warehouse.transaction() as tx:
        load_csv_records(tx, read_records(spark, folder))
    return warehouse


def load_csv_records(tx: Transaction, raw_records: DataFrame) -> None:
    """Like `load_files`, but for unparsed CSV records. The records are parsed only once."""
    load_files(tx, materialize(parse_records(raw_records)))


def load_files(tx: Transaction, extract: DataFrame) -> None:
    """Load the files of an extract that have no invalid records, and list the rest in `refused_files`.

    All fields are validated in a single scan. Each table then reads only the columns it needs from the extract.
    """
    invalid = materialize(invalid_records(_with_content_hash(extract)))
    rejected = tx.replace(
        names.REJECTED_FILES,
        invalid.groupBy("file_name").agg(F.count("*").alias("invalid_rows")),
    )
    accepted = cast_extract(lookup(extract, rejected, "file_name", "left_anti"))
    run_concurrently(
        tx.spark,
        lambda: _insert_new_rows(tx, accepted),
        lambda: _append_unseen_records(tx, names.QUARANTINE, invalid, extract),
    )


def load_valid_rows(tx: Transaction, extract: DataFrame, account: bool = True) -> None:
    """Load every valid record of an extract, even if its file also contains invalid records.

    If `account` is true, the `load_outcomes` table logs each record's outcome on its
    first delivery: 'quarantined', 'already_stored', 'repeated' or 'loaded'.
    """
    stored_lines = tx.rows(SALES_ORDERS)
    hashed = _with_content_hash(extract)
    valid, invalid = run_concurrently(
        tx.spark,
        lambda: materialize(checked_records(hashed)).filter("is_valid"),
        lambda: materialize(invalid_records(hashed)),
    )
    tasks = [
        lambda: _insert_new_rows(tx, valid),
        lambda: _append_unseen_records(tx, names.QUARANTINE, invalid, extract),
    ]
    if account:
        tasks.append(
            lambda: _append_unseen_records(
                tx,
                names.LOAD_OUTCOMES,
                _classify_load_outcomes(valid, invalid, stored_lines),
                extract,
            )
        )
    run_concurrently(tx.spark, *tasks)


def load_backlog(
    warehouse: Warehouse,
    extract: DataFrame,
    files_per_commit: int = FILES_PER_COMMIT,
    max_commits: int | None = None,
) -> None:
    """Load the files not yet listed in `load_manifest`, oldest first. Each file is loaded atomically.

    Each commit writes a batch of files together with their manifest rows, so a run that fails, or
    stops after `max_commits`, can be resumed by rerunning the job.
    """
    files = materialize(
        extract.groupBy("file_name").agg(
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
            F.count("*").alias("rows_read"),
        )
    )
    for _ in count() if max_commits is None else range(max_commits):
        with warehouse.transaction() as tx:
            pending = files
            if names.LOAD_MANIFEST in tx.tables:
                pending = files.join(
                    tx.read(names.LOAD_MANIFEST), "file_name", "left_anti"
                )
            batch = materialize(
                pending.orderBy("first_record_no").limit(files_per_commit)
            )
            num_files, first, last = batch.agg(
                F.count("*"), F.min("first_record_no"), F.max("last_record_no")
            ).first()
            if num_files or names.LOAD_MANIFEST not in tx.tables:
                _load_file_batch(
                    tx, extract.filter(F.col("record_no").between(first, last)), batch
                )
        if num_files < files_per_commit:
            return


def insert_if_absent(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str] = normalize.ARRIVAL_ORDER,
) -> None:
    """Insert the first row for each key missing from `table`. Rows are not validated, and duplicates are skipped."""
    lineage = [name for name in rows.columns if name in normalize.LINEAGE_COLUMNS]
    deduped = get_first_per_key(
        rows.select(*dict.fromkeys([*table.columns, *lineage, *order_by])),
        table.key,
        order_by,
    )
    new_rows = anti_join_stored(deduped, tx.rows(table), [table.key], keys_from=rows)
    tx.append(table.name, new_rows.select(*table.columns, *lineage))


def resolve_merged_accounts(tx: Transaction, records: DataFrame) -> DataFrame:
    """Replace each merged account's id in the typed records with the id of the surviving account."""
    if names.ACCOUNT_MERGES not in tx.tables:
        return records
    survivors = tx.read(names.ACCOUNT_MERGES).selectExpr(
        "customer_id as vertex", "survivor_id as label"
    )
    return relabel(records, survivors, "customer_id")


def _insert_new_rows(
    tx: Transaction,
    records: DataFrame,
    order_by: Sequence[str] = normalize.ARRIVAL_ORDER,
) -> dict[Table, DataFrame]:
    """Insert new rows from valid records into the four tables, and return the inserted rows by table."""
    records, existing, inserted = resolve_merged_accounts(tx, records), tx.star(), {}

    def insert(table: Table, rows: DataFrame) -> None:
        inserted[table] = tx.append(table.name, rows)

    def insert_regions_then_customers() -> None:
        insert(
            REGIONS, normalize.build_new_regions(records, existing.regions, order_by)
        )
        insert(
            CUSTOMERS,
            normalize.new_customers(
                records, tx.rows(REGIONS), existing.customers, order_by
            ),
        )

    run_concurrently(
        tx.spark,
        insert_regions_then_customers,
        lambda: insert(
            PRODUCTS, normalize.new_products(records, existing.products, order_by)
        ),
        lambda: insert(
            SALES_ORDERS,
            normalize.new_order_lines(records, existing.sales_orders, order_by),
        ),
    )
    return inserted


def _load_file_batch(tx: Transaction, extract: DataFrame, batch: DataFrame) -> None:
    """Load the files in `batch` as if sequentially, and append their manifest rows."""
    invalid = materialize(
        lookup(
            invalid_records(_with_content_hash(extract)),
            batch,
            "file_name",
            "left_semi",
        )
    )
    valid_files = materialize(
        batch.join(invalid.select("file_name").distinct(), "file_name", "left_anti")
    )
    accepted = cast_extract(lookup(extract, valid_files, "file_name"))
    inserted, _ = run_concurrently(
        tx.spark,
        lambda: _insert_new_rows(
            tx, accepted, order_by=["first_record_no", "record_no"]
        ),
        lambda: _append_unseen_records(tx, names.QUARANTINE, invalid, extract),
    )
    rows_by_metric = {"invalid_rows": invalid} | {
        name: inserted[table] for table, name in _ADDED_COUNT_COLUMNS.items()
    }
    count_columns = ["rows_read", *rows_by_metric]
    manifest = (
        union_all(
            [
                batch,
                *(
                    rows.selectExpr("file_name", f"1 as {name}")
                    for name, rows in rows_by_metric.items()
                ),
            ]
        )
        .groupBy("file_name")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in count_columns))
        .selectExpr(
            "file_name",
            "if(invalid_rows = 0, 'loaded', 'refused') as status",
            *count_columns,
        )
    )
    tx.append(names.LOAD_MANIFEST, manifest)


def _classify_load_outcomes(
    valid: DataFrame, invalid: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return each record's load outcome. The first record per row id is loaded, unless the id is already stored."""
    lineage = ["record_no", "file_name", "content_hash"]
    valid = valid.select(*lineage, "row_id")
    occurrences = union_all(
        [valid, semi_join_stored(stored_lines.select("row_id"), valid, ["row_id"])]
    )
    duplicates = (
        occurrences.groupBy("row_id")
        .agg(
            F.count("*").alias("claims"),
            F.expr("if(any(record_no is null), null, min(record_no)) as winner"),
        )
        .filter("claims > 1")
    )
    outcome = "if(claims is null or record_no = winner, 'loaded', if(winner is null, 'already_stored', 'repeated'))"
    classified = lookup(
        valid, materialize_if_large(duplicates), "row_id", "left"
    ).withColumn("outcome", F.expr(outcome))
    quarantined = invalid.selectExpr(
        *lineage,
        "'quarantined' as outcome",
        "array_join(faults.column_name, ',') as bad_columns",
    )
    return union_all([classified, quarantined]).select(
        *lineage, "outcome", "row_id", "bad_columns"
    )


def _with_content_hash(extract: DataFrame) -> DataFrame:
    """Hash each raw record. Nulls are hashed as empty strings so that field positions affect the hash."""
    string_columns = [name for name, dtype in extract.dtypes if dtype == "string"]
    return extract.withColumn(
        "content_hash",
        F.xxhash64(*(F.coalesce(name, F.lit("")) for name in sorted(string_columns))),
    )


def _append_unseen_records(
    tx: Transaction, table_name: str, rows: DataFrame, extract: DataFrame
) -> None:
    """Append rows describing records of `extract` to a table, skipping records seen in an earlier delivery.

    A record is identified by its file name, content hash and `position` in the file, which is independent of
    the other files in a delivery. It is also matched on `record_no`, to handle files delivered in parts.
    """
    offsets = materialize_if_large(
        extract.groupBy("file_name").agg(F.min("record_no").alias("position"))
    )
    rows = lookup(rows, offsets, "file_name", "left", extract).withColumn(
        "position", F.expr("record_no - position")
    )
    if table_name in tx.tables:
        for column in ("position", "record_no"):
            rows = anti_join_stored(
                rows,
                tx.read(table_name),
                ["file_name", column, "content_hash"],
                keys_from=offsets,
            )
    tx.append(table_name, rows)
