"""Customer address history (SCD Type 2), reconstructed because updates overwrite the stored address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.operators.keys import union_all
from tillbook.operators.ordered import OrderedRows
from tillbook.plans.changes import deduplicate_requests
from tillbook.schema import CUSTOMERS

# Event types in sort order: stored address, address update, end marker.
_STORED, _MOVE, _END = range(3)


def build_address_history(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each stored customer's address versions and their validity periods from the update requests.

    A request that repeats the current address creates no version. Each address change closes the previous
    version, and an end marker per customer closes the last one, so no lookahead is needed.
    """
    validation_error = rules.first_match(
        rules.row_validation_cases(CUSTOMERS[name] for name in CUSTOMERS.updatable)
    )
    address = F.struct(*CUSTOMERS.updatable).alias("address")
    request_events = requests.withColumn("kind", F.lit(_MOVE))
    valid_updates = deduplicate_requests(request_events, ["update"]).filter(
        f"{validation_error} is null"
    )
    events = union_all(
        [
            valid_updates.select(
                "customer_id", "kind", "change_id", "changed_at", address
            ),
            customers.select(
                "customer_id", F.explode(F.lit([_STORED, _END])).alias("kind"), address
            ),
        ]
    )
    is_address_change = F.col("is_stored") & (F.col("address") != F.col("previous"))
    history = (
        OrderedRows.of(
            events, ["kind", "change_id"], ["customer_id"], cuts_from=request_events
        )
        .with_preceding(
            latest={
                "previous": F.col("address"),
                "is_stored": F.when(F.col("kind") == _STORED, True),
            }
        )
        .transform(lambda df: df.filter((F.col("kind") != _MOVE) | is_address_change))
        .with_preceding(
            totals={"version": F.lit(1)}, latest={"valid_from": F.col("changed_at")}
        )
    )
    return (
        history.to_df()
        .filter(F.col("kind") != _STORED)
        .selectExpr(
            "customer_id",
            "int(version) as version",
            "previous.*",
            "valid_from",
            "changed_at as valid_to",
            f"kind = {_END} as is_current",
        )
    )
