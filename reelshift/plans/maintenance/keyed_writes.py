"""Apply the change log to the target.

Each job first loads its table if it is missing from the target. Only the net change per key is
written, so replaying a log is idempotent. The log must cover everything since the initial load,
because a late-arriving change can only be identified as stale by comparing it with newer ones.
The streaming jobs keep that history as state instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import (
    ADDRESS,
    INVENTORY,
    PAYMENT,
    PAYMENT_LEDGER,
    RENTAL,
    STAFF,
    Layout,
)
from reelshift.operators.changes import DELETED, apply_patches
from reelshift.operators.frames import count_as, build_table_report
from reelshift.operators.keys import key_pushdown_filter
from reelshift.plans.migration.loader import Migration
from reelshift.scratch import materialize
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.change_log import (
    changed_keys,
    compact_to_patches,
    compact_to_rows,
    read_change_log,
)

# Change log operation types and value columns for each table.
_CHANGE_LOG_SPECS = {
    RENTAL: (("put", "delete"), RENTAL.values),
    PAYMENT_LEDGER: (("put",), PAYMENT.values),
    INVENTORY: (("put", "patch", "delete"), INVENTORY.values),
    ADDRESS: (("patch",), ADDRESS.values),
    STAFF: (("patch",), ["password", "store_id"]),
}


def apply_changes(migration: Migration, layout: Layout) -> DataFrame:
    """Merge the change log into one table and return the net change per key, as written.

    Payments are written to the exact-amount ledger, and to the floating-point table if it is loaded.
    """
    ops, columns = _CHANGE_LOG_SPECS[layout]
    log_layout = PAYMENT if layout is PAYMENT_LEDGER else layout
    log = read_change_log(migration.source, [*layout.key, *columns])
    table = migration.loaded(layout)
    if "patch" in ops:
        changes = apply_patches(
            table.read(), compact_to_patches(log, log_layout, columns, *ops), layout.key
        )
    else:
        changes = compact_to_rows(log, log_layout, *ops)
    written = table.upsert(changes)
    if layout is PAYMENT_LEDGER and migration.target.table(PAYMENT).is_loaded:
        migration.target.table(PAYMENT).upsert(written)
    return written


def apply_change_log(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Apply the change log to rentals, payments, inventory, addresses and staff in one job.

    Returns each table's row counts before and after, and the net number of keys written and deleted.
    Films, cities and stores have separate jobs because their changes involve other tables.
    """
    migration = Migration(spark, source, target)
    migration.load_missing(list(_CHANGE_LOG_SPECS))

    def sync_table(layout: Layout) -> list[tuple[str, DataFrame]]:
        count_before = count_as(migration.current(layout), "rows_before")
        key_counts = apply_changes(migration, layout).selectExpr(
            f"count_if(NOT {DELETED}) AS keys_written",
            f"count_if({DELETED}) AS keys_deleted",
        )
        count_after = count_as(migration.current(layout), "rows_after")
        return [
            (layout.name, metric) for metric in (count_before, key_counts, count_after)
        ]

    table_metrics = run_concurrently(
        spark, [partial(sync_table, layout) for layout in _CHANGE_LOG_SPECS]
    )
    return build_table_report(
        *(metric for metrics in table_metrics for metric in metrics)
    )


def upsert_payments(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Upsert new and corrected payments with exact amounts, keeping the latest write per key."""
    return _get_updated_table(Migration(spark, source, target), PAYMENT_LEDGER)


def patch_addresses(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Apply partial updates to addresses, inserting any address that does not exist."""
    return _get_updated_table(Migration(spark, source, target), ADDRESS)


def merge_inventory_changes(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Merge inventory inserts, transfers and deletes as if they were applied sequentially."""
    return _get_updated_table(Migration(spark, source, target), INVENTORY)


def delete_rentals_by_key(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Delete every rental with a delete event in the change log, regardless of its other events."""
    migration = Migration(spark, source, target)
    keys = changed_keys(read_change_log(migration.source, RENTAL.key), RENTAL, "delete")
    rental_table = migration.target.table(RENTAL)
    rental_table.replace(migration.current(RENTAL).join(keys, "rental_id", "left_anti"))
    return rental_table.read()


def lookup_rentals_by_key(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Look up the rental for each key in the change log and flag whether it was `found`."""
    migration = Migration(spark, source, target)
    keys = materialize(
        changed_keys(read_change_log(migration.source, RENTAL.key), RENTAL)
    )
    rentals = migration.current(RENTAL).filter(key_pushdown_filter(keys, "rental_id"))
    matched = rentals.join(keys, "rental_id", "left_semi")
    return keys.join(
        matched.withColumn("hit", F.lit(True)), "rental_id", "left"
    ).select("rental_id", F.col("hit").isNotNull().alias("found"), *RENTAL.values)


def _get_updated_table(migration: Migration, layout: Layout) -> DataFrame:
    apply_changes(migration, layout)
    return migration.current(layout)
