"""Streaming change data capture (CDC) replication from the change log.

The streaming state holds the net change for every key ever changed, including deletes. Late or
duplicate changes are compared against that state and cannot overwrite newer ones. Each micro-batch
then writes the net result for the affected keys, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_LIST,
    INVENTORY,
    PAYMENT,
    PAYMENT_LEDGER,
    RENTAL,
)
from reelshift.operators.changes import DELETED, apply_patches
from reelshift.operators.keys import key_pushdown_filter, materialize_sorted
from reelshift.operators.skew import lookup_join
from reelshift.plans import views
from reelshift.plans.migration.loader import Migration
from reelshift.scratch import drop_scratch_tables, materialized
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.change_log import compact_to_patches, compact_to_rows
from reelshift.streaming.runner import MicroBatchConfig, run_stream


def stream_replicate_rentals(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Replicate puts and deletes from the change log to the migrated rentals."""
    migration = Migration(spark, source, target)
    change_log = migration.source.stream("change_log", pace.files_per_batch)
    rental = migration.loaded(RENTAL)
    changes = compact_to_rows(change_log, RENTAL, "put", "delete")
    run_stream(
        changes,
        lambda batch_df, _: rental.upsert(batch_df),
        migration.target,
        RENTAL.name,
        pace,
    )
    return rental.read()


def stream_replicate_payments(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Replicate new and corrected payments to the payment table and its exact-amount ledger.

    The ledger, which reports read, is written first. If a batch fails between the two writes, it
    is replayed and brings the tables back in sync. Returns the ledger.
    """
    migration = Migration(spark, source, target)
    change_log = migration.source.stream("change_log", pace.files_per_batch)
    payment, ledger = map(migration.loaded, (PAYMENT, PAYMENT_LEDGER))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        payment.upsert(ledger.upsert(batch_df))

    run_stream(
        compact_to_rows(change_log, PAYMENT, "put"),
        upsert_batch,
        migration.target,
        PAYMENT.name,
        pace,
    )
    return ledger.read()


def stream_replicate_inventory(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Replicate puts, patches and deletes from the change log to the migrated inventory.

    The state tracks when each column was last set, so a late patch still applies to columns with
    no newer change. A patch for a missing key inserts a row with the remaining columns null.
    """
    migration = Migration(spark, source, target)
    change_log = migration.source.stream("change_log", pace.files_per_batch)
    inventory = migration.loaded(INVENTORY)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as patches:
            existing_df = inventory.read().filter(
                key_pushdown_filter(patches, "inventory_id")
            )
            inventory.upsert(apply_patches(existing_df, patches, INVENTORY.key))

    patches = compact_to_patches(
        change_log, INVENTORY, INVENTORY.values, "put", "patch", "delete"
    )
    run_stream(patches, upsert_batch, migration.target, INVENTORY.name, pace)
    return inventory.read()


def stream_customer_list(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Incrementally update the stored customer list from address patches in the change log.

    Each batch rewrites only the customers at a patched address. They are upserted if the address
    resolves to a country and deleted otherwise. Addresses and customers are sorted by address once
    at startup, so that a small batch reads only a few pages of either. Returns the customer names
    and locations.
    """
    migration = Migration(spark, source, target)
    tables = migration.source
    change_log = tables.stream("change_log", pace.files_per_batch)
    customer_list = migration.loaded(CUSTOMER_LIST)
    source_customers = tables.require("rental_customer", CUSTOMER.columns)
    customers = materialize_sorted(source_customers, "address_id", "customer_id")
    base_addresses = materialize_sorted(
        tables.require("address", [*ADDRESS.columns, "phone"]), "address_id"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the patches: they are used twice, but the state must be updated only once.
        with materialized(batch_df) as patches:
            is_patched = key_pushdown_filter(patches, "address_id")
            addresses = apply_patches(
                base_addresses.filter(is_patched), patches, ADDRESS.key
            )
            enriched_addresses = views.join_address_location(
                addresses, tables["city"], "left"
            )
            affected_customers = lookup_join(
                customers.filter(is_patched), enriched_addresses, "address_id"
            )
            flagged_df = affected_customers.withColumn(
                DELETED, F.col("country").isNull()
            )
            customer_list.upsert(views.select_customer_list(flagged_df, DELETED))

    patches = compact_to_patches(
        change_log, ADDRESS, ["address", "postal_code", "city_id"], "patch"
    )
    run_stream(patches, upsert_batch, migration.target, CUSTOMER_LIST.name, pace)
    drop_scratch_tables(customers, base_addresses)
    return customer_list.read().drop("notes", "sid")
