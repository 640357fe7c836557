"""Reassign all inventory to a single store."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.errors import UnknownCountryError, VerificationError
from reelshift.model import ADDRESS, CITY, INVENTORY, STORE, Layout
from reelshift.operators.frames import prepend_literals, single_row, union_by_name
from reelshift.plans.maintenance.openings import with_country_id, write_openings
from reelshift.plans.migration.loader import Migration
from reelshift.scratch import materialized
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.change_log import CHANGE_ORDER

_STORE_AUDIT = Layout(
    "inventory_store_audit",
    (),
    {"phase": "string", "store_id": "bigint", "copies": "bigint"},
)


@dataclass(frozen=True)
class NewStore:
    """A store to open, with its address and city. Existing rows with these ids are overwritten."""

    store_id: int = 3
    manager_staff_id: int = 1
    address_id: int = 999
    address: str = "7 Lantern Row"
    city_id: int = 999
    city: str = "Quellmoor"
    country: str = "Orvanthia"


def open_store(migration: Migration, store: NewStore) -> None:
    """Upsert the store with its address and city. Raises before writing if the country is unknown."""
    spark = migration.spark
    country_row = with_country_id(
        single_row(spark, country=store.country), migration.source
    ).first()
    if country_row.country_id is None:
        raise UnknownCountryError(f"no country is called {store.country!r}")
    order_values = dict.fromkeys(CHANGE_ORDER, 0)
    request = single_row(
        spark, **order_values, **asdict(store), country_id=country_row.country_id
    )
    id_casts = {
        name: F.col(name).cast("bigint")
        for name in request.columns
        if name.endswith("_id")
    }
    # Materialize to prevent constant folding of the ids, which would cause nested loop joins.
    with materialized(request.withColumns(id_casts)) as materialized_request:
        write_openings(migration, materialized_request)


def relocate_inventory(migration: Migration, store_id: int) -> DataFrame:
    """Assign all inventory to `store_id` and verify that every row was updated.

    Returns the `copies` per `store_id` for each `phase` (before and after), also saved to
    `inventory_store_audit`. Rerunning the same relocation preserves the original before counts.
    """
    inventory = migration.current(INVENTORY)
    inventory_table, audit_table = map(
        migration.target.table, (INVENTORY, _STORE_AUDIT)
    )
    metadata = {"store_id": store_id}
    in_target_store = F.col("store_id").eqNullSafe(store_id)

    def count_by_store(df: DataFrame, phase: str) -> DataFrame:
        return prepend_literals(
            df.groupBy("store_id").agg(F.count("*").alias("copies")), phase=phase
        )

    is_rerun = (
        audit_table.note == metadata
        and inventory_table.is_loaded
        and inventory.filter(~in_target_store).isEmpty()
    )
    if not is_rerun:
        audit_table.replace(count_by_store(inventory, "before"), metadata)
        inventory_table.replace(inventory.withColumn("store_id", F.lit(store_id)))

    is_before = F.col("phase") == "before"
    copies = F.col("copies")
    phase_counts = audit_table.read().filter(is_before), count_by_store(
        inventory_table.read(), "after"
    )
    audit_table.replace(union_by_name(phase_counts), metadata)
    totals = F.sum(F.when(is_before, copies)), F.sum(
        F.when(~is_before & in_target_store, copies)
    )
    expected_count, actual_count = audit_table.read().agg(*totals).first()
    if expected_count != actual_count and not is_rerun:
        raise VerificationError(
            f"{actual_count} of {expected_count} copies are in store {store_id}"
        )
    return audit_table.read()


def audit_inventory_stores(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    store_id: int = NewStore.store_id,
) -> DataFrame:
    """Move all inventory to one store and return the counts per store before and after."""
    return relocate_inventory(Migration(spark, source, target), store_id)


def move_stock_to_new_store(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    store: NewStore = NewStore(),
) -> DataFrame:
    """Open a store with its city and address, then move all inventory to it.

    Staff and customers are not reassigned. Returns each inventory item with its store id in the
    source, its new store id, and the new store's address, city and country ids read from the target.
    """
    migration = Migration(spark, source, target)
    inventory = migration.source.require(
        "inventory", ["inventory_id", "film_id", "store_id"]
    )
    if migration.target.table(INVENTORY).is_loaded:
        target_inventory = migration.current(INVENTORY).drop("store_id")
        inventory = target_inventory.join(
            inventory.drop("film_id"), "inventory_id", "left"
        )
    open_store(migration, store)
    relocate_inventory(migration, store.store_id)

    location_ids = {"store_id": store.store_id}
    for layout, foreign_key in (
        (STORE, "address_id"),
        (ADDRESS, "city_id"),
        (CITY, "country_id"),
    ):
        (key,) = layout.key
        (row,) = (
            migration.current(layout).filter(F.col(key) == location_ids[key]).collect()
        )
        location_ids[foreign_key] = row[foreign_key]
    inventory = inventory.withColumnRenamed("store_id", "old_store_id")
    return inventory.withColumns(
        {name: F.lit(value).cast("bigint") for name, value in location_ids.items()}
    )
