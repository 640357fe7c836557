"""Select a subset of the source that can be migrated independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import get_foreign_key
from reelshift.operators.frames import union_by_name
from reelshift.operators.keys import find_child_rows, find_referenced_rows
from reelshift.plans.audits.store_chains import (
    get_key_column,
    to_row_references,
    with_ancestor_stores,
)
from reelshift.scratch import materialize
from reelshift.sources import Source, SourceLike, open_source


def migration_wave(
    spark: SparkSession, source: SourceLike, *, country: str = "Orvanthia"
) -> DataFrame:
    """Select one country's stores and their dependencies for a staged migration.

    The seed rows, flagged `starting`, are those stores, their inventory and its rentals. The wave
    also includes every row they transitively reference. A store added as a dependency includes its
    address and manager, but not its inventory. Returns each row's table and its key as `row_id`.
    """
    tables = open_source(spark, source)
    seeds = _select_seed_rows(tables, country)
    dependencies = _find_dependencies(
        tables, seeds["store"], seeds["inventory"], seeds["rental"]
    )
    return union_by_name(
        [
            *(
                to_row_references(name, df, "true AS starting")
                for name, df in seeds.items()
            ),
            *(
                to_row_references(name, df, "false AS starting")
                for name, df in dependencies.items()
            ),
        ]
    )


def _select_seed_rows(tables: Source, country: str) -> dict[str, DataFrame]:
    def select_children(parent_df: DataFrame, parent: str, child: str) -> DataFrame:
        return find_child_rows(tables[child], parent_df, get_foreign_key(child, parent))

    addresses = select_children(
        tables["city"].filter(F.col("country") == country), "city", "address"
    )
    stores = materialize(
        select_children(addresses, "address", "store").select("store_id")
    )
    inventory = materialize(
        select_children(stores, "store", "inventory").select("inventory_id", "film_id")
    )
    rentals = select_children(inventory, "inventory", "rental").select(
        "rental_id", "customer_id", "staff_id"
    )
    return {"store": stores, "inventory": inventory, "rental": materialize(rentals)}


def _find_dependencies(
    tables: Source, seed_stores: DataFrame, inventory: DataFrame, rentals: DataFrame
) -> dict[str, DataFrame]:
    def select_referenced(name: str, *key_dfs: DataFrame) -> DataFrame:
        return find_referenced_rows(tables[name], get_key_column(name), *key_dfs)

    renters = select_referenced("rental_customer", rentals.select("customer_id"))
    customers = materialize(renters.select("customer_id", "store_id", "address_id"))
    rental_staff = select_referenced("staff", rentals.select("staff_id"))
    store_ids = union_by_name(
        df.select("store_id") for df in (seed_stores, customers, rental_staff)
    )
    stores = select_referenced(
        "store", with_ancestor_stores(store_ids, tables["store"], tables["staff"])
    )
    addresses = select_referenced(
        "address", stores.select("address_id"), customers.select("address_id")
    )
    return {
        "store": stores.join(seed_stores, "store_id", "left_anti"),
        "staff": select_referenced(
            "staff", rentals.select("staff_id"), stores.select("manager_staff_id")
        ),
        "rental_customer": customers,
        "film": select_referenced("film", inventory.select("film_id")),
        "address": addresses,
        "city": select_referenced("city", addresses.select("city_id")),
    }
