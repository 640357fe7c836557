"""Shared helpers for jobs that traverse foreign keys transitively.

The foreign keys form only one cycle: a store references its manager, who references the store where
they work. Only stores therefore need iterative traversal, with the manager's store as each store's
parent. Every other table, including rentals and payments, is resolved in a single pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelshift.model import FOREIGN_KEYS, SOURCE_TABLES, ForeignKey
from reelshift.operators.chains import propagate_min_distances, with_ancestors
from reelshift.operators.skew import lookup_join

# Direct children of the store table, and the transaction tables that reference only those.
STORE_CHILD_TABLES = ("staff", "rental_customer", "inventory")
TRANSACTION_TABLES = ("rental", "payment")


def get_key_column(table_name: str) -> str:
    return SOURCE_TABLES[table_name].key[0]


def to_row_references(table_name: str, df: DataFrame, detail_expr: str) -> DataFrame:
    """Project a table's rows to `table_name`, `row_id` and the SQL expression `detail_expr`."""
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{get_key_column(table_name)} AS row_id",
        detail_expr,
    )


def get_parent_tables(
    child: str, tables: Mapping[str, DataFrame]
) -> dict[ForeignKey, DataFrame]:
    """Map each foreign key of `child` to its parent DataFrame, for parents present in `tables`."""
    return {
        fk: tables[fk.parent]
        for fk in FOREIGN_KEYS
        if fk.child == child and fk.parent in tables
    }


def propagate_store_distances(stores: DataFrame, staff: DataFrame) -> DataFrame:
    """Propagate the minimum `distance` to each store from its manager's store, adding two hops.

    Returns `store_id` and `distance` for the stores whose final distance is not null.
    """
    nodes = _build_store_hierarchy(stores, staff).select("node", "parent", "distance")
    return propagate_min_distances(nodes, step=2).toDF("store_id", "distance")


def with_ancestor_stores(
    store_ids: DataFrame, store: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return the ids of the given stores and, transitively, of their managers' stores."""
    seed_stores = store_ids.distinct().selectExpr("store_id", "true AS chosen")
    nodes = (
        _build_store_hierarchy(store, staff)
        .join(seed_stores, "store_id", "left")
        .fillna(False, ["chosen"])
    )
    return with_ancestors(nodes.select("node", "parent", "chosen")).toDF("store_id")


def _build_store_hierarchy(stores: DataFrame, staff: DataFrame) -> DataFrame:
    manager_stores = staff.selectExpr(
        "staff_id AS manager_staff_id", "store_id AS parent"
    )
    joined = lookup_join(stores, manager_stores, "manager_staff_id", "left")
    return joined.selectExpr("*", "store_id AS node")
