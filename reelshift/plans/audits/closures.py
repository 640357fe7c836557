"""Cascading delete impact analysis for store closures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelshift.model import STORE
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.operators.keys import propagate_parent_distance
from reelshift.plans.audits.store_chains import (
    STORE_CHILD_TABLES,
    TRANSACTION_TABLES,
    propagate_store_distances,
    get_key_column,
    to_row_references,
    get_parent_tables,
)
from reelshift.scratch import materialize
from reelshift.session import run_concurrently
from reelshift.sources import Source, SourceLike, open_source
from reelshift.sources.change_log import changed_keys, read_change_log


def cascade_store_closures(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Dry-run a cascading delete of the stores closed in the change log.

    Deletes cascade along every foreign key, so deleting a manager also deletes the managed store.
    Returns each affected row's table, its key as `row_id`, and its `depth`: the minimum number of
    foreign key hops to a closed store.
    """
    tables = open_source(spark, source)
    return find_cascade_deletes(tables, get_closed_store_ids(tables))


def get_closed_store_ids(source: Source) -> DataFrame:
    """Return the distinct `store_id` values of the stores deleted in the change log."""
    return changed_keys(read_change_log(source, STORE.key), STORE, "delete")


def find_cascade_deletes(tables: Source, store_ids: DataFrame) -> DataFrame:
    """Return `table_name`, `row_id` and `depth` for the given stores and all dependent rows."""
    stores = tables["store"].join(
        prepend_literals(store_ids, distance=0), "store_id", "left"
    )
    to_delete = {"store": propagate_store_distances(stores, tables["staff"])}

    def find_dependent_rows(name: str) -> DataFrame:
        with_distance = propagate_parent_distance(
            tables[name], get_key_column(name), get_parent_tables(name, to_delete)
        )
        return with_distance.filter("distance IS NOT NULL").select(
            get_key_column(name), "distance"
        )

    # Materializing gives these a known size, so small ones join to transactions without a shuffle.
    tasks = [
        partial(materialize, find_dependent_rows(name)) for name in STORE_CHILD_TABLES
    ]
    to_delete |= dict(
        zip(STORE_CHILD_TABLES, run_concurrently(stores.sparkSession, tasks))
    )
    to_delete |= {name: find_dependent_rows(name) for name in TRANSACTION_TABLES}
    return union_by_name(
        to_row_references(name, df, "int(distance) AS depth")
        for name, df in to_delete.items()
    )
