"""Restore referential integrity in an extract whose tables were read at different times."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import SOURCE_TABLES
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
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike, open_source, open_target

# Apart from a store's manager, each table references only tables in earlier levels.
_DEPENDENCY_LEVELS = (
    ("city", "film"),
    ("address",),
    ("store",),
    STORE_CHILD_TABLES,
    TRANSACTION_TABLES,
)


def prune_orphans(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Remove orphaned rows and their transitive dependents from an extract.

    Each table is split, with all its columns, into `sound_<table>` and `pruned_<table>`. Returns
    the removed rows, where `removed_in_round` is 1 for an orphan in the source, 2 for a child of
    that orphan, and so on. This equals the row's distance from a missing row, so no table needs
    a second pruning pass. Null foreign keys and intact reference cycles are valid.
    """
    tables = open_source(spark, source)
    output = open_target(spark, target)
    distances: dict[str, DataFrame] = {}

    def prune_table(name: str) -> DataFrame:
        layout = SOURCE_TABLES[name]
        df = tables.require(name, layout.columns)
        if name == "store":
            with_distance = _evaluate_stores(df, tables["staff"], distances)
        else:
            with_distance = propagate_parent_distance(
                df, get_key_column(name), get_parent_tables(name, distances), missing=0
            )
        valid_table = output.table(layout.renamed(f"sound_{name}"))
        pruned_table = output.table(
            layout.renamed(f"pruned_{name}").with_columns(distance="int")
        )
        valid_table.replace_except(
            with_distance, F.col("distance").isNotNull(), pruned_table
        )
        return union_by_name([pruned_table.read(), valid_table.read()]).select(
            *layout.key, "distance"
        )

    for level in _DEPENDENCY_LEVELS:
        distances.update(
            zip(
                level,
                run_concurrently(spark, [partial(prune_table, name) for name in level]),
            )
        )
    return union_by_name(
        to_row_references(
            name, df.filter("distance IS NOT NULL"), "distance AS removed_in_round"
        )
        for name, df in distances.items()
    )


def _evaluate_stores(
    store: DataFrame, staff: DataFrame, distances: Mapping[str, DataFrame]
) -> DataFrame:
    """Seed `distance` from broken store and manager references, then propagate it across stores."""
    all_stores = {"store": prepend_literals(store, distance=None)}
    managers = propagate_parent_distance(
        staff, "staff_id", get_parent_tables("staff", all_stores), missing=0
    )
    parents = get_parent_tables("store", {**distances, "staff": managers})
    initial_distances = propagate_parent_distance(store, "store_id", parents, missing=0)
    return store.join(
        propagate_store_distances(initial_distances, staff), "store_id", "left"
    )
