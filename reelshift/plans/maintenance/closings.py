"""Cascade-delete closed stores and their dependent rows from the target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelshift.errors import VerificationError
from reelshift.model import EXACT_COPY_TABLES, PAYMENT, Layout
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.operators.keys import select_parent_keys
from reelshift.operators.skew import lookup_join_many
from reelshift.plans.audits.closures import get_closed_store_ids, find_cascade_deletes
from reelshift.plans.audits.store_chains import (
    STORE_CHILD_TABLES,
    TRANSACTION_TABLES,
    get_key_column,
    to_row_references,
    get_parent_tables,
)
from reelshift.plans.migration.loader import Migration
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike, open_source

# Delete child rows before their parents to minimize broken references if the job is interrupted.
_DELETION_LEVELS = (TRANSACTION_TABLES, STORE_CHILD_TABLES, ("store",))

# Maps each affected target table to its source table name.
_SOURCE_NAMES = {PAYMENT: "payment"} | {
    EXACT_COPY_TABLES[name]: name for level in _DELETION_LEVELS for name in level
}

_DELETED_KEYS_LAYOUT = Layout(
    "closure_deleted_keys",
    ("table_name", "row_id"),
    {"table_name": "string", "row_id": "bigint", "depth": "int", "run": "string"},
)


def close_stores(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Cascade-delete the stores closed in the change log and verify the result.

    Deletes follow foreign keys to any depth, so deleting a manager also deletes their store. Null
    and already broken references do not cascade. The keys are first saved to
    `closure_deleted_keys`, so an interrupted job resumes with the same set of deletes.

    Returns each remaining row's table, its key as `row_id`, and its number of `broken_references`
    to stores, staff, customers and inventory. A closure never introduces new broken references.
    """
    migration = Migration(spark, source, target)
    closed_store_ids = get_closed_store_ids(migration.source)
    migration.load_missing(list(_SOURCE_NAMES))
    run = migration.target.run("closure")
    keys_table = migration.target.table(_DELETED_KEYS_LAYOUT)
    if not run.wrote(keys_table):
        cascade_deletes = find_cascade_deletes(
            open_source(spark, migration.target), closed_store_ids
        )
        keys_table.upsert(
            prepend_literals(cascade_deletes, run=run.note["run"]), run.note
        )
    saved_keys = keys_table.read()
    delete_keys = saved_keys.filter(saved_keys["run"] == run.note["run"]).select(
        *_DELETED_KEYS_LAYOUT.key
    )

    def delete_rows(layout: Layout) -> None:
        table = migration.target.table(layout)
        name = _SOURCE_NAMES[layout]
        if not run.wrote(table):
            keys = delete_keys.filter(f"table_name = '{name}'").selectExpr(
                f"row_id AS {get_key_column(name)}"
            )
            table.replace(
                table.read().join(keys, get_key_column(name), "left_anti"), run.note
            )

    for level in _DELETION_LEVELS:
        layouts = [layout for layout, name in _SOURCE_NAMES.items() if name in level]
        run_concurrently(spark, [partial(delete_rows, layout) for layout in layouts])
    remaining = {
        name: migration.current(layout) for layout, name in _SOURCE_NAMES.items()
    }
    _verify(migration, remaining, delete_keys)
    run.finish()
    return union_by_name(_with_broken_references(name, remaining) for name in remaining)


def _verify(
    migration: Migration, tables: dict[str, DataFrame], delete_keys: DataFrame
) -> None:
    """Raise if a written table still contains a deleted key as a primary or foreign key."""

    def unpivot_keys(layout: Layout, name: str) -> DataFrame:
        key_columns = [
            (name, get_key_column(name)),
            *((fk.parent, fk.column) for fk in get_parent_tables(name, tables)),
        ]
        stack_args = ", ".join(f"'{table}', {column}" for table, column in key_columns)
        stack_expr = f"stack({len(key_columns)}, {stack_args}) AS (table_name, row_id)"
        return migration.current(layout).selectExpr(
            f"'{layout.name}' AS holder", stack_expr
        )

    all_keys = union_by_name(
        unpivot_keys(*pair) for pair in _SOURCE_NAMES.items()
    ).distinct()
    violations = (
        all_keys.join(delete_keys, [*_DELETED_KEYS_LAYOUT.key], "left_semi")
        .select("holder")
        .distinct()
    )
    if failed_tables := sorted(row.holder for row in violations.collect()):
        raise VerificationError(
            f"the closure left rows behind in {', '.join(failed_tables)}"
        )


def _with_broken_references(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    parents = get_parent_tables(name, tables)
    lookups = [
        select_parent_keys(parent, fk).selectExpr("*", f"true AS has_{fk.column}")
        for fk, parent in parents.items()
    ]
    broken_count_expr = " + ".join(
        f"int({fk.column} IS NOT NULL AND has_{fk.column} IS NULL)" for fk in parents
    )
    joined = lookup_join_many(tables[name], get_key_column(name), lookups)
    return to_row_references(name, joined, f"{broken_count_expr} AS broken_references")
