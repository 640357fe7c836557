"""Read and compact the change log, in batch or streaming mode.

A `put` writes a full row, a `patch` updates only its `set_columns`, and a `delete` removes the row.
Changes are applied in `CHANGE_ORDER`, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.model import Layout
from reelshift.operators.changes import DELETED, latest_per_key, collapse_to_patches
from reelshift.operators.frames import filter_not_null
from reelshift.sources.base import Source

CHANGE_ORDER = ("changed_at", "change_id")


def read_change_log(source: Source, columns: Sequence[str]) -> DataFrame:
    """Read the log's metadata and `columns`. Raise if any are missing, to avoid writing nulls."""
    metadata_columns = [*CHANGE_ORDER, "table_name", "op", "set_columns"]
    return source.require("change_log", [*metadata_columns, *columns])


def filter_changes(change_log: DataFrame, table: str, *ops: str) -> DataFrame:
    """Return the changes to `table`, restricted to the operations in `ops` if any are given."""
    changes = change_log.filter(F.col("table_name") == table)
    return changes.filter(F.col("op").isin(*ops)) if ops else changes


def sets_column(column: str) -> Column:
    return F.array_contains("set_columns", column)


def changed_keys(change_log: DataFrame, layout: Layout, *ops: str) -> DataFrame:
    """Return the distinct keys affected by the matching changes."""
    return _get_keyed_changes(change_log, layout, ops).select(*layout.key).distinct()


def compact_to_rows(change_log: DataFrame, layout: Layout, *ops: str) -> DataFrame:
    """Return the latest put or delete for each key as a full row with the `DELETED` flag."""
    changes = _get_keyed_changes(change_log, layout, ops).select(
        *layout.columns, DELETED, *CHANGE_ORDER
    )
    return latest_per_key(changes, layout.key, CHANGE_ORDER)


def compact_to_patches(
    change_log: DataFrame,
    layout: Layout,
    columns: Sequence[str],
    *ops: str,
    per: Sequence[str] = ()
) -> DataFrame:
    """Collapse each key's puts, patches and deletes into a single net patch to `columns`.

    `per` lists additional log columns to group by, giving one patch per key and group.
    """
    write_conditions = {
        column: (F.col("op") == "put") | sets_column(column) for column in columns
    }
    return collapse_to_patches(
        _get_keyed_changes(change_log, layout, ops),
        [*layout.key, *per],
        CHANGE_ORDER,
        write_conditions,
    )


def _get_keyed_changes(
    change_log: DataFrame, layout: Layout, ops: Sequence[str]
) -> DataFrame:
    changes = filter_not_null(
        filter_changes(change_log, layout.name, *ops), *layout.key
    )
    return changes.withColumn(DELETED, F.col("op") == "delete")
