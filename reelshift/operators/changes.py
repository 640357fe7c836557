"""Set-based upserts, partial updates and deletes by key.

Changes are aggregated to one net change per key before any join. Partial aggregation within each
task keeps hot keys from skewing the shuffle, and the result is unaffected by duplicate or
out-of-order delivery. The same aggregations run on streams, where Spark keeps them as state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED = "_deleted"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, keeping nulls and dropping the order columns."""
    value_columns = [column for column in df.columns if column not in (*key, *order_by)]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")


def collapse_to_patches(
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    write_conditions: Mapping[str, Column],
) -> DataFrame:
    """Collapse partial updates and deletes into one patch per key.

    `write_conditions` maps each column to whether a change sets it, and `changes` must have the
    `DELETED` flag. In the result, each such column is null if it was never set, and otherwise a
    struct holding the latest `value`, which distinguishes "set to null" from "not set". A delete
    sets every column to null, so a later patch cannot restore stale values.
    """
    is_deleted = F.col(DELETED)
    sort_key = F.struct(*order_by)
    return changes.groupBy(*key).agg(
        F.max_by(is_deleted, sort_key).alias(DELETED),
        *(
            F.max_by(
                F.struct(F.when(~is_deleted, F.col(column)).alias("value")),
                F.when(is_deleted | is_written, sort_key),
            ).alias(column)
            for column, is_written in write_conditions.items()
        ),
    )


def as_patches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert `df` to patches in the `collapse_to_patches` format that set only its columns."""
    value_columns = [column for column in df.columns if column not in key]
    return df.select(
        *key,
        F.lit(False).alias(DELETED),
        *(
            F.struct(F.col(column).alias("value")).alias(column)
            for column in value_columns
        ),
    )


def apply_patches(
    table: DataFrame,
    patches: DataFrame,
    key: Sequence[str],
    *,
    create_missing: bool = True,
) -> DataFrame:
    """Apply `patches` and return full rows for the patched keys only, with the `DELETED` flag.

    A patch for an unmatched key creates a row whose other columns are null, or is ignored if
    `create_missing` is false.
    """
    key = list(key)
    patched_columns = [
        column for column in patches.columns if column not in (*key, DELETED)
    ]
    patches = patches.withColumnsRenamed(
        {column: f"_new_{column}" for column in patched_columns}
    )
    if create_missing:
        # An outer join cannot broadcast its preserved side, so prefilter the table with a semi join.
        joined = patches.join(
            table.join(patches.select(key), key, "left_semi"), key, "left"
        )
    else:
        joined = patches.join(table, key)

    def resolve_column(column: str) -> Column:
        if column not in patched_columns:
            return F.col(column)
        patch = F.col(f"_new_{column}")
        return (
            F.when(patch.isNotNull(), patch["value"])
            .otherwise(F.col(column))
            .alias(column)
        )

    return joined.select(*map(resolve_column, table.columns), DELETED)


def merge_rows(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changes` (one full row per key) into `table`, removing the keys flagged `DELETED`."""
    unchanged = table.join(changes.select(*key), list(key), "left_anti")
    return unchanged.unionByName(changes.filter(~F.col(DELETED)).select(table.columns))
