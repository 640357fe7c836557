"""Natural key resolution, foreign key traversal and integrity checks for unenforced keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.model import ForeignKey
from reelshift.operators.frames import (
    union_by_name,
    sum_by_label_index,
    filter_not_null,
)
from reelshift.operators.skew import lookup_join, lookup_join_many
from reelshift.scratch import materialize

_MAX_PUSHDOWN_KEYS = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


def resolve_ids(
    df: DataFrame, parent: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    """Add the smallest `parent` id matching each row's natural key, or null if unmatched."""
    ids = parent.groupBy(*natural_key).agg(F.min(id_column).alias(id_column))
    return lookup_join(df, ids, natural_key, "left")


def materialize_sorted(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Write a totally ordered scratch copy, so filters on the first sort column skip most pages."""
    return materialize(df.orderBy(*sort_cols), _SMALL_PAGE_OPTIONS)


def key_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a pushdown filter that skips rows a join with `keys` on `column` would drop.

    Returns an IN predicate for a small key set, or true if the keys would touch most pages anyway.
    """
    values = [row[0] for row in keys.select(column).take(_MAX_PUSHDOWN_KEYS + 1)]
    return (
        F.col(column).isin(values) if len(values) <= _MAX_PUSHDOWN_KEYS else F.lit(True)
    )


def select_parent_keys(
    parent: DataFrame, fk: ForeignKey, *columns: Column | str
) -> DataFrame:
    """Select the parent key, aliased to the child's foreign key column, and any extra `columns`."""
    return parent.select(F.col(fk.parent_key).alias(fk.column), *columns)


def find_child_rows(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the rows of `child` that reference a row in `parent`."""
    return lookup_join(child, select_parent_keys(parent, fk), fk.column, "left_semi")


def find_referenced_rows(parent: DataFrame, key: str, *key_dfs: DataFrame) -> DataFrame:
    """Return the rows of `parent` whose key appears in any of the single-column `key_dfs`."""
    referenced_keys = union_by_name(df.toDF(key) for df in key_dfs).distinct()
    return parent.join(referenced_keys, key, "left_semi")


def find_orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the rows of `child` whose non-null foreign key has no match in `parent`."""
    non_null_df = filter_not_null(child, fk.column)
    return lookup_join(
        non_null_df, select_parent_keys(parent, fk), fk.column, "left_anti"
    )


def propagate_parent_distance(
    child: DataFrame,
    key: str,
    parents: Mapping[ForeignKey, DataFrame],
    *,
    missing: int | None = None,
) -> DataFrame:
    """Add a `distance` column: the minimum distance among each row's parents, plus one.

    `key` is the child's primary key. Each parent has its key and a nullable `distance`. A reference
    to a nonexistent parent row uses `missing` as that parent's distance. The result is null if no
    reference yields a distance.
    """
    aliases = {fk: f"_{fk.column}" for fk in parents}
    distances = [
        select_parent_keys(parent, fk, F.struct("distance").alias(aliases[fk]))
        for fk, parent in parents.items()
    ]
    min_dist = F.lit(None).cast("bigint")
    for fk, name in aliases.items():
        is_orphan = F.col(fk.column).isNotNull() & F.col(name).isNull()
        min_dist = F.least(
            min_dist, F.when(is_orphan, missing).otherwise(F.col(name)["distance"])
        )
    return lookup_join_many(child, key, distances).select(
        *child.columns, (min_dist + 1).alias("distance")
    )


def find_duplicates(
    df: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Return rows that share a natural key with a lower id, with the lowest id as `first_id`.

    Keys containing a null are never treated as duplicates.
    """
    non_null_df = filter_not_null(df.select(id_column, *natural_key))
    duplicate_keys = (
        non_null_df.groupBy(*natural_key)
        .agg(F.min(id_column).alias("first_id"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    return (
        lookup_join(non_null_df, materialize(duplicate_keys), natural_key)
        .filter(F.col(id_column) != F.col("first_id"))
        .select(*non_null_df.columns, "first_id")
    )


def audit_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, null keys, duplicate keys and their surplus rows."""
    not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    key_counts = df.groupBy(*key).count()
    return key_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        f"coalesce(sum(if({not_null}, 0, count)), 0) AS null_keys",
        f"count_if({not_null} AND count > 1) AS repeated_keys",
        f"coalesce(sum(if({not_null}, count - 1, 0)), 0) AS surplus_rows",
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], fks: Sequence[ForeignKey]
) -> DataFrame:
    """Count the rows, nulls, orphans and missing keys of each integer foreign key.

    All foreign keys share a single join. They are pre-aggregated to one count per distinct value,
    so heavily referenced parents cause no skew.
    """
    parents = sorted({(fk.parent, fk.parent_key) for fk in fks})
    parent_keys = union_by_name(
        tables[table].selectExpr(
            f"{index} AS parent", f"`{key}` AS value", "true AS found"
        )
        for index, (table, key) in enumerate(parents)
    )
    fk_values = union_by_name(
        tables[fk.child].selectExpr(
            f"{index} AS number",
            f"{parents.index((fk.parent, fk.parent_key))} AS parent",
            f"`{fk.column}` AS value",
        )
        for index, fk in enumerate(fks)
    )
    is_orphan = "value IS NOT NULL AND found IS NULL"
    value_counts = (
        fk_values.groupBy("number", "parent", "value")
        .count()
        .join(parent_keys, ["parent", "value"], "left")
        .selectExpr(
            "number",
            "count AS child_rows",
            "if(value IS NULL, count, 0) AS null_rows",
            f"if({is_orphan}, count, 0) AS orphan_rows",
            f"int({is_orphan}) AS missing_keys",
        )
    )
    return sum_by_label_index(
        value_counts,
        child_table=[fk.child for fk in fks],
        child_column=[fk.column for fk in fks],
    )
