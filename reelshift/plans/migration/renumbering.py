"""Remap all IDs to compact sequential values for a target with 32-bit keys."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.errors import TooManyIdsError
from reelshift.model import SOURCE_TABLES, Layout
from reelshift.operators.frames import union_by_name
from reelshift.operators.ranking import number_rows
from reelshift.operators.skew import lookup_join_many
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike, open_source, open_target

_TABLES = [layout for name, layout in SOURCE_TABLES.items() if name != "change_log"]

_ID_MAP = Layout(
    "renumbered_ids",
    ("numbering", "old_id"),
    {"numbering": "string", "old_id": "bigint", "new_id": "int"},
)

# A page covers the 64 IDs that differ only in their low six bits and is encoded in 20 bytes.
# Foreign keys into a namespace with at most this many pages are remapped without a shuffle.
MAX_BROADCAST_PAGES = 1_000_000


def renumber_keys(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    largest_id: int = 2**31 - 1,
) -> DataFrame:
    """Assign consecutive IDs starting at 1 and update every foreign key to match.

    Columns with the same name share an ID namespace, and manager IDs use the staff namespace. All
    values in a namespace are numbered in ascending order, so orphaned foreign keys stay orphaned.
    The mapping is written to `renumbered_ids` and each table to `renumbered_<table>`. Tables with a
    single-column primary key retain the original key as `old_id`. If a new ID would exceed
    `largest_id`, `TooManyIdsError` is raised and nothing is written.

    Returns `table_name`, `old_id`, `new_id` and `new_references` for all rows except `film_actor`.
    """
    tables = open_source(spark, source)
    output = open_target(spark, target)
    source_dfs = {
        layout: tables.require(layout.name, layout.columns) for layout in _TABLES
    }
    distinct_ids = (
        union_by_name(_extract_ids(*pair) for pair in source_dfs.items())
        .filter("old_id IS NOT NULL")
        .distinct()
    )
    numbered_df = number_rows(distinct_ids, ["old_id"], by=["numbering"])
    id_stats = _compute_id_stats(numbered_df).collect()
    if overflow := sorted(row.numbering for row in id_stats if row.ids > largest_id):
        raise TooManyIdsError(
            f"more than {largest_id} different values of {', '.join(overflow)}"
        )
    broadcast_namespaces = {
        row.numbering for row in id_stats if row.pages <= MAX_BROADCAST_PAGES
    }
    id_map = output.table(_ID_MAP)
    id_map.replace(numbered_df.withColumnRenamed("position", "new_id"))

    def renumber_table(layout: Layout) -> DataFrame:
        has_single_key = len(layout.key) == 1
        key = layout.key if has_single_key else ()
        remapped_df, lookups = source_dfs[layout], {}
        # Remap the primary key last so no shuffle carries both its old and new values. Its mapping
        # is as large as the table, so it is never broadcast.
        for column in reversed(_id_columns(layout)):
            ids = id_map.read().filter(F.col("numbering") == _id_namespace(column))
            if _id_namespace(column) in broadcast_namespaces and column not in key:
                remapped_df = _remap_ids_by_broadcast(remapped_df, column, ids)
            else:
                lookups[column] = ids.selectExpr(
                    f"old_id AS {column}", f"new_id AS new_{column}"
                )
        keyed_df = (
            remapped_df
            if has_single_key
            else remapped_df.withColumn("row", F.xxhash64(*layout.key))
        )
        renumbered_df = lookup_join_many(
            keyed_df, key[0] if has_single_key else "row", list(lookups.values())
        )
        columns = [f"new_{c} AS {c}" if c in lookups else c for c in layout.columns]
        columns += [f"{column} AS old_id" for column in key]
        return output.save(
            f"renumbered_{layout.name}", renumbered_df.selectExpr(*columns), key
        )

    written_dfs = run_concurrently(
        spark, [partial(renumber_table, layout) for layout in _TABLES]
    )
    return union_by_name(
        df.selectExpr(
            f"'{layout.name}' AS table_name",
            "old_id",
            f"{layout.key[0]} AS new_id",
            f"CAST(array({', '.join(_id_columns(layout)[1:])}) AS array<int>) AS new_references",
        )
        for layout, df in zip(_TABLES, written_dfs)
        if len(layout.key) == 1
    )


def _compute_id_stats(numbered_df: DataFrame) -> DataFrame:
    """Return the ID count (`ids`) and approximate page count (`pages`) for each namespace."""
    return numbered_df.groupBy("numbering").agg(
        F.max("position").alias("ids"),
        F.approx_count_distinct(_page("old_id")).alias("pages"),
    )


def _remap_ids_by_broadcast(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Remap `column` by broadcasting the `ids` mapping as bitmap pages.

    Each page holds a bitmap of the old IDs in use and its first new ID. New IDs are consecutive, so
    each one equals the page's first new ID plus the number of set bits below the old ID's bit.
    """
    pages_df = ids.groupBy(_page("old_id").alias("_page")).agg(
        F.expr("bit_or(shiftleft(1L, int(old_id & 63))) AS _used"),
        F.min("new_id").alias("_first"),
    )
    new_id = F.expr(f"_first + bit_count(_used & ~shiftleft(-1L, int({column} & 63)))")
    joined_df = rows.withColumn("_page", _page(column)).join(
        F.broadcast(pages_df), "_page", "left"
    )
    return joined_df.withColumn(column, new_id).select(rows.columns)


def _page(column: str) -> Column:
    return F.shiftright(F.col(column).cast("bigint"), 6)


def _id_columns(layout: Layout) -> list[str]:
    """Return the ID columns: the primary key followed by the foreign keys."""
    return [column for column in layout.columns if column.endswith("_id")]


def _id_namespace(column: str) -> str:
    return column.removeprefix("manager_")


def _extract_ids(layout: Layout, rows: DataFrame) -> DataFrame:
    columns = _id_columns(layout)
    pairs = ", ".join(
        f"'{_id_namespace(column)}', bigint({column})" for column in columns
    )
    return rows.selectExpr(f"stack({len(columns)}, {pairs}) AS (numbering, old_id)")
