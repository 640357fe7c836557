"""Skew-safe top-k, row numbering, lag and running max that never put a large group in one task.

Every `order` must be a total order, i.e. end in a unique tiebreaker. Positions are 1-based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshift.operators.skew import hot_key_predicate
from reelshift.scratch import materialize

Order = Sequence[Column | str]


def desc_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: `measure` descending, then `tiebreakers` ascending with nulls last."""
    return [F.desc(measure), *(F.asc_nulls_last(column) for column in tiebreakers)]


def top_k(df: DataFrame, k: int, order: Order) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task emits only its local top `k`."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order: Order
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark limits each group to `k` rows per task before the shuffle, so hot keys cause no skew.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def number_rows(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's `position`, either globally or within a few very large groups.

    Rows are range-partitioned, sorted and numbered within each partition, then shifted by an offset
    for each (group, partition) pair. The offset table has at most as many rows as partitions plus
    groups, so it is safe to broadcast.
    """
    sorted_df = _range_partition_and_sort(df, by, order)
    stats = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = stats.select(
        "_group", "_range", (last_position - F.col("last_serial")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), ["_group", "_range"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )


def number_within_groups(
    df: DataFrame, by: Sequence[str], order: Order, *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add each row's `position` within its group, for any number of groups of any size.

    Regular keys use a window function; hot keys are distributed across tasks by `number_rows`.
    See `lookup_join` for `skew_of`.
    """
    position = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    )
    is_hot = hot_key_predicate(df if skew_of is None else skew_of, by)
    if is_hot is None:
        return df.withColumn("position", position)
    regular_df = df.filter(~is_hot).withColumn("position", position)
    return regular_df.unionByName(number_rows(df.filter(is_hot), order, by))


def with_previous(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` from the preceding row in the group, or null for the first row.

    Regular keys use a `lag` window. Hot-key rows are numbered and self-joined at an offset of one.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    lag_cols = {f"previous_{column}": F.lag(column).over(window) for column in columns}
    is_hot = hot_key_predicate(df, by)
    if is_hot is None:
        return df.withColumns(lag_cols)
    numbered = number_rows(df.filter(is_hot), order, by).withColumn(
        "_group", F.struct(*by)
    )
    shifted = numbered.select(F.col("position") + 1, "_group", *columns)
    join_key = ["position", "_group"]
    hot_df = numbered.join(shifted.toDF(*join_key, *lag_cols), join_key, "left").drop(
        *join_key
    )
    return df.filter(~is_hot).withColumns(lag_cols).unionByName(hot_df)


def with_preceding_max(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `earlier_<column>`, the maximum over all preceding rows in the group, or null if none.

    Regular keys use a window function. Hot keys use a window per range partition, combined with the
    maximum of earlier partitions from a broadcast table whose size is bounded as in `number_rows`.
    """

    def build_max_cols(
        keys: Sequence[str], *sort_cols: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"earlier_{column}": F.max(column).over(preceding) for column in columns
        }

    is_hot = hot_key_predicate(df, by)
    if is_hot is None:
        return df.withColumns(build_max_cols(by, *order))
    sorted_df = _range_partition_and_sort(df.filter(is_hot), by, order)
    range_key = ["_group", "_range"]
    prefix_max = F.struct(
        *(
            expr.alias(name)
            for name, expr in build_max_cols(range_key[:1], "_range").items()
        )
    )
    prefix_max_df = (
        sorted_df.groupBy(range_key)
        .agg(*(F.max(column).alias(column) for column in columns))
        .select(*range_key, prefix_max.alias("_carried"))
    )
    local_max = build_max_cols(range_key, "_serial").items()
    hot_df = sorted_df.join(F.broadcast(prefix_max_df), range_key).select(
        *df.columns,
        *(F.greatest(expr, f"_carried.{name}").alias(name) for name, expr in local_max),
    )
    return (
        df.filter(~is_hot).withColumns(build_max_cols(by, *order)).unionByName(hot_df)
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition and sort, adding `_group`, partition id `_range` and row counter `_serial`.

    The result is materialized because recomputing it could change the partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .select(
            "*",
            (F.struct(*by) if by else F.lit(0)).alias("_group"),
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
