"""Exact column-level profiling across multiple tables."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.functions.ids import exceeds_int32
from reelshift.operators.frames import union_by_name, sum_by_label_index

_INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint", "boolean")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its `row_count`, `null_count` and `distinct_count`.

    `beyond_int32` counts values that overflow 32 bits in `*_id` columns and is null for other
    columns. Each column is scanned once, separately, so a task tracks distinct values for only one
    column. Columns of the same type share a shuffle.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    by_dtype = defaultdict(list)
    for index, (table, column, dtype) in enumerate(columns):
        dtype = "bigint" if dtype in _INTEGER_TYPES else dtype
        value_expr = f"CAST(`{column}` AS {dtype}) AS value"
        by_dtype[dtype].append(
            tables[table].selectExpr(f"{index} AS number", value_expr)
        )

    counts = union_by_name(
        _count_by_value(union_by_name(dfs), dtype) for dtype, dfs in by_dtype.items()
    )
    profile = sum_by_label_index(
        counts,
        table_name=[table for table, _, _ in columns],
        column_name=[column for _, column, _ in columns],
    )
    is_id = F.col("column_name").endswith("_id")
    return profile.withColumn("beyond_int32", F.when(is_id, F.col("beyond_int32")))


def _count_by_value(df: DataFrame, dtype: str) -> DataFrame:
    """Compute partial counts per column and value. Integers are bucketed into 64-bit bitmaps."""
    if dtype == "bigint":
        group_key = F.shiftright("value", 6)
        overflows = F.count_if(exceeds_int32("value"))
        distinct = F.expr("bit_count(bit_or(shiftleft(1L, int(value & 63))))")
    else:
        group_key = F.col("value")
        overflows = F.lit(0)
        distinct = F.lit(1)
    return (
        df.groupBy("number", group_key.alias("key"))
        .agg(
            F.count("*").alias("cells"),
            distinct.alias("different"),
            overflows.alias("too_wide"),
        )
        .selectExpr(
            "number",
            "cells AS row_count",
            "if(key IS NULL, cells, 0) AS null_count",
            "if(key IS NULL, 0, different) AS distinct_count",
            "too_wide AS beyond_int32",
        )
    )
