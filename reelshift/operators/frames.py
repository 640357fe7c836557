"""Helpers to union, filter, label and count DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of `columns` are non-null. Checks every column by default.

    Unlike `dropna`, this filter is pushed down to file and database sources.
    """
    return rows.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or rows.columns)
    )


def prepend_literals(rows: DataFrame, /, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def single_row(spark: SparkSession, /, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return prepend_literals(spark.range(1, numPartitions=1), **values).select(*values)


def count_as(rows: DataFrame, name: str) -> DataFrame:
    """Return the row count as a single row. For a plain Parquet table, only footers are read."""
    return rows.selectExpr(f"count(*) AS `{name}`")


def build_table_report(*metrics: tuple[str, DataFrame]) -> DataFrame:
    """Combine single-row aggregates into a report with one row per `table_name`.

    Each argument is a (table name, aggregate) pair. A table can have several aggregates with
    different columns. Missing metrics default to 0.
    """
    combined = union_by_name(
        prepend_literals(agg_df, table_name=table) for table, agg_df in metrics
    )
    agg_exprs = [
        F.expr(f"coalesce(max(`{name}`), 0) AS `{name}`")
        for name in combined.columns[1:]
    ]
    return combined.groupBy("table_name").agg(*agg_exprs)


def sum_by_label_index(rows: DataFrame, /, **labels: Sequence[str]) -> DataFrame:
    """Sum the other columns by `number`, then replace `number` with the `labels` at that index.

    An integer index is cheaper to shuffle than the labels themselves. Every index appears in the
    result, with sums of 0 if it is absent from `rows`.
    """
    measures = [column for column in rows.columns if column != "number"]
    num_labels = len(next(iter(labels.values())))
    indices = rows.sparkSession.range(num_labels, numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    return (
        union_by_name([rows, indices])
        .groupBy("number")
        .agg(*(F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in measures))
        .select(
            *(
                F.lit(list(values))[F.col("number")].alias(name)
                for name, values in labels.items()
            ),
            *measures,
        )
    )
