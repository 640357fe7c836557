"""Approximate counts from fixed-size sketches, for when exact counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_TASKS = 64


def estimate_distinct_count(sketch: str) -> Column:
    """Return an order-independent distinct count estimate from a HyperLogLog sketch.

    An unmerged sketch reports a running estimate that varies with row order. Merging it with itself
    forces the estimate to be computed from its registers instead.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the non-null values estimated to make up at least `share` of all non-null values.

    Returns the column, its `estimate` and the exact `total`. An estimate is off by at most `error`
    times the total. Each task builds one frequent-items sketch, and the sketches are merged in two
    stages so that no single task receives them all.
    """
    if not 0 < 2 * error <= share:
        raise ValueError("the error must be positive and at most half the share")
    sketch_size = round(4 / error)
    partial = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {sketch_size})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty tasks emit nothing.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {sketch_size}))", "total"
        )
        .filter(F.col("count") >= F.col("total") * share)
        .toDF(column, "estimate", "total")
    )
