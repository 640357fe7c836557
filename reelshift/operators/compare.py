"""Null-safe table comparisons: null equals null and differs from every other value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_by_key(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with its `status` and `differing_columns`.

    The status is `only_source`, `only_target`, `different` or `equal`. Keys must be unique.
    """
    value_cols = [column for column in source.columns if column not in key]
    joined = source.select(*key, F.struct(*value_cols).alias("_source")).join(
        target.select(*key, F.struct(*value_cols).alias("_target")), list(key), "full"
    )
    src, tgt = F.col("_source"), F.col("_target")
    status = (
        F.when(tgt.isNull(), "only_source")
        .when(src.isNull(), "only_target")
        .when(src != tgt, "different")
        .otherwise("equal")
    )
    mismatches = F.array(
        *(F.when(~src[name].eqNullSafe(tgt[name]), name) for name in value_cols)
    )
    differing_cols = F.when(src != tgt, F.array_compact(mismatches)).otherwise(
        F.array()
    )
    return joined.select(
        *key, status.alias("status"), differing_cols.alias("differing_columns")
    )


def new_or_changed(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that are new or changed relative to `existing_df`."""
    stored = existing_df.select(*key, F.struct(*df.columns).alias("_stored"))
    is_unchanged = F.struct(*df.columns).eqNullSafe(F.col("_stored"))
    return df.join(stored, list(key), "left").filter(~is_unchanged).select(df.columns)


def checksum(df: DataFrame) -> DataFrame:
    """Return one row with the row count and an order-independent `checksum`. Rows must be unique.

    Comparing two checksums takes one scan per table and no shuffle. Spark's hash skips nulls and
    cannot distinguish (1, null) from (null, 1), so nulls are hashed as flags and arrays as JSON.
    """
    hash_inputs = ", ".join(
        f"`{name}` IS NULL, "
        + (f"to_json(`{name}`)" if dtype.startswith("array") else f"`{name}`")
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        "count(*) AS rows", f"bit_xor(xxhash64({hash_inputs})) AS checksum"
    )


def compare_multisets(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the tables, with `target_rows` and `source_rows`."""
    combined = source.withColumn("_in_target", F.lit(False)).unionByName(
        target.withColumn("_in_target", F.lit(True))
    )
    counts = combined.groupBy(source.columns).agg(
        F.expr("count_if(_in_target) AS target_rows"),
        F.expr("count_if(NOT _in_target) AS source_rows"),
    )
    return counts.filter("target_rows <> source_rows")
