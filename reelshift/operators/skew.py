"""Hot key detection and skew-safe joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate number of bytes to sample per potential hot key.
_PROBE_BYTES_PER_KEY = 1000
_MIN_PROBE_FRACTION = 0.001


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def key_hash(key: Sequence[str], df: DataFrame, other: DataFrame | None = None) -> str:
    """Return SQL that hashes the `key` columns, cast to the common types of `df` and `other`."""
    key_df = (
        df.select(*key) if other is None else df.select(*key).union(other.select(*key))
    )
    return f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in key_df.dtypes)})"


def find_hot_hashes(df: DataFrame, hash_exprs: Sequence[str]) -> DataFrame:
    """Find the key hashes with enough rows to fill half a shuffle partition.

    Returns each `hash` with `number`, the index of its `key_hash` expression. At most two values
    per partition can be that frequent, which bounds the result. Frequencies are estimated from a
    sample, which affects only how work is distributed, never which rows are processed.
    """
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = max_hot_keys * _PROBE_BYTES_PER_KEY / max(_estimated_bytes(df), 1)
    counts = (
        df.sample(min(1.0, max(fraction, _MIN_PROBE_FRACTION)), seed=0)
        .selectExpr(f"posexplode(array({', '.join(hash_exprs)})) AS (number, hash)")
        .groupBy("number", "hash")
        .agg(F.count("*").alias("size"))
    )
    threshold = counts.select(
        F.greatest(F.sum("size") / (max_hot_keys * len(hash_exprs)), F.lit(2))
    ).scalar()
    return counts.filter(F.col("size") >= threshold).select("number", "hash")


def hot_key_predicates(
    df: DataFrame, hash_exprs: Mapping[str, str]
) -> dict[str, Column]:
    """Check several keys for skew in one scan, returning a predicate for each that has hot values.

    Values are matched by hash, so keys can be of any type and can be null.
    """
    hot_rows = (
        find_hot_hashes(df, list(hash_exprs.values())).collect() if hash_exprs else []
    )
    predicates = {}
    for index, (name, hash_expr) in enumerate(hash_exprs.items()):
        if hot_hashes := sorted(
            str(value) for key_index, value in hot_rows if key_index == index
        ):
            predicates[name] = F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})")
    return predicates


def hot_key_predicate(
    df: DataFrame, key: Sequence[str], other: DataFrame | None = None
) -> Column | None:
    """Return a predicate for the hot keys of `df`, also valid on `other`, or None if not skewed."""
    return hot_key_predicates(df, {"key": key_hash(key, df, other)}).get("key")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table with one row per key, handling skew in the join key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. If either side is broadcastable, this is a
    plain join. Otherwise hot-key rows avoid the shuffle: they are split off and joined to a
    broadcast of their matching `lookup` rows, of which there are at most two per shuffle partition.
    The remaining rows use a regular join.

    If `df` is expensive to compute, pass a plain scan with the same key distribution as `skew_of`
    to detect hot keys from that instead.
    """
    join_key = [on] if isinstance(on, str) else list(on)
    skew_df = df if skew_of is None else skew_of
    is_hot = (
        None
        if _is_broadcastable(skew_df) or _is_broadcastable(lookup)
        else hot_key_predicate(skew_df, join_key, lookup)
    )
    if is_hot is None:
        return df.join(lookup, join_key, how)
    hot_df = df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), join_key, how)
    return df.filter(~is_hot).join(lookup, join_key, how).unionByName(hot_df)


def shuffle_key_hashes(df: DataFrame, lookups: Sequence[DataFrame]) -> dict[str, str]:
    """Return the `key_hash` of the first column of each lookup table that needs a shuffle join."""
    large_lookups = (
        []
        if _is_broadcastable(df)
        else [lookup for lookup in lookups if not _is_broadcastable(lookup)]
    )
    return {
        lookup.columns[0]: key_hash(lookup.columns[:1], df, lookup)
        for lookup in large_lookups
    }


def lookup_join_many(
    df: DataFrame,
    row_id: str,
    lookups: Sequence[DataFrame],
    hot_predicates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join `df` to several lookup tables, each with a unique integer key and one value column.

    Chaining `lookup_join` would double the plan for each table, so `df` is not split here. Hot-key
    rows get their value from a broadcast, bounded as in `lookup_join`, and are then shuffled on
    their integer `row_id` in place of the join key, ignoring any accidental matches. `df` is read
    twice, for skew detection and for the joins, or once if the caller supplies `hot_predicates`.
    """
    hot_predicates = (
        hot_key_predicates(df, shuffle_key_hashes(df, lookups))
        if hot_predicates is None
        else hot_predicates
    )
    result = df
    for lookup in lookups:
        key, value = lookup.columns
        if key not in hot_predicates:
            result = result.join(lookup, key, "left")
            continue
        result = (
            result.join(
                F.broadcast(lookup.filter(hot_predicates[key]).toDF(key, "_hot_value")),
                key,
                "left",
            )
            .withColumn(
                "_route",
                F.when(hot_predicates[key], F.col(row_id)).otherwise(F.col(key)),
            )
            .join(lookup.toDF("_route", value), "_route", "left")
            .withColumn(
                value,
                F.when(hot_predicates[key], F.col("_hot_value")).otherwise(
                    F.col(value)
                ),
            )
            .drop("_hot_value", "_route")
        )
    return result
