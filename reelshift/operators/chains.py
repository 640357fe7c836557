"""Traverse graphs in which each node has at most one parent, at any depth and including cycles.

Both operators use pointer jumping: each iteration replaces a node's parent with its grandparent, so
a chain of length n takes about log2(n) joins instead of n. Once an iteration changes nothing, no
longer jump can either, which also guarantees termination on cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables, materialize_and_test


def propagate_min_distances(nodes: DataFrame, step: int = 1) -> DataFrame:
    """Propagate distances to descendants, so a node's distance is at most its parent's plus `step`.

    `nodes` has a unique `node`, a nullable `parent` and a nullable initial `distance`. Returns
    `node` and its minimum `distance`, omitting nodes whose distance remains null.
    """
    distance = F.col("distance")
    state, improved = materialize_and_test(nodes, distance.isNotNull())
    while improved:
        parent_lookup = state.select(
            F.col("node").alias("parent"),
            F.col("parent").alias("grandparent"),
            (distance.cast("bigint") + step).alias("offer"),
        )
        min_distance = F.least("distance", "offer")
        next_state = lookup_join(state, parent_lookup, "parent", "left").select(
            "node",
            F.col("grandparent").alias("parent"),
            min_distance.alias("distance"),
            (~min_distance.eqNullSafe(distance)).alias("improved"),
        )
        previous_state = state
        state, improved = materialize_and_test(next_state, F.col("improved"))
        drop_scratch_tables(previous_state)
        step *= 2
    return state.filter(distance.isNotNull()).select("node", "distance")


def with_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the nodes flagged as `chosen` and all their ancestors.

    `nodes` has a unique `node`, its `parent`, which may be null or unknown, and the `chosen` flag.
    """
    state, has_new_nodes = materialize_and_test(nodes, F.col("chosen"))
    while has_new_nodes:
        ancestors = (
            state.filter("chosen").select(F.col("parent").alias("node")).distinct()
        )
        parent_lookup = state.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        is_new = F.col("called").isNotNull() & ~F.col("chosen")
        next_state = (
            lookup_join(state, parent_lookup, "parent", "left")
            .join(ancestors.withColumn("called", F.lit(True)), "node", "left")
            .select(
                "node",
                F.col("grandparent").alias("parent"),
                (F.col("chosen") | is_new).alias("chosen"),
                is_new.alias("is_new"),
            )
        )
        previous_state = state
        state, has_new_nodes = materialize_and_test(next_state, F.col("is_new"))
        drop_scratch_tables(previous_state)
    return state.filter("chosen").select("node")
