"""Compare the set-based operators with equivalent row-by-row reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from reelshift.operators import chains
from reelshift.operators.changes import (
    DELETED,
    as_patches,
    merge_rows,
    collapse_to_patches,
    apply_patches,
)
from reelshift.operators.compare import (
    checksum,
    compare_by_key,
    compare_multisets,
    new_or_changed,
)
from reelshift.operators.keys import audit_key, resolve_ids
from reelshift.operators.sketches import estimate_distinct_count, frequent_values
from tests.support import assert_rows

PAIRS_SCHEMA = "id int, a int, b int"


@pytest.mark.parametrize("seed", range(3))
def test_collapsed_patches_match_applying_changes_sequentially(spark, seed):
    rng = random.Random(seed)
    values = [None, 1, 2, 3]
    initial_rows = {key: {"a": 8, "b": 9} for key in range(0, 120, 2)}
    changes = [
        (
            rng.randrange(100),
            step,
            rng.random() < 0.25,
            rng.choice(["", "a", "b", "ab"]),
        )
        + (rng.choice(values), rng.choice(values))
        for step in range(300)
    ]
    expected = {key: dict(row) for key, row in initial_rows.items()}
    for key, _, is_delete, updated_columns, a, b in changes:
        if is_delete:
            expected.pop(key, None)
        else:
            row = expected.setdefault(key, {"a": None, "b": None})
            row.update({column: {"a": a, "b": b}[column] for column in updated_columns})

    delivered_changes = rng.sample(changes * 2, 600)
    log_df = spark.createDataFrame(
        delivered_changes,
        f"id int, step int, {DELETED} boolean, named string, a int, b int",
    )
    base_df = spark.createDataFrame([(key, 8, 9) for key in initial_rows], PAIRS_SCHEMA)
    write_conditions = {column: F.col("named").contains(column) for column in "ab"}
    patched_df = apply_patches(
        base_df, collapse_to_patches(log_df, ["id"], ["step"], write_conditions), ["id"]
    )
    merged_df = merge_rows(base_df, patched_df, ["id"])
    assert_rows(merged_df, [(key, *row.values()) for key, row in expected.items()])


def test_partial_update_preserves_other_columns_and_can_set_null(spark):
    base_df = spark.createDataFrame([(1, 8, 9), (2, 8, 9)], PAIRS_SCHEMA)
    patches_df = as_patches(
        spark.createDataFrame([(1, None), (3, 5)], "id int, a int"), ["id"]
    )
    assert_rows(
        apply_patches(base_df, patches_df, ["id"]),
        [(1, None, 9, False), (3, 5, None, False)],
    )
    assert_rows(
        apply_patches(base_df, patches_df, ["id"], create_missing=False),
        [(1, None, 9, False)],
    )


def random_parents(rng):
    """Build a 300-node chain, a 40-node cycle and 160 nodes with random, null or dangling parents."""
    parents = {node: node + 1 for node in range(339)} | {299: None, 339: 300}
    return parents | {
        node: rng.choice([None, 9999, *range(340, 500)]) for node in range(340, 500)
    }


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per iteration of a chain operator."""
    calls, original = [], chains.materialize_and_test
    monkeypatch.setattr(
        chains, "materialize_and_test", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_min_distances_match_iterative_relaxation(spark, passes):
    rng = random.Random(3)
    parents = random_parents(rng)
    initial_distances = {299: 0, 10: 2000, 310: 1} | {
        rng.randrange(340, 500): n % 3 for n in range(8)
    }
    expected = dict(initial_distances)
    for _ in parents:
        for node, parent in parents.items():
            if parent in expected:
                expected[node] = min(expected.get(node, 10**9), expected[parent] + 2)

    nodes = [
        (node, parent, initial_distances.get(node)) for node, parent in parents.items()
    ]
    nodes = spark.createDataFrame(
        nodes, "node long, parent long, distance long"
    ).coalesce(2)
    assert_rows(chains.propagate_min_distances(nodes, step=2), list(expected.items()))
    assert len(passes) <= 11


def test_ancestors_match_parent_traversal_from_selected_nodes(spark, passes):
    rng = random.Random(4)
    parents = random_parents(rng)
    selected = {5, 320, *rng.sample(range(340, 500), 5)}
    expected = set()
    for node in selected:
        while node in parents and node not in expected:
            expected.add(node)
            node = parents[node]

    nodes = [(node, parent, node in selected) for node, parent in parents.items()]
    nodes = spark.createDataFrame(
        nodes, "node long, parent long, chosen boolean"
    ).coalesce(2)
    assert_rows(chains.with_ancestors(nodes), [(node,) for node in expected])
    assert len(passes) <= 11


def test_comparisons_are_null_safe(spark):
    source_df = spark.createDataFrame(
        [(1, None, 1), (2, None, 1), (3, 1, 2), (4, None, None)], PAIRS_SCHEMA
    )
    target_df = spark.createDataFrame(
        [(1, None, 1), (2, 1, None), (3, 1, 3), (5, None, None)], PAIRS_SCHEMA
    )
    assert_rows(
        compare_by_key(source_df, target_df, ["id"]),
        [
            (1, "equal", []),
            (2, "different", ["a", "b"]),
            (3, "different", ["b"]),
            (4, "only_source", []),
            (5, "only_target", []),
        ],
    )
    assert_rows(
        new_or_changed(source_df, target_df, ["id"]), source_df.filter("id > 1")
    )
    assert_rows(
        compare_multisets(source_df.select("a"), target_df.select("a")),
        [(None, 2, 3), (1, 2, 1)],
    )


def test_checksum_ignores_row_order_but_not_null_position(spark):
    def compute_checksum(*rows):
        return checksum(spark.createDataFrame(rows, PAIRS_SCHEMA)).first()

    assert (
        compute_checksum((1, None, 5), (2, 3, 4))
        == compute_checksum((2, 3, 4), (1, None, 5))
        != compute_checksum((1, 5, None), (2, 3, 4))
    )


def test_name_resolves_to_smallest_matching_id(spark):
    parent_rows = [(7, "x"), (3, "x"), (None, "x"), (1, None)]
    parent_df = spark.createDataFrame(parent_rows, "id int, name string")
    names_df = spark.createDataFrame([("x",), ("X",), (None,)], "name string")
    assert_rows(
        resolve_ids(names_df, parent_df, ["name"], "id"),
        [("x", 3), ("X", None), (None, None)],
    )


def test_key_audit_counts_nulls_and_duplicates(spark):
    df = spark.createDataFrame(
        [(1, 1, 0)] * 3 + [(1, 2, 0)] + [(1, None, 0)] * 2, PAIRS_SCHEMA
    )
    assert_rows(audit_key(df, ["id", "a"]), [(6, 2, 1, 2)])


def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark):
    def estimate(df):
        sketch_df = df.agg(F.hll_sketch_agg("id").alias("sketch"))
        return sketch_df.select(estimate_distinct_count("sketch")).first()[0]

    unique_df = spark.range(20_000, numPartitions=1)
    duplicated_df = spark.range(60_000, numPartitions=5).selectExpr(
        "id * 7919 % 20000 AS id"
    )
    assert (
        estimate(unique_df)
        == estimate(duplicated_df)
        == pytest.approx(20_000, rel=0.05)
    )


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 WHEN id % 900 = 2 THEN -3 END"
    df = spark.range(450_000, numPartitions=6).selectExpr(
        f"coalesce({value_expr}, id) AS value"
    )
    frequent_rows = frequent_values(df, "value", share=0.0025, error=0.0004).collect()
    assert {row.total for row in frequent_rows} == {450_000}
    estimates = {row.value: row.estimate for row in frequent_rows}
    assert estimates == pytest.approx({-1: 150_000, -2: 3_000}, abs=0.0004 * 450_000)
