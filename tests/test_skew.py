"""Skew-aware joins and row numbering match the standard results while spreading hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from reelshift.operators.ranking import (
    desc_with_tiebreakers,
    number_rows,
    number_within_groups,
    top_k,
    top_k_per_group,
    with_preceding_max,
    with_previous,
)
from reelshift.operators.skew import (
    find_hot_hashes,
    hot_key_predicate,
    key_hash,
    lookup_join,
    lookup_join_many,
)
from tests.support import assert_rows, executed_plan, max_partition_fraction, settings

NUM_ROWS = 12_000


@pytest.fixture
def many_partitions(spark, no_broadcasts):
    conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS name")


def test_hot_key_predicate_matches_only_hot_keys(facts, many_partitions):
    assert_rows(
        facts.filter(hot_key_predicate(facts, ["key"])).select("key").distinct(),
        [(7,), (None,)],
    )
    assert hot_key_predicate(facts, ["id"]) is None
    assert hot_key_predicate(facts.filter("id < 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(facts, names, many_partitions, how):
    joined_df = lookup_join(facts, names, "key", how)
    assert "Union" in executed_plan(joined_df)
    assert_rows(joined_df, facts.join(names, "key", how))


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    facts, names, many_partitions
):
    assert max_partition_fraction(facts.join(names, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(facts, names, "key", "left")) < 0.1


def test_lookup_join_many_scans_facts_once_and_avoids_skew(
    facts, names, many_partitions
):
    fact_df = facts.selectExpr("*", "if(id % 2 = 0, 9999, id % 450) AS other")
    other_names_df = names.toDF("other", "other_name")
    expected_df = fact_df.join(names, "key", "left").join(
        other_names_df, "other", "left"
    )
    joined_df = lookup_join_many(fact_df, "id", [names, other_names_df]).select(
        expected_df.columns
    )
    assert executed_plan(joined_df).count(f"Range (0, {NUM_ROWS},") == 1
    assert (
        max_partition_fraction(joined_df)
        < 0.15
        < 0.5
        < max_partition_fraction(expected_df)
    )
    assert_rows(joined_df, expected_df)


def test_small_lookup_table_is_broadcast_without_splitting(facts, names):
    plan = executed_plan(lookup_join(facts, names, "key"))
    assert "BroadcastHashJoin" in plan and "Union" not in plan


@pytest.mark.parametrize("kinds", [("bigint", "int"), ("smallint", "bigint")])
def test_lookup_joins_handle_skew_with_mismatched_key_types(
    facts, names, many_partitions, kinds
):
    fact_df = facts.withColumn("key", F.col("key").cast(kinds[0]))
    lookup_df = names.withColumn("key", F.col("key").cast(kinds[1]))
    expected_df = fact_df.join(lookup_df, "key", "left")
    for joined_df in lookup_join(fact_df, lookup_df, "key", "left"), lookup_join_many(
        fact_df, "id", [lookup_df]
    ):
        assert max_partition_fraction(joined_df) < 0.15 and dict(
            joined_df.dtypes
        ) == dict(expected_df.dtypes)
        assert_rows(joined_df.select(expected_df.columns), expected_df)


def test_find_hot_hashes_returns_only_hot_keys_at_high_partition_count(spark):
    df = spark.range(300_000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    hot_hash = df.filter("id = 0").select(F.xxhash64("key")).first()[0]
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        hot_hashes_df = find_hot_hashes(
            df, [key_hash(["id"], df), key_hash(["key"], df)]
        )
        assert_rows(hot_hashes_df, [(1, hot_hash)])
        assert "TakeOrdered" not in executed_plan(hot_hashes_df)
        assert (
            "ReusedExchange"
            in hot_hashes_df._jdf.queryExecution().executedPlan().treeString()
        )


def test_number_rows_distributes_global_numbering_across_tasks(facts, many_partitions):
    numbered_df = number_rows(facts, [F.desc("id")])
    assert_rows(
        numbered_df.select("id", "position"),
        [(n, NUM_ROWS - n) for n in range(NUM_ROWS)],
    )
    assert len(numbered_df.inputFiles()) == 16


def test_skewed_groups_are_numbered_without_gaps(facts, many_partitions):
    count_by_key, expected = {}, []
    for row_id, key in sorted(facts.collect(), reverse=True):
        count_by_key[key] = count_by_key.get(key, 0) + 1
        expected.append((row_id, key, count_by_key[key]))
    numbered_df = number_within_groups(facts, ["key"], [F.desc("id")])
    assert_rows(numbered_df, expected)
    assert len(numbered_df.inputFiles()) == 16


def test_with_previous_spans_range_partitions_of_skewed_groups(facts, many_partitions):
    previous_id_by_key, expected = {}, []
    for row_id, key in sorted(facts.collect()):
        expected.append((row_id, key, previous_id_by_key.get(key)))
        previous_id_by_key[key] = row_id
    assert_rows(with_previous(facts, ["key"], ["id"], ["id"]), expected)


def test_with_preceding_max_spans_range_partitions_of_skewed_groups(
    facts, many_partitions
):
    df = facts.selectExpr("*", "if(id % 7 = 0, NULL, id * 7919 % 10007) AS value")
    max_by_key, expected = {}, []
    for row_id, key, value in sorted(df.collect()):
        expected.append((row_id, key, value, max_by_key.get(key)))
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, value))
    assert_rows(with_preceding_max(df, ["key"], ["id"], ["value"]), expected)


def test_top_k_breaks_ties_and_avoids_global_sort(spark):
    counts_df = spark.createDataFrame(
        [("c", 4), (None, 4), ("a", 5), ("b", 4)], "name string, n int"
    )
    top_df = top_k(counts_df, 3, desc_with_tiebreakers("n", "name"))
    assert_rows(top_df, [(1, "a", 5), (2, "b", 4), (3, "c", 4)])
    assert "TakeOrderedAndProject" in executed_plan(top_df)


def test_top_k_per_group_applies_limit_before_shuffle(facts):
    top_df = top_k_per_group(facts, 2, ["key"], ["id"])
    assert_rows(top_df.filter("key = 7"), [(0, 7, 1), (3, 7, 2)])
    assert "2, Partial" in executed_plan(top_df)
