import random
from collections import Counter, defaultdict

import pytest

from reelshift.llm.jobs import plan_default_mix
from reelshift.llm.mixing import apply_mix, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, executed_plan, max_partition_fraction, settings


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )


def test_targets_are_proportional_to_weights_up_to_source_cap(spark):
    # In code point order, the sources have weights 5, 2, 1, 5 and 2 and share a 1,500-token budget.
    token_counts = {"B": 100, "a": 150, "é": 400, "😀": 0, None: 350}
    rows = [
        (n, source, "w " * count)
        for n, (source, count) in enumerate(token_counts.items())
    ]
    plan_df = plan_default_mix(make_source_documents_df(spark, rows))
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx(
        {"B": 200, "a": 300, "é": 1000 / 3, "😀": 0, None: 2000 / 3}
    )
    assert not any(
        operator in executed_plan(plan_df) for operator in ("Python", "Pandas", "Arrow")
    )


def test_skewed_source_is_sampled_evenly_and_independently_of_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 50_000,
        *("w " * rng.randint(1, 400) for _ in range(1500)),
    ]
    rows = [
        (n, rng.choice(["c", "c", "c", "a", "b", None]), text)
        for n, text in enumerate(texts)
    ]
    rows += [rows[20], rows[20], (None, "a", "no id")]
    docs_df = make_source_documents_df(spark, rows)
    plan_df = plan_default_mix(docs_df)
    plan_rows = plan_df.collect()
    assert_rows(
        [row[:2] for row in plan_rows],
        [(n, len(tokenize(text))) for n, _, text in rows],
    )

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        _, token_counts, (total, *_), (target, *_), sampled_tokens, copies, *_ = zip(
            *source_rows
        )
        assert total == sum(token_counts) and abs(sum(sampled_tokens) - target) < max(
            token_counts
        )
        assert abs(sum(copies) - len(source_rows) * target / total) < 1
        assert all(abs(count - target / total) < 1 for count in copies)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts

    shuffle_conf = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_conf):
        repartitioned_plan_df = plan_default_mix(docs_df.repartition(5, "text"))
        assert_rows(repartitioned_plan_df, plan_rows)
        assert max_partition_fraction(repartitioned_plan_df) < 0.35


def test_source_missing_from_explicit_weights_is_excluded(spark):
    docs_df = make_source_documents_df(
        spark, [(1, "a", "w " * 10), (2, "b", "w " * 90), (3, None, "w " * 20)]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 1.0), (None, 3.0), ("x", 9.0)]
    )
    plan_df = plan_mix(docs_df, weights_df, max_epochs=3).select(
        "doc_id", "target", "copies"
    )
    assert_rows(plan_df, [(1, 30.0, 3), (2, 0.0, 0), (3, 60.0, 3)])


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_source_documents_df(spark, [])
    assert apply_mix(docs_df, plan_default_mix(docs_df)).collect() == []
