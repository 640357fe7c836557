import math

import numpy as np
import pytest

from reelshift.llm.jobs import find_neighbours
from reelshift.llm.neighbours import VectorIndex
from reelshift.llm.vantage_tree import VantageTree
from tests.llm.support import make_df, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, sample_data_dir


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_knn(ids, vectors, query_indices, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_index in query_indices:
        scores = (unit_vectors * unit_vectors[query_index]).sum(axis=1)
        top_k_indices = [
            n for n in np.lexsort((ids, -scores))[: k + 1] if n != query_index
        ][:k]
        neighbours += [
            (ids[query_index], rank, ids[n], scores[n])
            for rank, n in enumerate(top_k_indices, 1)
        ]
    return sorted(neighbours)


def test_pruning_is_exact_without_relaxation_and_has_bounded_error_with_it():
    ids = np.arange(6000)
    vectors = np.random.default_rng(0).normal(size=(6000, 5))
    tree = VantageTree.from_bytes(VantageTree.build(ids, vectors, 8).to_bytes())
    _, _, expected_ids, expected_scores = map(
        np.array, zip(*brute_force_knn(ids, vectors, range(100), 5))
    )
    exact_ids, _, exact_cost = tree.search(ids[:100], vectors[:100], 5, 1.0)
    assert (
        exact_ids.ravel().tolist() == expected_ids.tolist()
        and exact_cost < 0.1 * 100 * 6000
    )

    _, approx_scores, approx_cost = tree.search(ids[:100], vectors[:100], 5, 2.0)
    assert (
        approx_cost < 0.7 * exact_cost
        and (approx_scores.ravel() < expected_scores - 1e-9).any()
    )
    assert np.all(
        np.sqrt(1 - approx_scores.ravel()) <= 2 * np.sqrt(1 - expected_scores)
    )


def test_sharded_search_is_exact_with_ties_and_invalid_rows(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 4))
    vectors[::3] = vectors[0]
    ids = np.arange(600)[::-1] - 300
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        *([1.0, value, 1.0, 1.0] for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        *zip(ids.tolist(), vectors.tolist()),
        *zip(range(1000, 1100, 10), invalid_vectors),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, rows[9], (None, [1.0] * 4)])
    index = VectorIndex.build(embeddings_df, shard_components=900, leaf_size=4)
    actual = sorted(
        index.search(
            embeddings_df.filter("vec_id % 10 = 0"), 5, block_components=100
        ).collect()
    )
    expected = brute_force_knn(ids, vectors, np.flatnonzero(ids % 10 == 0), 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_search_handles_few_candidates_extreme_magnitudes_and_mixed_dimensions(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [3e300, 0.0]), (2, [-1e-300, 0.0]), (3, [1.0, 2.0, 3.0])]
    )
    assert_rows(
        VectorIndex.build(embeddings_df).search(embeddings_df, 5),
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)],
    )


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [])
    assert VectorIndex.build(embeddings_df).search(embeddings_df, 5).collect() == []


def test_recall_on_sample_embeddings(spark):
    rows = read_sample_rows("embeddings", "sf0.1")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = {
        row[:3:2]
        for row in brute_force_knn(ids, vectors, np.flatnonzero(ids % 50 == 0), 5)
    }
    actual = {
        row[:3:2] for row in find_neighbours(spark, sample_data_dir("sf0.1")).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
