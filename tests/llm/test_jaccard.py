"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelshift.llm.jaccard import JaccardJoin
from reelshift.llm.jobs import group_near_duplicates
from reelshift.llm.segments import Segments, ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    reference_connected_components,
    tokenize,
)
from tests.support import assert_rows, sample_data_dir


def shingles(text, shingle_size=5):
    words = tokenize(text, lower=True)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(rows, threshold_pct=75, shingle_size=5):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1)
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]


def expected_components(rows):
    component_ids = reference_connected_components(
        pair[:2] for pair in brute_force_similar_pairs(rows)
    )
    return [
        (doc_id, len(shingles(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]


def make_token_sequence(prefix, start, end):
    return " ".join(f"{prefix}{index}" for index in range(start, end))


@pytest.fixture(scope="module")
def hard_rows():
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "école école"]
    # One pair exactly at the threshold across two size bands, and another one shingle below it.
    texts += [
        make_token_sequence("a", 0, 34),
        make_token_sequence("a", 0, 44),
        make_token_sequence("b", 0, 33),
        make_token_sequence("b", 0, 44),
    ]
    # Isolated pairs on both sides of the threshold, many found only by neighbourhood probes.
    for n in range(250):
        length = rng.randint(7, 40)
        num_extra = (length - 4) // 3 + rng.choice([0, 0, 0, 1])
        num_leading = rng.choice([0, rng.randint(0, num_extra)])
        texts += [
            make_token_sequence(f"e{n}x", -num_leading, length),
            make_token_sequence(f"e{n}x", 0, length + num_extra - num_leading),
        ]
    # A chain in which only adjacent documents are similar.
    texts += [make_token_sequence("c", 9 * step, 9 * step + 80) for step in range(25)]
    # Many documents sharing one passage, with similarity above, just below or far below threshold.
    texts += [
        make_token_sequence("p", 0, 70)
        + " "
        + make_token_sequence(f"q{n}x", 0, rng.randint(8, 60))
        for n in range(60)
    ]
    # A large cluster of near-duplicates that includes many exact duplicates.
    for _ in range(90):
        words = make_token_sequence("n", 0, 60).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 30))) for _ in range(80)]
    texts += [
        make_token_sequence("long", 0, 30_000),
        make_token_sequence("long", 2_000, 31_000),
    ]
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))


def test_components_match_reference_across_many_blocks(spark, hard_rows, no_broadcasts):
    rows = [
        *hard_rows,
        (None, "One"),
        (None, "One"),
        hard_rows[20],
        (7, "One"),
        (7, "école école"),
    ]
    result_df = JaccardJoin(block_bytes=150_000).components(
        make_documents_df(spark, rows)
    )
    assert_rows(result_df, expected_components(rows))


def test_components_match_reference_with_limited_relay_fan_in(spark, tight_relays):
    rows = [
        (n, make_token_sequence(f"w{n % 40}x", n // 40, 20 + 4 * (n % 3)))
        for n in range(120)
    ]
    result_df = JaccardJoin(block_bytes=2000).components(make_documents_df(spark, rows))
    assert_rows(result_df, expected_components(rows))
    assert tight_relays


def test_pairs_match_reference_at_custom_threshold(spark, hard_rows):
    members_df, pairs_df = JaccardJoin(0.6, 3, 300_000).pairs(
        make_documents_df(spark, hard_rows)
    )
    similar_pairs = brute_force_similar_pairs(hard_rows, 60, 3)
    canonical_ids = reference_connected_components(
        pair[:2] for pair in similar_pairs if pair[2] == 1
    )
    degrees = Counter(doc_id for pair in similar_pairs for doc_id in pair[:2])
    expected_members = [
        (n, len(shingles(text, 3)), canonical_ids.get(n, n), degrees[n])
        for n, text in hard_rows
    ]
    assert_rows(members_df, expected_members)
    expected_pairs = {
        (*sorted([canonical_ids.get(a, a), canonical_ids.get(b, b)]), s)
        for a, b, s in similar_pairs
        if s < 1
    }
    assert_rows(pairs_df, list(expected_pairs))


def test_pairs_match_reference_when_candidates_need_multiple_passes_per_block(spark):
    rows = [
        (n, f"{make_token_sequence('p', 0, 40)} {make_token_sequence(f'q{n}x', 0, 7)}")
        for n in range(200)
    ]
    rows += [(1000 + n, f"{text} more") for n, text in rows[::7]] + [
        (9999, make_token_sequence("p", 0, 40))
    ]
    _, pairs_df = JaccardJoin(block_bytes=20_000).pairs(make_documents_df(spark, rows))
    assert_rows(pairs_df, brute_force_similar_pairs(rows))


def test_components_match_reference_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    result_df = group_near_duplicates(spark, sample_data_dir("sf0.01"))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert_rows(result_df, expected_components(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=200, database=None)
@given(st.integers(1, 300), st.integers(30, 100), st.integers(0, 2**32))
def test_every_probe_allocation_finds_a_match_at_the_threshold(
    num_shared, threshold_pct, seed
):
    rng = np.random.default_rng(seed)
    num_extra = num_shared * 100 // threshold_pct - num_shared
    shingle_hashes = rng.integers(0, 2**64, num_shared + num_extra, np.uint64)
    split = rng.integers(num_extra + 1)
    left, right = (
        Segments(
            ShingleSets(np.sort(hashes), np.array([len(hashes)])),
            Fraction(threshold_pct, 100),
            60,
        )
        for hashes in (shingle_hashes[: split + num_shared], shingle_hashes[split:])
    )
    (keys, cells), (posting_indices, steps) = left.postings(), left.probes()
    hits = np.isin(keys[posting_indices] ^ steps, right.postings()[0])
    # Use adversarial costs that penalise every probe that would find the match.
    costs = (
        np.bincount(2 * cells[posting_indices] + steps, hits).astype(int).reshape(-1, 2)
    )
    assert (hits & (steps < left.allocate(*costs.T)[cells[posting_indices]])).any()
