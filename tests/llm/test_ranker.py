import zlib

import numpy as np
import pytest

from reelshift.llm.jobs import classify_quality
from reelshift.llm.ranker import fit_pairwise_weights, rank_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir

HIGH_QUALITY_DOCS = [(n, generate_prose(n, 20 + 5 * n)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, generate_prose(n, n).replace(" ", "$$$ ")) for n in range(60, 80)
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(2000, 3))
    pairs = rng.integers(2000, size=(2, 40_000))
    first_scores, second_scores = (features @ true_weights)[pairs]
    first_wins = rng.random(len(first_scores)) < 1 / (
        1 + np.exp(second_scores - first_scores)
    )
    fitted_weights = fit_pairwise_weights(
        features, *np.where(first_wins, pairs, pairs[::-1])
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_held_out_sample_documents_accurately(spark):
    scores = {
        row.doc_id: row
        for row in classify_quality(spark, sample_data_dir("sf0.01")).collect()
    }
    assert len(scores) == len(read_sample_rows("documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality in 0, 1:
        labeled = [
            scores[r["doc_id"]]
            for r in read_sample_rows("labels")
            if r["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in labeled if row.held_out])
            >= 0.9
        )


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 100_000)], 100),
        (None, HIGH_QUALITY_DOCS[0][1]),
        HIGH_QUALITY_DOCS[0],
        LOW_QUALITY_DOCS[0],
    ]
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)] + [
        (1, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    docs = make_documents_df(
        spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *edge_cases]
    )
    ranker, scores = rank_documents(
        docs, make_labels_df(spark, [*labels, (60, 1)]), max_examples=30
    )
    rows = scores.collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 80 + len(edge_cases) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [by_id[n].predicted for n in range(80)] == [1] * 60 + [0] * 20
    assert by_id[None].score == by_id[0].score and by_id[100].score == by_id[101].score
    assert_rows(
        ranker.keep(docs).select("doc_id"), [row[:1] for row in rows if row.predicted]
    )


def test_keywords_distinguish_structurally_similar_texts(spark):
    def make_text(doc_id):
        return generate_prose(doc_id, 200).replace(
            " and ", " win " if doc_id % 4 else " bet "
        )

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(300)])
    ranker, scores = rank_documents(
        docs, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )
    assert set(ranker.keywords) == {"win", "bet"}
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in scores.collect())


def test_reject_share_sets_fraction_of_documents_rejected(spark):
    docs = make_documents_df(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS])
    labels = make_labels_df(spark, [(0, 1), (70, 0)])
    ranker, scores = rank_documents(docs, labels, reject_share=0.4)
    assert ranker.reject_share == 0.4 and scores.filter("predicted = 0").count() == 32


@pytest.mark.parametrize("marks, predicted", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_prediction_is_constant_without_preference_pairs(spark, marks, predicted):
    _, scores = rank_documents(
        make_documents_df(spark, HIGH_QUALITY_DOCS[:3]), make_labels_df(spark, marks)
    )
    assert [row.predicted for row in scores.collect()] == [predicted] * 3


def test_empty_input_returns_no_scores(spark):
    assert (
        rank_documents(make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]))[
            1
        ].collect()
        == []
    )
