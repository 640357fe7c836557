"""Test that the sharded Katz model matches a reference model and its distributions sum to 1."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from reelshift.llm.jobs import score_language
from reelshift.llm.katz import KatzModel, fit, fit_and_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    tokenize,
)
from tests.support import sample_data_dir

START, END = " start", " end"


class ReferenceKatz:
    """In-memory reference implementation of standard Katz backoff, using dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.seen = defaultdict(Counter)
        for context, next_word_counts in self.followers.items():
            self.seen[len(context)].update(next_word_counts.values())
        self.distribution = cache(self._distribution)

    def events(self, text):
        tokens = (START, *tokenize(text, lower=True), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def discounted(self, count, count_of_counts):
        if (
            count > 5
            or not count_of_counts[1]
            or 6 * count_of_counts[6] == count_of_counts[1]
        ):
            return count
        cutoff_term = 6 * count_of_counts[6] / count_of_counts[1]
        discount = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - cutoff_term
        ) / (1 - cutoff_term)
        return count * discount if 0 < discount < 1 else count

    def _distribution(self, context):
        counts = self.followers[context]
        discounted_counts = {
            word: self.discounted(n, self.seen[len(context)])
            for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in discounted_counts)
            if context
            else 0
        )
        backoff_weight = (1 - sum(discounted_counts.values()) / total) / (
            1 - lower_order_mass
        )
        return {
            word: n / total for word, n in discounted_counts.items()
        }, backoff_weight

    def probability(self, context, word):
        observed_probs, backoff_weight = self.distribution(context)
        return observed_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        unigram_counts = self.followers[()]
        ngrams = self.events(text)
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            unigram_counts.total(),
            sum(
                math.log10((unigram_counts[word] + 0.5) / smoothed_total)
                for _, word in ngrams
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(scores, rows, is_held_out, order):
    reference_model = ReferenceKatz(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *reference_model.row(text))
        for doc_id, text in rows
    ]
    sorted_results = (
        sorted(results, key=lambda row: str(row[0])) for results in (scores, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_across_many_shards(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), *[(-1, "always the same words")] * 9, (None, "the of")]
    scores_df = fit_and_score(
        make_documents_df(spark, rows),
        F.col("doc_id") % 3 != 0,
        order=order,
        block_bytes=50_000,
    )
    assert_scores(scores_df.collect(), rows, lambda n: n is None or n % 3 == 0, order)


def test_scores_match_reference_with_limited_relay_fan_in(spark, tight_relays):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(n % 45, n) for n in range(60))])
    )
    scores_df = fit_and_score(
        make_documents_df(spark, rows), F.col("doc_id") % 4 != 0, block_bytes=1100
    )
    assert_scores(scores_df.collect(), rows, lambda n: n % 4 == 0, 3)
    assert tight_relays


def test_reloaded_model_scores_new_texts_and_distributions_sum_to_one(spark, tmp_path):
    rng = random.Random(1)
    train_texts = [
        " ".join(rng.choices("abcdefg", range(1, 8), k=rng.randint(0, 9)))
        for _ in range(70)
    ]
    fitted_model = fit(make_documents_df(spark, enumerate(train_texts)), order=3)
    fitted_model.save(tmp_path)
    fitted_model.release()
    loaded_model = KatzModel.load(spark, tmp_path)
    reference_model = ReferenceKatz(train_texts, 3)
    vocabulary = [*"abcdefg", "unknown"]
    eval_texts = [
        f"{a} {b} {c}"
        for a in vocabulary
        for b in vocabulary
        for c in [*vocabulary, ""]
    ]
    for row in loaded_model.score(
        make_documents_df(spark, enumerate(eval_texts)), block_bytes=6000
    ).collect():
        assert row.held_out and row[2:] == pytest.approx(
            reference_model.row(eval_texts[row.doc_id]), rel=1e-9
        )
    for context in {
        context for text in eval_texts for context, _ in reference_model.events(text)
    }:
        total = sum(
            reference_model.probability(context, word) for word in [*vocabulary, END]
        )
        assert total == pytest.approx(1)


def test_sample_document_scores_match_reference_and_beat_unigram_baseline(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    scores = score_language(spark, sample_data_dir("sf0.01")).collect()
    assert_scores(scores, rows, lambda n: zlib.crc32(str(n).encode()) % 5 == 1, 3)
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, rows):
    scores_df = fit_and_score(make_documents_df(spark, rows), F.lit(False), order=2)
    assert scores_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)][: len(rows)]
