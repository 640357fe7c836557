"""A document quality classifier trained with pairwise ranking.

In the Bradley-Terry model each document has a strength, here a linear function of its text
features. The probability that one document outranks another is the sigmoid of their strength
difference. Differences do not determine an intercept, so the decision threshold is chosen after
training, as a quantile of all strengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.llm.text_features import extract_text_features
from reelshift.llm.words import WORD_PATTERN, map_texts, sanitise_text
from reelshift.operators.ranking import number_rows
from reelshift.operators.skew import lookup_join
from reelshift.scratch import materialize, materialized

PASS_SCORE = 0.7

# Only about one in a million words unrelated to quality reaches this value by chance.
_MIN_CHI_SQUARE = 24

# Number of pairs per batch when computing feature differences during training.
_PAIR_BATCH_SIZE = 2000

# Number of equal-width bins in the strength histogram used to choose the reject share.
_STEPS = 20_000

# Strengths are clipped to this magnitude, beyond which scores saturate in double precision.
_STRENGTH_LIMIT = 100.0


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model whose strength threshold `cut` rejects `reject_share` of the corpus."""

    keywords: tuple[str, ...]
    weights: tuple[float, ...]
    cut: float = 0.0
    reject_share: float = 0.0

    def strength(self, text: str | Column) -> Column:
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> pa.Array:
            strengths = (extract_text_features(texts, self.keywords) * weights).sum(
                axis=1
            )
            return pa.array(strengths.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT))

        return map_texts(compute_strengths, text, "double")

    def score(self, strength: Column) -> Column:
        """Map a strength to [0, 1] with a sigmoid, shifted so that `cut` maps to `PASS_SCORE`."""
        return 1 / (1 + F.exp(self.cut - strength) * (1 / PASS_SCORE - 1))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose `text` passes. Preserves all columns and does not shuffle."""
        return docs.filter(self.score(self.strength("text")) >= PASS_SCORE)


def rank_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
    max_keywords: int = 64,
) -> tuple[QualityRanker, DataFrame]:
    """Train a ranker on `labels` (`doc_id`, `quality` 0 or 1) and score every row of `docs`.

    The weights are fitted on at most `max_examples` labelled documents, sampled by id hash, using
    `pairs_per_example` positive/negative pairs per example. The features are text statistics and
    the frequencies of up to `max_keywords` words that best separate the two classes. The threshold
    is the `reject_share` quantile of all document strengths. By default that share is chosen to
    minimise errors against the labels, so nothing is rejected from a clean corpus.

    Returns the ranker and a DataFrame with each row's `doc_id`, `score`, `predicted` (1 if it
    passes) and `strength`. Scores depend only on the text, so identical texts get the same
    prediction. Null text is treated as empty. Labels that are null, neither 0 nor 1, or match no
    document are ignored, and duplicate labels for an id resolve to the minimum. Unless both classes
    are present, all strengths are equal: every document then passes, except when labels exist and
    are all 0. Rows with null or duplicate ids are preserved.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    with materialized(_sample_examples(docs, valid_labels, max_examples)) as examples:
        keywords = _select_keywords(examples, max_keywords)
        features, is_positive = _featurize_examples(examples, keywords, max_examples)
    weights = tuple(
        fit_pairwise_weights(
            features, *_sample_pairs(is_positive, pairs_per_example)
        ).tolist()
    )
    strength = QualityRanker(keywords, weights).strength("text").alias("strength")
    strengths = materialize(docs.select("doc_id", strength))
    ranker = QualityRanker(
        keywords, weights, *_find_threshold(strengths, valid_labels, reject_share)
    )
    score = ranker.score(F.col("strength"))
    predicted = (score >= PASS_SCORE).cast("int").alias("predicted")
    return ranker, strengths.select(
        "doc_id", score.alias("score"), predicted, "strength"
    )


def fit_pairwise_weights(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on winner-minus-loser feature differences.

    The `l2_penalty` makes the loss strictly convex, so damped Newton steps converge to its minimum.
    """
    num_pairs = len(winners)
    num_features = features.shape[1]

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).mean()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(num_features)
    while num_pairs:
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        gradient = l2_penalty * weights
        hessian = np.zeros((num_features, num_features))
        for batch in np.array_split(
            np.arange(num_pairs), 1 + num_pairs // _PAIR_BATCH_SIZE
        ):
            differences = features[winners[batch]] - features[losers[batch]]
            batch_probs = error_probs[batch]
            gradient -= batch_probs @ differences / num_pairs
            hessian += (
                (differences.T * (batch_probs * (1 - batch_probs)))
                @ differences
                / num_pairs
            )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(num_features), gradient)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled ids by hash and return their `text` and `quality`."""
    labelled = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so the final limit does not receive `max_examples` rows from every task.
    candidates = labelled.filter(
        sample_key * labelled.count() <= 2 * max_examples + 100
    )
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    return texts.join(
        F.broadcast(candidates.orderBy(sample_key).limit(max_examples)), "doc_id"
    )


def _select_keywords(examples: DataFrame, max_keywords: int) -> tuple[str, ...]:
    """Select the top words by chi-square association with the label, keeping only significant ones."""
    num_examples, positive_rate = examples.agg(F.count("*"), F.avg("quality")).first()
    if positive_rate in (None, 0, 1):
        return ()
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    doc_count = F.count("*")
    positive_count = F.sum("quality")
    variance = (
        doc_count * (1 - doc_count / num_examples) * positive_rate * (1 - positive_rate)
    )
    word_scores = (
        examples.select("quality", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            ((positive_count - doc_count * positive_rate) ** 2 / (variance + 1)).alias(
                "chi_square"
            )
        )
        .filter(F.col("chi_square") >= _MIN_CHI_SQUARE)
    )
    return tuple(
        row.word
        for row in word_scores.orderBy(F.desc("chi_square"), "word").take(max_keywords)
    )


def _featurize_examples(
    examples: DataFrame, keywords: tuple[str, ...], max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and boolean labels for at most `max_examples` rows, in deterministic order."""

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_text_features(texts, keywords)), pa.list_(pa.float64())
        )

    features = map_texts(featurize, "text", "array<double>").alias("features")
    featurized = examples.select("doc_id", "quality", features).distinct()
    rows = (
        featurized.orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_examples)
        .toArrow()
    )
    num_features = extract_text_features(pa.array([""]), keywords).shape[1]
    matrix = (
        rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, num_features)
    )
    return matrix, rows["quality"].to_numpy() == 1


def _sample_pairs(
    is_positive: np.ndarray, pairs_per_example: int
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair positive and negative examples, sampling evenly within each class."""
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    pair_ids = np.arange(
        pairs_per_example * len(is_positive) if len(positives) and len(negatives) else 0
    )
    return (
        positives[pair_ids % len(positives)],
        negatives[np.random.default_rng(0).permutation(pair_ids) % len(negatives)],
    )


def _find_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> tuple[float, float]:
    """Return a threshold just below the exact `reject_share` quantile, and the share it rejects."""
    strength = F.col("strength")
    num_docs, min_strength, max_strength = strengths.agg(
        F.count("*"), F.min(strength), F.max(strength)
    ).first()
    if not num_docs:
        return 0.0, 0.0
    if reject_share is None:
        reject_share = _best_reject_share(
            strengths, labels, (max_strength - min_strength) / _STEPS or 1.0
        )
    num_to_reject = max(round(reject_share * num_docs), 0)
    if num_to_reject >= num_docs:
        return max_strength + 1, 1.0
    ranked = number_rows(strengths, ["strength", "doc_id"])
    ((quantile,),) = (
        ranked.filter(F.col("position") == num_to_reject + 1).select(strength).collect()
    )
    num_below, max_below = (
        strengths.filter(strength < quantile).agg(F.count("*"), F.max(strength)).first()
    )
    return (
        (quantile + max_below) / 2 if num_below else quantile - 1
    ), num_below / num_docs


def _best_reject_share(
    strengths: DataFrame, labels: DataFrame, bin_width: float
) -> float:
    """Return the share of all documents below the threshold with the fewest misclassifications.

    If several thresholds tie, use the one closest to the midpoint of their range.
    """
    histogram = (
        lookup_join(strengths, labels, "doc_id", "left")
        .groupBy(F.round(F.col("strength") / bin_width).alias("step"))
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
        .collect()
    )
    bins, *bin_counts = np.array(sorted(histogram)).T
    docs_below, positives_below, negatives_below = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in bin_counts
    )
    if not negatives_below[-1] or not positives_below[-1]:
        return float(negatives_below[-1] > 0)
    thresholds = np.concatenate([bins[:1], (bins[:-1] + bins[1:]) / 2, bins[-1:]])
    net_errors = positives_below - negatives_below
    best_indices = np.flatnonzero(net_errors == net_errors.min())
    midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
    return (
        docs_below[best_indices[np.argmin(np.abs(thresholds[best_indices] - midpoint))]]
        / docs_below[-1]
    )
