"""Language-agnostic, document-level text features, mostly in the range [0, 1]."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelshift.llm.arrays import (
    factorize,
    sizes_to_parent_indices,
    run_start_mask,
    segmented_sum,
)
from reelshift.llm.words import Words, text_bytes

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b" ",
    b"\n",
    bytes(range(32)).replace(b"\n", b""),
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES], float
).T

# Word shapes: no letters, all caps, consecutive non-alphanumerics, very short and very long.
_WORD_SHAPE_PATTERNS = (
    r"^\PL+$",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"[^\pL\pN]{2}",
    r"^.{1,3}$",
    r"^.{25}",
)


def extract_text_features(texts: pa.Array, keywords: Sequence[str]) -> np.ndarray:
    """Return one feature row per text, containing text statistics and keyword frequencies.

    Ratios are square-root transformed so a linear model can distinguish small values from zero.
    They are smoothed towards 0 for very short texts, which provide little evidence.
    """
    data, sizes = text_bytes(texts)
    words = Words.of(texts)
    lines = Words.lines_of(texts)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, sizes.cumsum())[:-1]
    ]
    ratios = [
        np.reshape(byte_counts, (-1, 256)) @ _BYTE_CLASS_MATRIX / (sizes[:, None] + 20),
        np.column_stack(_word_counts(words)) / (words.sizes[:, None] + 4),
        (lines.sizes - lines.distinct_counts()) / (lines.sizes + 1),
    ]
    mean_word_length = segmented_sum(words.lengths(), words.sizes) / np.maximum(
        words.sizes, 1
    )
    length_features = [
        np.log1p(words.sizes) / 10,
        (words.sizes + 1) ** -0.5,
        np.log1p(mean_word_length) / 3,
    ]
    return np.column_stack(
        [*map(np.sqrt, ratios), *length_features, _keyword_rates(words, keywords)]
    )


def _keyword_rates(words: Words, keywords: Sequence[str]) -> np.ndarray:
    """Return smoothed keyword occurrences per hundred words, on a log scale."""
    num_columns = len(keywords) + 1
    keyword_ids = pc.index_in(
        words.vocabulary, pa.array(keywords, words.vocabulary.type)
    )
    flat_indices = (
        sizes_to_parent_indices(words.sizes) * num_columns
        + keyword_ids.fill_null(num_columns - 1).to_numpy()[words.codes]
    )
    counts = np.bincount(
        flat_indices, minlength=len(words.sizes) * num_columns
    ).reshape(-1, num_columns)[:, :-1]
    return np.log1p(100 * counts / (words.sizes[:, None] + 50)) / 3


def _word_counts(words: Words) -> list[np.ndarray]:
    """Return per-text word counts for each word shape and each repetition metric."""
    text_indices = sizes_to_parent_indices(words.sizes)
    first_indices, group_ids = factorize(text_indices, words.codes)
    max_repeats = np.zeros(len(words.sizes), np.int64)
    np.maximum.at(max_repeats, text_indices[first_indices], np.bincount(group_ids) - 1)
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_SHAPE_PATTERNS
    )
    return [
        *(
            segmented_sum(np.asarray(has_shape)[words.codes], words.sizes)
            for has_shape in shape_masks
        ),
        words.sizes
        - np.bincount(text_indices[first_indices], minlength=len(words.sizes)),
        max_repeats,
        segmented_sum(~run_start_mask(text_indices, words.codes), words.sizes),
        words.repeated_counts(4),
    ]
