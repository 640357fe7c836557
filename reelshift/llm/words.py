"""Word tokenisation. A word is a maximal run of characters other than ASCII whitespace."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelshift.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    sizes_to_offsets,
    sizes_to_parent_indices,
    mix64,
    concat_ranges,
    segmented_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time, which bounds its memory use.
_SLICE_BYTES = 2 << 20


def sanitise_text(column: str | Column) -> Column:
    """Clean text input for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def count_words(column: str | Column) -> Column:
    """Count words without a Python UDF, returning 0 for null."""
    return F.regexp_count(F.coalesce(column, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts`, and each text's byte length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def slice_by_bytes(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Split an array at element boundaries into slices of a few megabytes, based on `sizes`."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES)) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(values)]):
        yield values[start:end]


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: str | Column, return_type: str
) -> Column:
    """Apply `function` to size-bounded batches of whole texts, as an Arrow UDF of `return_type`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [function(chunk) for chunk in slice_by_bytes(texts, sizes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitise_text(text)
    )


def shingle_hashes(
    word_hashes: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `width`-word shingles, and the shingle count of each text.

    A text with at least one but fewer than `width` words yields a single shingle of all its words.
    """
    offsets = sizes_to_offsets(sizes + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = word_hashes.view(np.uint64)
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step - width]
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    return mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)]), shingle_counts


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenise `texts`, which must not contain nulls. `lower` lowercases ASCII letters first."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        return cls._coded(
            token_lists, pc.greater(pc.binary_length(token_lists.flatten()), 0)
        )

    @classmethod
    def lines_of(cls, texts: pa.Array) -> "Words":
        """Split `texts` on line feeds, keeping each line that contains a word as a verbatim token."""
        line_lists = pc.split_pattern(texts, "\n")
        return cls._coded(
            line_lists, pc.match_substring_regex(line_lists.flatten(), WORD_PATTERN)
        )

    @classmethod
    def _coded(cls, token_lists: pa.Array, mask: pa.Array) -> "Words":
        encoded = token_lists.flatten().filter(mask).dictionary_encode()
        sizes = segmented_sum(
            mask.to_numpy(zero_copy_only=False), token_lists.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), sizes)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        text_indices = sizes_to_parent_indices(self.sizes)
        return np.bincount(
            text_indices[factorize(text_indices, self.codes)[0]],
            minlength=len(self.sizes),
        )

    def repeated_counts(self, width: int) -> np.ndarray:
        """Count the words in each text covered by a `width`-word shingle that repeats within it."""
        hashes, shingle_counts = shingle_hashes(
            self.vocabulary_hashes()[self.codes], self.sizes, width
        )
        _, shingle_ids = factorize(
            hashes + sizes_to_parent_indices(shingle_counts).view(np.uint64)
        )
        is_repeated = np.bincount(shingle_ids)[shingle_ids] > 1
        start_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[:-1], shingle_counts
        )[is_repeated]
        is_covered = np.zeros(len(self.codes), bool)
        for step in range(width):
            is_covered[start_indices + step] = True
        return segmented_sum(is_covered, self.sizes)
