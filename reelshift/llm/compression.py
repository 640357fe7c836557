"""Quality filters that reject text whose compression ratio is abnormal for its length.

The compression ratio of prose decreases steadily with length. Repetitive text falls below the
expected band, and encoded or random data above it. Fixed-size chunks are also checked, because a
mix of the two can have a normal overall ratio. Everything runs in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from reelshift.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    segmented_sum,
)
from reelshift.llm.words import Words, map_texts, text_bytes

# Expected compression ratios for prose, as (text length in bytes, min ratio, max ratio).
PROSE_BANDS = (
    (64, 0.55, 1.20),
    (128, 0.50, 1.02),
    (256, 0.43, 0.91),
    (512, 0.37, 0.81),
    (1024, 0.33, 0.76),
    (2048, 0.29, 0.71),
    (4096, 0.26, 0.66),
    (16384, 0.21, 0.58),
    (65536, 0.17, 0.54),
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_REPORT_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, reason: string, ratio: double,
    n_chunks: long, n_odd_chunks: long>"""


@dataclass(frozen=True)
class CompressionRules:
    """Filter thresholds. Ratio bounds are interpolated between `bands` by log text length."""

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 35
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def report(self, text: str | Column) -> Column:
        """Return a struct of the metrics and filter result described in `evaluate_documents`."""
        return map_texts(self._judge, text, _REPORT_SCHEMA)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        data, sizes = text_bytes(texts)
        words = Words.of(texts)
        lines = Words.lines_of(texts)
        repeated_counts = words.repeated_counts(self.repeat_window)
        starts = sizes_to_offsets(sizes)[:-1]
        ratios, below_band, above_band = self._compress(data, starts, sizes)
        chunk_counts, outlier_counts = self._count_odd_chunks(data, starts, sizes)
        failures = {
            "too_few_words": words.sizes < self.min_words,
            "repeated_words": 100 * repeated_counts
            > self.max_repeat_percent * words.sizes,
            "repetitive": below_band,
            "incompressible": above_band,
            "odd_chunks": 100 * outlier_counts
            > self.max_odd_chunk_percent * chunk_counts,
        }
        reasons = np.select(list(failures.values()), list(failures), "")
        fields = {
            "n_words": words.sizes,
            "word_chars": segmented_sum(words.lengths(), words.sizes),
            "n_symbols": segmented_sum(_IS_SYMBOL[data], sizes),
            "n_dup_lines": lines.sizes - lines.distinct_counts(),
            "n_repeat_words": repeated_counts,
            "base_failed": failures["too_few_words"] | failures["repeated_words"],
            "kept": reasons == "",
            "reason": pa.array(reasons, pa.string(), mask=reasons == ""),
            "ratio": pa.array(ratios, mask=sizes == 0),
            "n_chunks": chunk_counts,
            "n_odd_chunks": outlier_counts,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _compress(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the compression ratio of each `data` slice, plus below- and above-band masks."""
        compress = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        ).compress
        compressed_sizes = [
            len(compress(data[start:end])) for start, end in zip(starts, starts + sizes)
        ]
        sizes = np.maximum(sizes, 1)
        ratios = np.array(compressed_sizes) / sizes
        lengths, *limits = zip(*self.bands)
        min_ratios, max_ratios = (
            np.interp(np.log(sizes), np.log(lengths), limit) for limit in limits
        )
        return ratios, ratios < min_ratios, ratios > max_ratios

    def _count_odd_chunks(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count total and out-of-band chunks per text. The last overlaps to stay full-sized."""
        chunk_counts = -(-sizes // self.chunk_bytes)
        text_indices = sizes_to_parent_indices(chunk_counts)
        lengths = np.minimum(sizes[text_indices], self.chunk_bytes)
        offsets = np.minimum(
            concat_ranges(0, chunk_counts) * self.chunk_bytes,
            sizes[text_indices] - lengths,
        )
        _, below_band, above_band = self._compress(
            data, starts[text_indices] + offsets, lengths
        )
        return chunk_counts, segmented_sum(below_band | above_band, chunk_counts)


def evaluate_documents(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Evaluate each row's full `text` against `rules`, returning `doc_id` and these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram that occurs more than once in the text;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `kept`: whether all rules passed; if not, `reason` names the first that failed;
    - `ratio` (compressed to raw bytes), `n_chunks` and `n_odd_chunks` (chunks outside the band).

    Null text is treated as empty: it is rejected with zero counts and a null ratio. Rows are
    evaluated independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    return docs.select("doc_id", rules.report("text").alias("report")).select(
        "doc_id", "report.*"
    )


def filter_by_compression(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Return the rows that pass the checks in `evaluate_documents`, preserving all columns."""
    return docs.filter(rules.report("text")["kept"])
