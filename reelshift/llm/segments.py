"""Shingle sets and pigeonhole signatures for set similarity search.

Two sets that meet the threshold differ in at most H shingles, where H depends on their sizes. The
shingle universe is hash-partitioned into segments, and a set allocates 0, 1 or 2 to each segment.
If the allocations sum to more than H, some segment has fewer differences than its allocation. In
that segment the two subsets are either equal, or one is a deletion neighbour of the other (the same
subset with one shingle removed).

The number of segments depends on the size band, where band b covers sizes in (2^(b-1), 2^b]. A pair
is matched in the band of its smaller set, so each set is also indexed in the bands of its smaller
potential matches.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from reelshift.llm.arrays import (
    hash_fields,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
    mix64,
    argsort_fields,
    concat_ranges,
    segmented_sum,
)
from reelshift.llm.blocks import Block
from reelshift.llm.words import shingle_hashes


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes stored in one flat array, each sorted in ascending order."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_block(cls, block: Block, shingle_size: int) -> "ShingleSets":
        hashes, counts = shingle_hashes(
            block.vocabulary[0][block.codes], block.sizes, shingle_size
        )
        for doc_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            doc_hashes.sort()
        is_first = run_start_mask(sizes_to_parent_indices(counts), hashes)
        return cls(hashes[is_first], segmented_sum(is_first, counts))

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> "ShingleSets":
        lists = lists.combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy().view(np.uint64), sizes)

    def to_lists(self, keep_mask: np.ndarray) -> pa.Array:
        """Convert the sets to an Arrow list array, with nulls where `keep_mask` is false."""
        lists = pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes), self.shingles.view(np.int64)
        )
        return lists.take(pa.array(np.arange(len(keep_mask)), mask=~keep_mask))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return list(
            map(
                xxhash.xxh3_128_digest,
                np.split(self.shingles, self.sizes.cumsum()[:-1]),
            )
        )


class Segments:
    """Shingle sets partitioned into per-segment subsets for every band they are indexed in.

    An entry is one set in one band, and a cell is one segment of an entry. Signatures have
    `key_bits` bits. Equal subsets have equal signatures, and a hash collision only adds a candidate.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction, key_bits: int):
        p, q = threshold.as_integer_ratio()
        min_bands = _size_band(-(-sets.sizes * p // q))
        band_counts = np.where(
            sets.sizes > 0, _size_band(sets.sizes) - min_bands + 1, 0
        )
        self.entry_sets = sizes_to_parent_indices(band_counts)
        bands = concat_ranges(min_bands, band_counts)
        sizes = sets.sizes[self.entry_sets]
        band_max_sizes = 1 << bands
        max_match_sizes = np.where(
            sizes > band_max_sizes, band_max_sizes, sizes * q // p
        )
        self.needs = (sizes + max_match_sizes) * (q - p) // (q + p) + 1
        # Use 1.5x the segments that the band's largest set needs, so expensive ones can be skipped.
        self.entry_cells = 3 * band_max_sizes * (q - p) // (2 * p) + 2

        self._shingles = sets.shingles[
            concat_ranges(sizes_to_offsets(sets.sizes)[self.entry_sets], sizes)
        ]
        segments = (self._shingles >> 32).view(np.int64) * np.repeat(
            self.entry_cells, sizes
        ) >> 32
        cells = segments + np.repeat(sizes_to_offsets(self.entry_cells)[:-1], sizes)
        self.cell_sizes = np.bincount(cells, minlength=self.entry_cells.sum())
        self.cell_sets = np.repeat(self.entry_sets, self.entry_cells)
        segment_seeds = hash_fields([concat_ranges(bands << 32, self.entry_cells)])
        self._sums = segment_seeds + segmented_sum(
            self._shingles, self.cell_sizes, np.uint64
        )
        self._key_bits = key_bits

    def subsets(self) -> np.ndarray:
        """Return the signature of each cell's subset. Signatures are always even."""
        return self._signatures(self._sums)

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index keys and their cells: all subsets, followed by all deletion neighbours.

        Neighbours are keyed by their signature plus 1 to separate them from full subsets.
        """
        cells = sizes_to_parent_indices(self.cell_sizes)
        neighbour_keys = self._signatures(self._sums[cells] - self._shingles) + 1
        keys = np.concatenate([self.subsets(), neighbour_keys])
        return keys, np.concatenate([np.arange(len(self.cell_sizes)), cells])

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every possible probe as an index into `postings` and a step of 0 or 1.

        The probe key is the posting's key XOR the step. Step 0 requires an allocation of at least 1
        and matches equal subsets. Step 1 requires an allocation of 2 and matches the subset against
        other sets' deletion neighbours, or one of its deletion neighbours against their subsets.
        """
        counts = np.array(
            [len(self.cell_sizes), len(self.cell_sizes) + len(self._shingles)]
        )
        return concat_ranges(0, counts), sizes_to_parent_indices(counts)

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Allocate 0, 1 or 2 steps per cell, cheapest first, to reach each entry's required total."""
        costs = np.column_stack(
            [first_costs, np.maximum(first_costs, second_costs)]
        ).ravel()
        order = argsort_fields(sizes_to_parent_indices(2 * self.entry_cells), costs)
        steps = order[
            concat_ranges(2 * sizes_to_offsets(self.entry_cells)[:-1], self.needs)
        ]
        return np.bincount(steps // 2, minlength=len(self.cell_sizes))

    def _signatures(self, sums: np.ndarray) -> np.ndarray:
        return (mix64(sums) >> 64 - self._key_bits << 1).view(np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
