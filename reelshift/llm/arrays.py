"""NumPy helpers for ragged data: many short sequences concatenated into one flat array."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_SIZE = 1 << 15


def chunk_slices(count: int) -> Iterator[slice]:
    """Split `count` indices into slices whose intermediate arrays fit in the CPU cache."""
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, count, _CHUNK_SIZE))


def choose_int_dtype(min_value: int, max_value: int) -> type:
    """Return int32 if the value range fits with headroom, otherwise int64."""
    return np.int32 if -(2**30) <= min_value and max_value < 2**30 else np.int64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_fields(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length integer arrays element-wise into uint64 hashes."""
    first, *others = fields
    hashes = mix64(first)
    for field in others:
        hashes = mix64(hashes ^ field.astype(np.uint64))
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    for chunk in chunk_slices(len(indices)):
        indices[chunk] += np.arange(*chunk.indices(len(indices)))
    return indices


def segmented_sum(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    sums = np.zeros(len(sizes), dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*fields: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any field changes value."""
    is_start = np.zeros(len(fields[0]), bool)
    is_start[:1] = True
    for field in fields:
        is_start[1:] |= field[1:] != field[:-1]
    return is_start


def argsort_fields(*fields: np.ndarray) -> np.ndarray:
    """Return the stable lexicographic argsort of integer fields, most significant field first."""
    return _argsort_with_boundaries(fields)[0]


def _argsort_with_boundaries(
    fields: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `argsort_fields` indices and a mask of group starts in sorted order.

    NumPy's sort is several times faster than argsort, so the leading bits of the fields are packed
    into a 64-bit sort key with the index in its low bits. The remaining bits only break ties.
    """
    count = len(fields[0])
    index_bits = count.bit_length()
    is_start = np.ones(count, bool)
    keys = np.arange(count, dtype=np.uint64)
    shift = 64
    tiebreakers = []
    for field in fields if count else ():
        min_value = field.min()
        bits = (int(field.max()) - int(min_value)).bit_length()
        base, packed_bits = min_value.astype(np.uint64), min(bits, shift - index_bits)
        shift -= packed_bits
        for chunk in chunk_slices(count) if packed_bits else ():
            keys[chunk] |= (
                (field[chunk].astype(np.uint64) - base) >> (bits - packed_bits) << shift
            )
        if packed_bits < bits:
            tiebreakers.append((field, base, (1 << (bits - packed_bits)) - 1))
    keys.sort()

    index_mask = (1 << index_bits) - 1
    for chunk in chunk_slices(count - 1):
        is_start[1:][chunk] = (keys[1:][chunk] ^ keys[:-1][chunk]) > index_mask
    keys &= index_mask
    order = keys.view(np.int64)
    if tiebreakers:
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        indices = order[tied]
        low_bits = [
            (field[indices].astype(np.uint64) - base) & mask
            for field, base, mask in tiebreakers
        ]
        tie_order, is_start[tied] = _argsort_with_boundaries(
            [np.cumsum(is_start[tied]), *low_bits]
        )
        order[tied] = indices[tie_order]
    return order, is_start


def factorize(*fields: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign a group id to each distinct tuple of integer `fields`, in ascending order.

    Returns the index of each group's first occurrence, and the group id of each element.
    """
    order, is_start = _argsort_with_boundaries(fields)
    group_ids = np.empty(len(order), np.int64)
    last_id = -1
    for chunk in chunk_slices(len(order)):
        group_ids[order[chunk]] = chunk_group_ids = np.cumsum(is_start[chunk]) + last_id
        last_id = chunk_group_ids[-1]
    return order[is_start], group_ids


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, groups: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Aggregate `values` by the `factorize` groups using `np.add`, `np.minimum` or `np.maximum`."""
    first_indices, group_ids = groups
    values = values.astype(np.int64) if values.dtype == np.int32 else values
    result = (
        np.zeros(len(first_indices), values.dtype)
        if ufunc is np.add
        else values[first_indices]
    )
    ufunc.at(result, group_ids, values)
    return result
