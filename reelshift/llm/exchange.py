"""Shuffle large numbers of small integer records in compressed bundles.

Storing one Spark row per token costs several times as much as the text itself. Instead, each task
sorts its records by destination partition (`part`) and emits one binary row, a bundle, for each.
Spark shuffles and groups those rows as usual. When there are too many partitions for a task to fill
a bundle for each, records are first routed to a range of partitions and rebundled there, so bundles
stay large at any scale. No intermediate task holds much more than one sender's output.

Records are passed in columnar form as fields: a list of equal-length integer arrays.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelshift.llm.arrays import (
    chunk_slices,
    hash_fields,
    choose_int_dtype,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
)
from reelshift.llm.staging import stage
from reelshift.scratch import drop_scratch_tables

Fields = Sequence[np.ndarray]

# `runs` holds a (receiver, sender, size) triple for each contiguous run of records in `data`.
BUNDLE_SCHEMA = "part long, origin long, runs binary, data binary"
_RECEIVER, _SENDER, _SIZE = range(3)

# Fields up to this many bytes wide are split into byte planes, which compresses best. Wider fields
# are hashes or floats and are stored unsplit.
_MAX_SPLIT_WIDTH = 6

# A payload starts with the record and field counts, then each field's minimum and byte width.
_HEADER, _FIELD_HEADER = "<IB", "<qB"

# Number of rounds that the final shuffle of relayed bundles is split into.
_TURNS = 3


def pack(fields: Fields) -> bytes:
    """Serialize records into a single compressed payload."""
    return _pack_runs(fields, [0, len(fields[0])])[0]


def unpack(*payloads: bytes) -> list[np.ndarray]:
    """Deserialize payloads created by `pack` into fields, concatenating their records.

    Each field is int32 if its values fit comfortably, and int64 otherwise.
    """
    sizes, layouts, bodies = zip(*map(_parse_pack_header, payloads))
    fields = []
    for layout in zip(*layouts):
        lower_bound = min(base for base, _ in layout)
        upper_bound = max(base + 256**byte_width for base, byte_width in layout)
        fields.append(np.empty(sum(sizes), choose_int_dtype(lower_bound, upper_bound)))
    decompressor = zstandard.ZstdDecompressor()
    for size, end, layout, body in zip(sizes, accumulate(sizes), layouts, bodies):
        buffer = np.frombuffer(decompressor.decompress(body), np.uint8)
        offset = 0
        for field, (base, byte_width) in zip(fields, layout):
            values = field[end - size : end]
            field_bytes = buffer[offset : offset + byte_width * size]
            if byte_width > _MAX_SPLIT_WIDTH:
                values.view(np.uint8)[:] = field_bytes
            else:
                high_plane, *lower_planes = (
                    field_bytes.reshape(byte_width, size)[::-1] if byte_width else [0]
                )
                values[:] = high_plane
                for plane in lower_planes:
                    values <<= 8
                    values |= plane
            values += base
            offset += byte_width * size
    return fields


def _parse_pack_header(data: bytes) -> tuple[int, list[tuple[int, int]], memoryview]:
    """Return the record count, each field's (minimum, byte width), and the compressed body."""
    num_records, num_fields = struct.unpack_from(_HEADER, data)
    layout_offset = struct.calcsize(_HEADER)
    body_offset = layout_offset + num_fields * struct.calcsize(_FIELD_HEADER)
    layout = list(struct.iter_unpack(_FIELD_HEADER, data[layout_offset:body_offset]))
    return num_records, layout, memoryview(data)[body_offset:]


def _pack_runs(fields: Iterable[np.ndarray], bounds: Sequence[int]) -> list[bytes]:
    """Pack the records between each pair of consecutive `bounds` into a separate payload."""
    headers, segments = [], []
    for field in fields:
        field = field.astype(
            np.int32 if np.can_cast(field, np.int32) else np.int64, copy=False
        )
        base, max_value = (int(field.min()), int(field.max())) if len(field) else (0, 0)
        byte_width = -(-(max_value - base).bit_length() // 8)
        if byte_width > _MAX_SPLIT_WIDTH:
            byte_width = 8
            segments.append(field - base)
        else:
            planes = np.empty((byte_width, len(field)), np.uint8)
            for chunk in chunk_slices(len(field)):
                residuals = field[chunk] - base
                for plane in planes:
                    plane[chunk] = residuals
                    residuals >>= 8
            segments.extend(planes)
        headers.append(struct.pack(_FIELD_HEADER, base, byte_width))

    compressor = zstandard.ZstdCompressor(level=1)
    record_bytes = sum(segment.itemsize for segment in segments)
    payloads = []
    for start, end in zip(bounds, bounds[1:]):
        stream = compressor.compressobj(size=(end - start) * record_bytes)
        buffers = [struct.pack(_HEADER, end - start, len(headers)), *headers]
        for segment in segments:
            buffers.append(stream.compress(segment[start:end]))
            buffers.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*buffers, stream.flush()]))
    return payloads


def per_part(
    task: Callable[..., pa.Table],
    rows: DataFrame,
    others: DataFrame | None = None,
    *,
    schema: str = BUNDLE_SCHEMA,
) -> DataFrame:
    """Call `task` per `part` with the partition id, its `rows` and, if given, its `others`."""

    def group_by_part(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).groupBy("part")

    def run_task(key: tuple, *tables: pa.Table) -> pa.Table:
        # Arrow's pool would retain memory freed by earlier tasks, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return task(key[0].as_py(), *tables)

    if others is None:
        return group_by_part(rows).applyInArrow(
            lambda key, table: run_task(key, table), schema
        )
    cogrouped = group_by_part(rows).cogroup(group_by_part(others))
    return cogrouped.applyInArrow(
        lambda key, left, right: run_task(key, left, right), schema
    )


def map_part_rows(
    task: Callable[[int, pa.Table], pa.Table],
    rows: DataFrame,
    *,
    schema: str = BUNDLE_SCHEMA,
) -> DataFrame:
    """Apply `task` like `per_part`, but without a shuffle. Requires one row per `part`."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, partition_id in enumerate(batch["part"].to_pylist()):
                yield from task(
                    partition_id, pa.table(batch.slice(index, 1))
                ).to_batches()

    return rows.mapInArrow(run_task, schema)


def receive(bundles: pa.Table, num_fields: int) -> tuple[np.ndarray, Fields]:
    """Unpack a partition's bundles into each record's sender and its `num_fields` fields.

    Records are ordered by sender, then by send order, regardless of how the bundles arrived.
    """
    if not len(bundles):
        return np.zeros(0, np.int32), list(np.zeros((num_fields, 0), np.int64))
    runs, fields = _unpack_bundles(bundles, _SENDER)
    return np.repeat(runs[:, _SENDER], runs[:, _SIZE]), list(fields)


def _unpack_bundles(
    bundles: pa.Table, by: int
) -> tuple[np.ndarray, Iterable[np.ndarray]]:
    """Return the runs and records in `bundles`, sorted by `_RECEIVER` or `_SENDER`."""
    origin_order = np.argsort(bundles["origin"].to_numpy())
    encoded_runs, payloads = (
        bundles[name].to_numpy()[origin_order] for name in ("runs", "data")
    )
    runs = np.frombuffer(b"".join(encoded_runs), np.int32).reshape(-1, 3)
    fields = unpack(*payloads)
    if np.all(runs[1:, by] >= runs[:-1, by]):
        return runs, fields
    run_order = np.argsort(runs[:, by], kind="stable")
    record_order = concat_ranges(
        sizes_to_offsets(runs[:, _SIZE])[run_order], runs[run_order, _SIZE]
    )
    return runs[run_order], (field[record_order] for field in fields)


@dataclass(frozen=True)
class Exchange:
    """Routes records to `parts` partitions. A task emits at most `fan_out` bundles at a time.

    Supports one-way and request/reply messaging. A block that calls `ask` expects one reply per
    record, which the shard owning the key must `send` back to the sender reported by `receive`.
    """

    parts: int
    fan_out: int = 256

    def shard_of(self, keys: Fields) -> np.ndarray:
        shards = np.empty(len(keys[0]), np.min_scalar_type(self.parts))
        for chunk in chunk_slices(len(shards)):
            shards[chunk] = hash_fields(key[chunk] for key in keys) % self.parts
        return shards

    def send(self, sender: int, receivers: np.ndarray, fields: Fields) -> pa.Table:
        """Build `BUNDLE_SCHEMA` rows that route each record to its receiver. Runs in a task."""
        # NumPy uses radix sort for narrow integers, and replies are already sorted.
        receivers = receivers.astype(np.min_scalar_type(self.parts), copy=False)
        is_sorted = np.all(receivers[1:] >= receivers[:-1])
        order = slice(None) if is_sorted else np.argsort(receivers, kind="stable")
        receivers = receivers[order]
        starts = np.flatnonzero(run_start_mask(receivers))
        sizes = np.diff(starts, append=len(receivers))
        runs = np.column_stack([receivers[starts], np.full(len(starts), sender), sizes])
        return _build_bundles(
            runs, (field[order] for field in fields), sender, self._spans()[0]
        )

    def ask(self, sender: int, keys: Fields, *value_fields: np.ndarray) -> pa.Table:
        """Send request records to the shards that own their `keys`. Runs in a task."""
        return self.send(sender, self.shard_of(keys), [*keys, *value_fields])

    def answers(self, keys: Fields, replies: pa.Table, num_fields: int) -> np.ndarray:
        """Return the `num_fields` reply fields, aligned with the request `keys`. Runs in a task."""
        order = np.argsort(self.shard_of(keys), kind="stable")
        aligned_fields = np.empty((num_fields, len(order)), np.int64)
        for field, received in zip(
            aligned_fields, receive(replies, num_fields)[1], strict=True
        ):
            field[order] = received
        return aligned_fields

    def relay(self, bundles: DataFrame) -> DataFrame:
        """Rebundle records hop by hop until each row targets the single receiver in `part`.

        Each task merges as many origins as there are bundles per origin, so its input is about the
        size of one origin's output.
        """
        for previous_span, span in pairwise(self._spans()):
            keyed_bundles = bundles.withColumn(
                "relay", F.expr(f"origin DIV {previous_span // span}")
            )
            bundles = keyed_bundles.groupBy("part", "relay").applyInArrow(
                _rebundler(span), BUNDLE_SCHEMA
            )
        return bundles

    def _spans(self) -> list[int]:
        """Return how many partitions a bundle covers at each hop. All hops have equal fan-out."""
        num_hops = 1
        while self.fan_out**num_hops < self.parts:
            num_hops += 1
        branching_factor = next(
            n for n in range(1, self.fan_out + 1) if n**num_hops >= self.parts
        )
        return [branching_factor**hop for hop in reversed(range(num_hops))]


def shuffle_and_apply(
    exchange: Exchange,
    bundles: DataFrame,
    step: Callable[..., DataFrame],
    *tables: DataFrame,
) -> DataFrame:
    """Materialize `step(*tables, relayed_bundles)`. `step` must process each `part` independently.

    Every hop writes a copy of the bundles to disk. To limit disk usage, the relay's shuffle files
    are freed before the step starts, and the step shuffles only some of the partitions at a time.
    """
    if exchange.parts <= exchange.fan_out:
        return stage(step(*tables, bundles), large_rows=True)
    relayed_bundles = stage(exchange.relay(bundles), large_rows=True)
    # Partitions whose replies are relayed together are processed in the same round.
    round_filters = (
        F.expr(f"part DIV {exchange._spans()[0]} % {_TURNS} = {n}")
        for n in range(_TURNS)
    )
    round_outputs = (
        step(*(rows.filter(condition) for rows in (*tables, relayed_bundles)))
        for condition in round_filters
    )
    result = stage(*round_outputs, large_rows=True)
    drop_scratch_tables(relayed_bundles)
    return result


def _rebundler(span: int) -> Callable[[tuple, pa.Table], pa.Table]:
    return lambda key, bundles: _build_bundles(
        *_unpack_bundles(bundles, _RECEIVER), key[1].as_py(), span
    )


def _build_bundles(
    runs: np.ndarray, fields: Iterable[np.ndarray], origin: int, span: int
) -> pa.Table:
    """Build one bundle per range of `span` receivers. Records must be sorted by receiver."""
    receivers, _, sizes = runs.T.astype(np.int64)
    targets = receivers // span
    starts = np.flatnonzero(run_start_mask(targets))
    bounds = [*starts.tolist(), len(runs)]
    encoded_runs = [
        runs[start:end].astype(np.int32).tobytes() for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "part": targets[starts],
            "origin": np.full(len(starts), origin),
            "runs": pa.array(encoded_runs, pa.binary()),
            "data": pa.array(
                _pack_runs(fields, sizes_to_offsets(sizes)[bounds].tolist()),
                pa.binary(),
            ),
        }
    )
