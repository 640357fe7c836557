"""Tables of integer records, hash-partitioned on the full key and read with batched lookups.

A table is a DataFrame with one row per shard. Each task deduplicates its keys before sending them,
so even a hot key adds at most one record per task to its shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelshift.llm.arrays import factorize, reduce_groups
from reelshift.llm.exchange import (
    BUNDLE_SCHEMA,
    Exchange,
    Fields,
    shuffle_and_apply,
    pack,
    per_part,
    map_part_rows,
    receive,
    unpack,
)
from reelshift.llm.staging import stage
from reelshift.scratch import drop_scratch_tables

SHARD_SCHEMA = "part long, records binary"


class Keys(NamedTuple):
    """A dictionary-encoded key sequence: `numbers` indexes the distinct keys in `fields`."""

    fields: Fields
    numbers: np.ndarray

    @classmethod
    def of(cls, fields: Fields) -> "Keys":
        first_indices, codes = factorize(*fields)
        return cls([field[first_indices] for field in fields], codes)

    def counts(self, selection: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key at the sequence positions in `selection`."""
        return np.bincount(self.numbers[selection], minlength=len(self.fields[0]))


# Maps a row to its keys and one integer per key.
KeyCounter = Callable[[pa.Table], tuple[Fields, np.ndarray]]


def pack_shard(part: int, fields: Fields) -> pa.Table:
    return pa.table({"part": [part], "records": [pack(fields)]})


def unpack_shard(row: pa.Table) -> Fields:
    return unpack(row["records"][0].as_py())


def find_key_indices(keys: Fields, lookup_keys: Fields) -> np.ndarray:
    """Return the index of each lookup key in the distinct `keys`, or one past the end if missing."""
    first_indices, codes = factorize(*map(np.concatenate, zip(keys, lookup_keys)))
    return np.minimum(first_indices, len(keys[0]), out=first_indices)[
        codes[len(keys[0]) :]
    ]


@dataclass(frozen=True)
class Layout:
    """A table's sharding scheme and its number of key and value fields."""

    shards: Exchange
    key_width: int
    value_width: int = 1

    def values(self, keys: Keys, replies: pa.Table) -> np.ndarray:
        """Decode lookup `replies` into value fields for the distinct `keys`. Runs in a task."""
        return self.shards.answers(keys.fields, replies, self.value_width)

    def read(self, keys: Keys, replies: pa.Table) -> Iterator[np.ndarray]:
        """Yield each value field aligned with the `keys` sequence, 0 if missing. Runs in a task."""
        return (field[keys.numbers] for field in self.values(keys, replies))


def count_keys(layout: Layout, df: DataFrame, key_counter: KeyCounter) -> DataFrame:
    """Stage a table of per-key totals from applying `key_counter` to `df`, omitting zero counts."""

    def send_counts(part: int, row: pa.Table) -> pa.Table:
        keys, counts = key_counter(row)
        nonzero = np.flatnonzero(counts)
        return layout.shards.ask(part, [key[nonzero] for key in keys], counts[nonzero])

    def sum_counts(part: int, bundles: pa.Table) -> pa.Table:
        _, keys, totals = _sum_by_key(layout, bundles)
        return pack_shard(part, [*keys.fields, totals])

    partial_counts = layout.shards.relay(map_part_rows(send_counts, df))
    return stage(
        per_part(sum_counts, partial_counts, schema=SHARD_SCHEMA), large_rows=True
    )


def count_and_look_up(
    layout: Layout,
    df: DataFrame,
    key_counter: KeyCounter,
    reply_exchange: Exchange,
    to_value: Callable[[int, np.ndarray], np.ndarray] = lambda _, totals: totals,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `count_keys` and `look_up` on the same keys, using a single shuffle.

    `to_value` optionally maps each shard's totals to the values that are stored and returned.
    """

    def sum_and_reply(part: int, bundles: pa.Table) -> pa.Table:
        senders, keys, values = _sum_by_key(layout, bundles)
        nonzero = np.flatnonzero(values)
        values[nonzero] = to_value(part, values[nonzero])
        shard = pack_shard(part, [field[nonzero] for field in (*keys.fields, values)])
        replies = reply_exchange.send(part, senders, [values[keys.numbers]])
        return pa.concat_tables([shard, replies], promote_options="default")

    schema = SHARD_SCHEMA + BUNDLE_SCHEMA.removeprefix("part long")
    requests = _build_requests(layout, df, key_counter)
    combined = shuffle_and_apply(
        layout.shards, requests, partial(per_part, sum_and_reply, schema=schema)
    )
    table = stage(
        combined.filter("origin IS NULL").select("part", "records"), large_rows=True
    )
    replies = stage(
        reply_exchange.relay(combined.filter("origin IS NOT NULL").drop("records")),
        large_rows=True,
    )
    drop_scratch_tables(combined)
    return table, replies


def look_up(
    layout: Layout,
    table: DataFrame,
    df: DataFrame,
    key_selector: KeyCounter,
    reply_exchange: Exchange,
) -> DataFrame:
    """Look up keys in `table` for each `part` of `df`, and stage the replies for `layout.read`.

    `key_selector` returns the keys and the number of leading value fields to fetch for each.
    The remaining fields read as 0.
    """

    def look_up_in_shard(part: int, shard: pa.Table, bundles: pa.Table) -> pa.Table:
        senders, (*lookup_keys, widths) = receive(bundles, layout.key_width + 1)
        empty_records = np.zeros((layout.key_width + layout.value_width, 0), np.int64)
        records = unpack_shard(shard) if len(shard) else empty_records
        indices = find_key_indices(records[: layout.key_width], lookup_keys)
        values = records[layout.key_width :][: layout.value_width]
        results = [
            np.pad(field, (0, 1))[indices] * (widths > i)
            for i, field in enumerate(values)
        ]
        return reply_exchange.send(part, senders, results)

    def build_replies(shards: DataFrame, requests: DataFrame) -> DataFrame:
        return reply_exchange.relay(per_part(look_up_in_shard, shards, requests))

    return shuffle_and_apply(
        layout.shards, _build_requests(layout, df, key_selector), build_replies, table
    )


def _build_requests(
    layout: Layout, df: DataFrame, key_counter: KeyCounter
) -> DataFrame:
    return map_part_rows(
        lambda part, row: layout.shards.ask(part, *key_counter(row)), df
    )


def _sum_by_key(
    layout: Layout, bundles: pa.Table
) -> tuple[np.ndarray, Keys, np.ndarray]:
    """Return the sender and key of each record a shard received, and the total count per key."""
    senders, (*fields, counts) = receive(bundles, layout.key_width + 1)
    groups = factorize(*fields)
    keys = Keys([field[groups[0]] for field in fields], groups[1])
    return senders, keys, reduce_groups(np.add, counts, groups)
