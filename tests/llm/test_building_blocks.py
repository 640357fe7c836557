"""Tests for the array helpers, the bundled shuffle and connected components."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelshift.llm.arrays import factorize, reduce_groups, argsort_fields
from reelshift.llm.components import connected_components
from reelshift.llm.exchange import (
    Exchange,
    pack,
    per_part,
    map_part_rows,
    receive,
    unpack,
)
from reelshift.llm.sharded import Keys, Layout, count_keys, look_up
from tests import support
from tests.llm.support import make_df, reference_connected_components

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3) | st.integers(0, 2**40)
RECORDS = st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS))


@settings(deadline=None, database=None)
@given(RECORDS)
def test_argsort_and_factorize_match_python_and_pack_round_trips(records):
    fields = np.array(records, np.int64).reshape(-1, 3).T
    assert argsort_fields(*fields).tolist() == sorted(
        range(len(records)), key=records.__getitem__
    )
    first_indices, codes = factorize(*fields)
    assert [records[n] for n in first_indices] == sorted(set(records))
    assert [records[n] for n in first_indices[codes]] == records
    assert np.array_equal(unpack(pack(fields)), fields)


def test_argsort_and_factorize_match_numpy_on_large_int64_arrays_with_ties():
    rng = np.random.default_rng(0)
    fields = rng.integers(-(2**63), 2**63, 20)[rng.integers(0, 20, (3, 100_000))]
    fields ^= rng.integers(0, 2, fields.shape)
    assert np.array_equal(argsort_fields(*fields), np.lexsort(fields[::-1]))
    _, *expected = np.unique(fields, return_index=True, return_inverse=True, axis=1)
    assert all(map(np.array_equal, factorize(*fields), expected))


def test_narrow_integers_are_received_without_upcasting_and_summed_without_overflow():
    counts = np.arange(100_000) + 2**29
    sent = [Exchange(1).ask(sender, [counts % 2], counts) for sender in range(10)]
    bundles = pa.concat_tables(sent[::-1])
    tracemalloc.start()
    senders, (keys, received) = receive(bundles, 2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 * len(senders)
    assert np.array_equal(senders, np.repeat(range(10), len(counts)))
    totals = reduce_groups(np.add, received, factorize(keys))
    assert totals.tolist() == [10 * counts[0::2].sum(), 10 * counts[1::2].sum()]


def test_receive_orders_records_by_sender_when_bundles_share_an_origin():
    bundles = pa.concat_tables(
        Exchange(1).ask(n, [np.array([10 * n, n])]) for n in (3, 1, 2)
    )
    senders, (values,) = receive(bundles.set_column(1, "origin", [[0, 0, 0]]), 1)
    assert senders.tolist() == [1, 1, 2, 2, 3, 3] and values.tolist() == [
        10,
        1,
        20,
        2,
        30,
        3,
    ]


def test_counts_and_lookups_are_correct_with_multi_hop_shuffle(spark):
    keys = np.random.default_rng(0).zipf(1.5, (5, 300))
    blocks_df = make_df(spark, "part long, keys array<long>", enumerate(keys.tolist()))
    layout = Layout(Exchange(7, fan_out=2), 1)
    reply_exchange = Exchange(5, fan_out=3)
    assert len(layout.shards.ask(0, [keys[0]])) == 2

    def extract_keys(row, offset):
        return Keys.of([row["keys"][0].values.to_numpy() + offset])

    def count_row_keys(row, offset):
        distinct_keys = extract_keys(row, offset)
        return distinct_keys.fields, np.bincount(distinct_keys.numbers)

    def read_counts(part, row, replies):
        return pa.table(
            {"part": [part], "counts": [*layout.read(extract_keys(row, -1), replies)]}
        )

    key_counts = count_keys(layout, blocks_df, lambda row: count_row_keys(row, 0))
    replies = look_up(
        layout,
        key_counts,
        blocks_df,
        lambda row: count_row_keys(row, -1),
        reply_exchange,
    )
    result_df = per_part(
        read_counts, blocks_df, replies, schema="part long, counts array<long>"
    )
    expected = [[np.count_nonzero(keys == key - 1) for key in row] for row in keys]
    support.assert_rows(result_df, list(enumerate(expected)))


@pytest.mark.parametrize("parts", [257, 1200])
def test_relay_task_input_size_stays_close_to_sender_output_size(spark, parts):
    exchange = Exchange(parts)
    part_ids = np.arange(parts)
    senders_df = spark.range(parts).toDF("part")
    bundles_df = map_part_rows(
        lambda part, _: exchange.send(part, part_ids, [part_ids]), senders_df
    )
    range_by_receiver = {
        receiver: bundle["part"]
        for bundle in exchange.send(0, part_ids, [part_ids]).to_pylist()
        for receiver in unpack(bundle["data"])[-1]
    }
    records_per_task = Counter()
    received_by_part = defaultdict(list)
    for bundle in exchange.relay(bundles_df).collect():
        records = unpack(bundle.data)[-1].tolist()
        records_per_task[range_by_receiver[bundle.part], bundle.origin] += len(records)
        received_by_part[bundle.part] += records
    assert received_by_part == {part: [part] * parts for part in range(parts)}
    assert max(records_per_task.values()) <= 1.2 * parts


def test_connected_components_of_paths_stars_and_cycles_across_arrow_batches(
    spark, no_broadcasts
):
    rng = random.Random(0)
    path = rng.sample(range(120), 120)
    edges = [*zip(path, path[1:]), *((900, n) for n in range(500, 800))]
    edges += [(-1, -2), (-2, -3), (-3, -1)]
    rng.shuffle(edges)
    ignored_edges = [*edges[:9], (7, None), (None, None), (999, 999)]
    edges_df = make_df(spark, "a long, b long", [*edges, *ignored_edges])
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        result_df = connected_components(edges_df)
    support.assert_rows(
        result_df,
        [(n, c) for n, c in reference_connected_components(edges).items() if n != c],
    )
