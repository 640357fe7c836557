"""A global index of captures ordered by URL key and time, built with an external merge sort.

Each task sorts its input partition into a run. The runs are then range-partitioned into key ranges
of bounded size, and each range merges its slice of every run using a loser tree. Range boundaries
can fall within one URL's captures, so even a heavily skewed URL is spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshift.llm.arrays import run_start_mask
from reelshift.llm.staging import stage
from reelshift.llm.urls import surt_key
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables

T = TypeVar("T")

_SORT_COLUMNS = ("url_key", "captured_at", "tie")

# Sentinel for an exhausted run: it sorts after every (0, item).
_EXHAUSTED = (1,)


def merge_sorted_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Lazily merge k sorted runs using a loser tree, with one comparison per tree level.

    The runs are leaves k to 2k - 1, and node n has children 2n and 2n + 1. Each internal node
    stores the run that lost its comparison, so a new head is only compared on its path to the root.
    """
    iterators = [((0, item) for item in run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    k = len(heads)
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)
    while k and heads[winner := winners[1]] is not _EXHAUSTED:
        yield heads[winner][1]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = k + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
        winners[1] = winner


def index_captures(records: DataFrame, *, range_rows: int = 100_000) -> DataFrame:
    """Index `records` from `read_archives` by URL key, capture time and page id (nulls first).

    Adds `url_key`, the global `position`, the `capture_number` within the URL, and the URL's total
    `captures`. Numbering is 1-based, and the order of records that tie on all three sort keys is
    unspecified. Each task merges about `range_rows` records.
    """
    keyed_df = records.select(
        surt_key("url").alias("url_key"),
        F.coalesce("captured_at", F.lit("")).alias("captured_at"),
        F.coalesce("page_id", F.lit(-(2**63))).alias("tie"),
        F.struct("*").alias("record"),
    )
    runs_df = stage(_tag_sorted_runs(keyed_df.sortWithinPartitions(*_SORT_COLUMNS)))
    num_ranges = max(math.ceil(runs_df.count() / range_rows), 1)
    partitioned_df = runs_df.repartitionByRange(
        num_ranges, *_SORT_COLUMNS, "serial"
    ).sortWithinPartitions("serial")
    merged_df = stage(
        _tag_sorted_runs(partitioned_df.mapInArrow(_merge_range, runs_df.schema))
    )
    drop_scratch_tables(runs_df)

    # One row per range, so this is small enough to broadcast.
    range_stats_df = merged_df.groupBy("run").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("run")) - F.col("last")
    indexed_df = merged_df.join(
        F.broadcast(range_stats_df.select("run", offset.alias("shift"))), "run"
    ).select("record", "url_key", (F.col("serial") + F.col("shift")).alias("position"))
    url_stats_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    capture_number = (F.col("position") - F.col("first") + 1).alias("capture_number")
    return lookup_join(indexed_df, url_stats_df, "url_key", skew_of=merged_df).select(
        "record.*", "url_key", "position", capture_number, "captures"
    )


def _tag_sorted_runs(df: DataFrame) -> DataFrame:
    """Add the partition id as `run`, and a row id consecutive within the partition as `serial`."""
    run_columns = {
        "run": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return df.withColumns(run_columns)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    keys = list(
        zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
    )
    starts = np.flatnonzero(run_start_mask(table["run"].to_numpy())).tolist()
    run_slices = [
        keys[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])
    ]
    yield from table.take(
        [key[-1] for key in merge_sorted_runs(run_slices)]
    ).to_batches(10_000)
