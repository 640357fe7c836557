"""Run streaming queries that write their micro-batches to the target."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.session import apply_default_settings, is_local
from reelshift.sources import Table, Target

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily changes the session config, so serialize starts across threads.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """The maximum files per micro-batch and an optional trigger interval, such as `1 minute`."""

    files_per_batch: int = 1000
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: Target,
    name: str,
    pace: MicroBatchConfig,
) -> None:
    """Call `write_batch` with each micro-batch's new or updated rows until the query terminates.

    After a failure, the last batch is replayed with the same batch id, so `write_batch` must be
    idempotent.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{target.path}/streams/{name}")
        .trigger(**trigger)
    )
    with _query_start_lock, _state_defaults(stream_df.sparkSession, pace):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_batch_totals(table: Table, counts: DataFrame, batch_id: int) -> None:
    """Add the `counts` of one batch to a small table of running totals, exactly once.

    The batch id is committed atomically with the totals, so a replayed batch can be detected.
    """
    note, layout = {"batch": batch_id}, table.layout
    if batch_id == 0:
        table.replace(counts, note)
    elif table.note != note:
        sums = [F.sum(column).alias(column) for column in layout.values]
        table.replace(
            table.read().unionByName(counts).groupBy(*layout.key).agg(*sums), note
        )


@contextmanager
def _state_defaults(spark: SparkSession, pace: MicroBatchConfig) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started within this context.

    Per-key state outgrows the heap, so it is stored in RocksDB. An `availableNow` query may finish
    before background state maintenance runs, so it runs maintenance after each batch instead.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
        f"{_STATE_STORE_PREFIX}.unloadOnCommit": pace.every is None,
    }
    if is_local(spark):
        # Each shuffle partition opens its own state store. In local mode, one per core is enough.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    applied_settings = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
