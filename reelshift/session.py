"""Spark session setup and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Each setting avoids a sort: in joins whose partitions are small at runtime, in writes to two
# output partitions, and in aggregations that build a few thousand sketches, respectively.
_TUNING_DEFAULTS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session with the Spark UI disabled. An unset `master` defers to `spark-submit`.

    The jobs also run in any other session: their results do not depend on the session time zone or
    ANSI mode.
    """
    builder = (
        SparkSession.builder.appName("reelshift")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, _TUNING_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> list[str]:
    """Apply `defaults` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use cores a large job leaves idle.

    Results are returned in input order. Exceptions propagate after the running actions finish.
    """
    if workers == 1:
        return [action() for action in actions]
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
