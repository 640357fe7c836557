"""Helpers to read corpus tables and stage intermediate results with shuffle file cleanup."""

from pyspark.sql import DataFrame, SparkSession

from reelshift.scratch import ScratchFolder
from reelshift.session import apply_default_settings

# With long texts, Spark's default Arrow batches are unnecessarily large for a Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# Parquet options that limit writer and reader buffering for multi-megabyte rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`. Also sets a small Arrow batch size if none is configured."""
    apply_default_settings(spark, _SMALL_BATCH_CONF)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, *extra_dfs: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `df` to the shared scratch folder and clean up the shuffle files used to compute it.

    Any `extra_dfs` are appended to the same table sequentially.
    """
    folder = ScratchFolder(df.sparkSession, "stage")
    changed_keys = apply_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF)
    try:
        for input_df in df, *extra_dfs:
            folder.store(input_df, LARGE_ROW_OPTIONS if large_rows else None)
        return folder.stored
    finally:
        for key in changed_keys:
            df.sparkSession.conf.unset(key)
