"""Intermediate tables written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelshift.files import Folder
from reelshift.session import is_local

_own_folders: list["ScratchFolder"] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelshift-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A temporary folder under the checkpoint directory, uniquely named to avoid collisions."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/reelshift/{purpose}-{uuid.uuid4().hex}"
        )
        self.stored: DataFrame | None = None
        _own_folders.append(self)

    def store(
        self, rows: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Append `rows` with the given Parquet writer `options` and return all stored rows."""
        rows.write.options(**(options or {})).parquet(self.path, mode="append")
        self.stored = self.spark.read.schema(rows.schema).parquet(self.path)
        return self.stored

    def release(self) -> None:
        _own_folders.remove(self)
        self._fs.delete(self._at(""), True)


def release_scratch() -> None:
    """Delete all scratch folders created by this process. Call after results are consumed."""
    for folder in list(_own_folders):
        folder.release()


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write `rows` to a scratch table to truncate lineage and provide size statistics."""
    return ScratchFolder(rows.sparkSession, "stage").store(rows, options)


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. Other DataFrames are ignored."""
    for folder in list(_own_folders):
        if any(folder.stored is table for table in tables):
            folder.release()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the scratch table when the context exits."""
    folder = ScratchFolder(rows.sparkSession, "stage")
    try:
        yield folder.store(rows)
    finally:
        folder.release()


def materialize_and_test(rows: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """Materialize `rows` and check in the same pass whether any row matches `condition`."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"] > 0
