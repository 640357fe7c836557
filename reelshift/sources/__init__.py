"""Data sources and sinks: Parquet, databases, dumps and the keyed target."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelshift.sources.base import DataFrameSource, Source, WithChangeLog
from reelshift.sources.jdbc import Database
from reelshift.sources.migrated import MigratedSource
from reelshift.sources.parquet import ParquetSource
from reelshift.sources.relational import DatabaseSource
from reelshift.sources.target import Run, Table, Target, TargetLike, open_target

__all__ = [
    "Database",
    "DatabaseSource",
    "ParquetSource",
    "Run",
    "Source",
    "SourceLike",
    "Table",
    "Target",
    "TargetLike",
    "WithChangeLog",
    "open_source",
    "open_target",
]

SourceLike = Source | Target | Mapping[str, DataFrame] | str


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Open a Parquet directory, JDBC URL, target or name-to-DataFrame mapping as a `Source`."""
    if isinstance(source, Source):
        return source
    if isinstance(source, Target):
        return MigratedSource(source)
    if isinstance(source, Mapping):
        return DataFrameSource(source)
    if str(source).startswith("jdbc:"):
        return DatabaseSource(Database(spark, source))
    return ParquetSource(spark, source)
