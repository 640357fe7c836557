"""Common source interface for looking up the tables in `model.SOURCE_TABLES` by name."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.errors import MissingColumnsError
from reelshift.operators.frames import filter_not_null


class Source(ABC):
    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame:
        """Return the table with its declared column types, raising if it does not exist."""

    def require(self, table: str, columns: Iterable[str]) -> DataFrame:
        """Select `columns` from the table, raising `MissingColumnsError` if any are missing."""
        columns, available = list(columns), self[table].columns
        if missing := [column for column in columns if column not in available]:
            raise MissingColumnsError(
                f"source table {table} lacks {', '.join(missing)}"
            )
        return self[table].select(columns)

    def country_names(self) -> DataFrame:
        """Return all non-null (`country_id`, `country`) pairs, possibly with duplicates."""
        return filter_not_null(self.require("city", ["country_id", "country"]))

    def countries(self) -> DataFrame:
        """Return one row per `country_id`, taking the minimum name if there are several."""
        return (
            self.country_names()
            .groupBy("country_id")
            .agg(F.min("country").alias("country"))
        )

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        raise TypeError(
            f"{table} can be read as a stream only from a folder of Parquet files"
        )


class DataFrameSource(Source):
    """Source backed by caller-supplied DataFrames, such as catalog tables."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    def __getitem__(self, table: str) -> DataFrame:
        return self._frames[table]


class WithChangeLog(Source):
    """Combines one source's tables with another's change log, e.g. a database and a folder."""

    def __init__(self, tables: Source, log_source: Source):
        self._tables = tables
        self._log = log_source

    def _holder(self, table: str) -> Source:
        return self._log if table == "change_log" else self._tables

    def __getitem__(self, table: str) -> DataFrame:
        return self._holder(table)[table]

    def require(self, table: str, columns: Iterable[str]) -> DataFrame:
        return self._holder(table).require(table, columns)

    def country_names(self) -> DataFrame:
        return self._tables.country_names()

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        return self._holder(table).stream(table, files_per_batch)
