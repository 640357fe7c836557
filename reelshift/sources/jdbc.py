"""Read from a relational database over JDBC. Any database error fails the job."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.reelshift.jdbc."

_ALL_ROWS = "1 = 1"


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class Database:
    """A JDBC URL and its connection options, such as `user` and `password`.

    Omitted options, including `url`, fall back to `spark.reelshift.jdbc.<option>` in the session
    config, so that credentials can stay in a properties file.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        # Without a fetch size, some JDBC drivers load the entire result set into memory.
        self._options = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        self._options.update(settings, **(options or {}))
        configured_url = self._options.pop("url", None)
        self._url = url or configured_url
        self._connections = int(self._options.pop("numPartitions", 8))
        self._spark = spark
        if not self._url:
            raise ValueError(f"pass a JDBC url or set {SETTINGS_PREFIX}url")

    def query(self, sql: str) -> DataFrame:
        """Push `sql` down to the database and read the result over a single connection."""
        return self._read(f"({sql}) pushed")

    def scan(self, table: str, key: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read `columns` of a table in parallel, one connection per range of the integer `key`."""
        relation = f"(SELECT {', '.join(columns)} FROM {table}) chosen"
        return self._read(relation, self.key_ranges(table, key))

    def key_ranges(self, table: str, key: str) -> list[str]:
        """Return predicates for similarly sized partitions. Every row matches exactly one.

        With equal strides between the minimum and maximum key, a single outlier would skew nearly
        all rows into one partition. Instead, the database counts the rows per stride, oversized
        strides are split again, and adjacent strides are then merged into partitions.
        """
        bounds_sql = (
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}"
        )
        low, high = self.query(bounds_sql).collect()[0]
        if low == high:
            return [_ALL_ROWS]
        pending = self._strides(table, key, int(low), int(high), 4 * self._connections)
        target_size = sum(key_range.rows for key_range in pending) / self._connections
        ranges = []
        while pending:
            low, high, row_count = key_range = pending.pop()
            if row_count <= target_size / 2 or low == high:
                ranges.append(key_range)
            else:
                pending += self._strides(
                    table, key, low, high, math.ceil(4 * row_count / target_size)
                )

        lower_bounds, cumulative_rows = {}, 0
        for key_range in sorted(ranges):
            lower_bounds.setdefault(
                (cumulative_rows + key_range.rows / 2) // target_size, key_range.low
            )
            cumulative_rows += key_range.rows
        splits = list(lower_bounds.values())[1:]
        if not splits:
            return [_ALL_ROWS]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(splits, splits[1:])
        ]
        return [
            f"{key} IS NULL",
            f"{key} < {splits[0]}",
            *inner_predicates,
            f"{key} >= {splits[-1]}",
        ]

    def _strides(
        self, table: str, key: str, low: int, high: int, count: int
    ) -> list[_KeyRange]:
        """Split [`low`, `high`] into `count` strides and return the non-empty ones' statistics."""
        stride = (high - low) // count + 1
        # Compute offsets from the point in the range closest to zero to avoid integer overflow.
        origin = min(max(low, 0), high)
        sql = f"""
            SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT(*) AS key_count
            FROM (
                SELECT {key}, FLOOR(({key} - ({origin})) / {stride}) AS stride
                FROM {table}
                WHERE {key} BETWEEN {low} AND {high}
            ) placed
            GROUP BY stride
        """
        return [_KeyRange(*map(int, row)) for row in self.query(sql).collect()]

    def _read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        df = self._spark.read.jdbc(
            self._url, relation, predicates=predicates, properties=self._options
        )
        return df.toDF(*(column.lower() for column in df.columns))
