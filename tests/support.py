"""Helpers for building small source datasets and comparing results."""

import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import SOURCE_TABLES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<category_id:bigint,name:string>>": pa.list_(
        pa.struct([("category_id", pa.int64()), ("name", pa.string())])
    ),
}

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "INTEGER[]": "array<int>",
    "STRUCT(actor_id BIGINT, first_name VARCHAR, last_name VARCHAR)[]": (
        "array<struct<actor_id:bigint,first_name:string,last_name:string>>"
    ),
}


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts for `write_source` from space-separated column names and row values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_change_row(
    number: int, table_name: str, op: str, *, minute: int | None = None, **values
) -> dict:
    """Build a change log row. `changed_at` increases with `number` unless `minute` overrides it."""
    changed_at = datetime(2025, 1, 1) + timedelta(
        minutes=number if minute is None else minute
    )
    return dict(
        change_id=number, changed_at=changed_at, table_name=table_name, op=op, **values
    )


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write source table rows to a single Parquet file. Omitted columns default to null."""
    columns = SOURCE_TABLES[table_name].columns
    assert all(
        set(row) <= set(columns) for row in rows
    ), f"unknown column for {table_name}"
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to its own directory. Omitted tables are written empty."""
    for name in SOURCE_TABLES:
        write_table(
            folder / f"{name}.parquet" / "first.parquet", name, tables.pop(name, [])
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def run_sql(source: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a source directory with DuckDB and return (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(source: str, sql: str) -> list[tuple]:
    return run_sql(source, sql)[1]


def to_multiset(rows: DataFrame | Sequence[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(_to_hashable, rows))


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows(actual: DataFrame | Sequence, expected: DataFrame | Sequence) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL query."""
    columns, rows = run_sql(source, sql)
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_rows(result, rows)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the plan's file scans after pruning and predicate pushdown."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    for scan in scans:
        scan.executeColumnar().count()
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
