"""Publish the target tables to a live wide-column database."""

from pyspark.sql import DataFrame, SparkSession

from reelshift.model import TARGET_TABLES
from reelshift.operators.frames import count_as, build_table_report
from reelshift.plans.migration.loader import Migration
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.wide_column import Keyspace


def load_wide_column_store(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    keyspace: Keyspace = Keyspace(),
) -> DataFrame:
    """Create the keyspace and the 15 tables in a wide-column database, and upsert their rows.

    Each table is read from the target if loaded, and otherwise directly from the source. Tables
    are written sequentially to avoid overloading the database. Returns each table's `row_count`,
    read back after the write.
    """
    migration = Migration(spark, source, target)
    tables = {layout: migration.current(layout) for layout in TARGET_TABLES}
    keyspace.create(spark)
    for layout, df in tables.items():
        keyspace.write(layout, df)
    return build_table_report(
        *(
            (layout.name, count_as(keyspace.read(spark, layout), "row_count"))
            for layout in tables
        )
    )
