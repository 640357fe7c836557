"""Export and load source tables as text dumps, for use when the database is unreachable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import SOURCE_TABLES, Layout
from reelshift.scratch import ScratchFolder
from reelshift.sources import SourceLike, TargetLike, open_source, open_target
from reelshift.sources.dump import read_dump, write_dump


def dump_layout(table: str) -> Layout:
    """Return a table's dump schema, excluding film categories, which are stored in other tables."""
    layout = SOURCE_TABLES[table]
    fields = {
        name: dtype for name, dtype in layout.columns.items() if name != "categories"
    }
    return Layout(table, layout.key, fields)


def export_dump(
    spark: SparkSession,
    source: SourceLike,
    *,
    table: str = "film",
    folder: str | None = None,
) -> DataFrame:
    """Write a source table as dump files to a new `folder` and return the exported rows."""
    df = open_source(spark, source).require(table, dump_layout(table).columns)
    write_dump(df, folder or ScratchFolder(spark, "dump").path)
    return df


def load_dump(
    spark: SparkSession, source: str, target: TargetLike = None, *, table: str = "film"
) -> DataFrame:
    """Load the dump files in the `source` folder into `dumped_<table>` and return that table.

    The load is lossless. Records that do not match the schema are saved unmodified to
    `rejected_dumped_<table>`, with the error in `problem`.
    """
    output = open_target(spark, target)
    layout = dump_layout(table)
    output_table = output.table(layout.renamed(f"dumped_{table}"))
    rejected_layout = Layout(
        f"rejected_dumped_{table}", (), {"record": "binary", "problem": "string"}
    )
    is_malformed = F.col("problem").isNotNull()
    records = read_dump(spark, source, layout)
    records = records.withColumn("record", F.when(is_malformed, F.col("record")))
    output_table.replace_except(records, is_malformed, output.table(rejected_layout))
    return output_table.read()
