"""Source backed by a Parquet extract, with one `<table>.parquet` file or folder per table."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelshift.files import Folder
from reelshift.model import SOURCE_TABLES
from reelshift.sources.base import Source


class ParquetSource(Source):
    """Reads with the declared schemas, so opening a table does not trigger a Spark job.

    Declared columns that are missing from the files are dropped rather than read as null, so
    the jobs that need them fail and other jobs are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return self._folder / f"{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        # Listing the files only once also gives all steps of a job the same snapshot of the table.
        if table not in self._frames:
            df = self._spark.read.schema(SOURCE_TABLES[table].ddl).parquet(
                self.path(table)
            )
            missing = _find_missing_columns(df, SOURCE_TABLES[table].columns)
            self._frames[table] = df.drop(*missing) if missing else df
        return self._frames[table]

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        name = f"{table}.parquet"
        self.require(table, SOURCE_TABLES[table].columns)
        # The file stream source accepts a single file only if its path is a glob pattern.
        path = self._folder / (f"{{{name}}}" if self._folder.is_file(name) else name)
        reader = self._spark.readStream.schema(SOURCE_TABLES[table].ddl)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _find_missing_columns(df: DataFrame, declared: Iterable[str]) -> list[str]:
    """Return columns missing from the first file's footer and partition path ([] if no files)."""
    files = df._jdf.inputFiles()
    spark = df.sparkSession
    if not len(files):
        return []
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    field_names = [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ]
    available = {
        name.lower() for name in field_names + re.findall(r"/(\w+)=", files[0])
    }
    return [column for column in declared if column not in available]
