"""Read and write a live wide-column database through a Spark catalog plug-in.

The plug-in must be registered as `spark.sql.catalog.<catalog>`, along with its connection
settings. The database overwrites rows with an existing key, so appends are upserts and task
retries are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import Layout


@dataclass(frozen=True)
class Keyspace:
    """A `<catalog>.<keyspace>` namespace and the settings for creating it and its tables."""

    name: str = "cassandra.rentals"
    provider: str = "cassandra"
    replication_factor: int = 1

    def create(self, spark: SparkSession) -> None:
        catalog = self.name.rpartition(".")[0]
        if catalog and not spark.conf.get(f"spark.sql.catalog.{catalog}", None):
            raise ValueError(
                f"set spark.sql.catalog.{catalog} to the database's catalog plug-in"
            )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )

    def table_statement(self, layout: Layout) -> str:
        """Build the table DDL, partitioning by the first key column and clustering by the rest."""
        partition_key, *clustering_columns = layout.key
        columns = layout.ddl.replace("timestamp_ntz", "timestamp")
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name}.{layout.name} ({columns}) "
            f"USING {self.provider} PARTITIONED BY ({partition_key})"
        )
        order = ",".join(f"{column}.asc" for column in clustering_columns)
        return (
            f"{statement} TBLPROPERTIES (clustering_key = '{order}')"
            if order
            else statement
        )

    def write(self, layout: Layout, rows: DataFrame) -> None:
        """Create the table if it does not exist, then upsert `rows`."""
        spark = rows.sparkSession
        table = f"{self.name}.{layout.name}"
        spark.sql(self.table_statement(layout))
        utc_columns = {
            name: _as_utc(name)
            for name, dtype in rows.dtypes
            if dtype == "timestamp_ntz"
        }
        rows.withColumns(utc_columns).select(
            spark.table(table).columns
        ).write.insertInto(table)

    def read(self, spark: SparkSession, layout: Layout) -> DataFrame:
        return spark.table(f"{self.name}.{layout.name}").select(*layout.columns)


def _as_utc(column: str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since the database stores instants."""
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
