"""Source backed by the live rental database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.model import SOURCE_TABLES
from reelshift.operators.frames import filter_not_null
from reelshift.sources.base import Source
from reelshift.sources.jdbc import Database


def database_table_name(table: str) -> str:
    """Map a source table name to its name in the database."""
    return "customer" if table == "rental_customer" else table


class DatabaseSource(Source):
    """Maps the normalized database schema to the source tables.

    The database stores `country`, `category` and the junction table `film_category` separately.
    They are denormalized into `city` and `film` only when a job needs them.
    """

    def __init__(self, database: Database):
        self._database = database
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        df = self._own_columns(table)
        if table == "city":
            return df.join(self.country_names(), "country_id", "left")
        if table == "film":
            return df.join(self._category_lists(), "film_id", "left")
        return df

    def require(self, table: str, columns: Iterable[str]) -> DataFrame:
        columns = list(columns)
        base_df = self._own_columns(table)
        if set(columns) <= set(base_df.columns):
            return base_df.select(columns)
        return super().require(table, columns)

    def country_names(self) -> DataFrame:
        """Return all countries, including those without a city."""
        countries = self._scan("country", "country_id")
        return filter_not_null(
            countries.selectExpr("bigint(country_id) AS country_id", "country")
        )

    def _category_lists(self) -> DataFrame:
        categories = self._scan("category", "category_id").select("category_id", "name")
        category_struct = F.struct(
            F.col("category_id").cast("bigint").alias("category_id"), "name"
        )
        return (
            self._scan("film_category", "film_id")
            .join(categories, "category_id")
            .groupBy(F.col("film_id").cast("bigint").alias("film_id"))
            .agg(F.sort_array(F.collect_list(category_struct)).alias("categories"))
        )

    def _own_columns(self, table: str) -> DataFrame:
        layout = SOURCE_TABLES[table]
        df = self._scan(database_table_name(table), layout.key[0])
        available = [column for column in layout.columns if column in df.columns]
        return df.select(
            [F.col(column).cast(layout.columns[column]) for column in available]
        )

    def _scan(self, table: str, key: str) -> DataFrame:
        if table not in self._scans:
            self._scans[table] = self._database.scan(table, key)
        return self._scans[table]
