"""Ad hoc SQL queries against the relational database schema."""

import re
from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.text import full_name_null_as_empty
from reelshift.model import SOURCE_TABLES
from reelshift.sources import Source, SourceLike, open_source


def _category_links(tables: Source) -> DataFrame:
    links = tables["film"].select("film_id", F.explode("categories").alias("link"))
    return links.filter("link IS NOT NULL").select("film_id", "link.*")


def _staff_list(tables: Source) -> DataFrame:
    return tables["staff"].select(
        F.col("staff_id").alias("id"), full_name_null_as_empty().alias("name")
    )


_VIEWS: dict[str, Callable[[Source], DataFrame]] = {
    **{name: itemgetter(name) for name in SOURCE_TABLES},
    "customer": itemgetter("rental_customer"),
    "country": Source.countries,
    "category": lambda tables: _category_links(tables).drop("film_id").distinct(),
    "film_category": lambda tables: _category_links(tables).drop("name"),
    "staff_list": _staff_list,
}


def run_query(
    spark: SparkSession, source: SourceLike, *, sql: str = "SELECT * FROM staff_list"
) -> DataFrame:
    """Run a Spark SQL query against any source, including the migrated tables.

    In addition to the source tables, the query can reference the normalized tables derived from
    them: `customer`, `country`, `category`, `film_category` and the `staff_list` view. Only tables
    named in the query are opened, and no temporary views remain registered in the session.
    """
    tables = open_source(spark, source)
    tokens = set(re.findall(r"\w+", sql.lower()))
    view_dfs = {
        name: build_view(tables)
        for name, build_view in _VIEWS.items()
        if name in tokens
    }
    if not view_dfs:
        return spark.sql(sql)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in view_dfs)
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", **view_dfs)
