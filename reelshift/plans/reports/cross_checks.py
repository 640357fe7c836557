"""Business reports recomputed from the source to validate a migration independently.

These mirror the queries an analyst would run on the relational database, and differ intentionally:
they group people by name, leave revenue null when there are no payments, and never read a
materialized summary. `reconcile_reports` lists the resulting discrepancies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.functions.text import active_code_label, full_name_null_as_empty
from reelshift.model import TOTAL_TYPE
from reelshift.operators.compare import compare_multisets
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.operators.ranking import desc_with_tiebreakers, top_k
from reelshift.operators.skew import lookup_join
from reelshift.plans import views
from reelshift.sources import Source, SourceLike, open_source


def inventory_film_count(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count inventory items with a non-null `film_id`."""
    return open_source(spark, source)["inventory"].agg(
        F.count("film_id").alias("copies")
    )


def top_actors_by_name(
    spark: SparkSession, source: SourceLike, *, k: int = 10
) -> DataFrame:
    """Return the top `k` actor names by distinct film count, merging actors with the same name."""
    counts = _films_per_actor_name(open_source(spark, source))
    return counts.orderBy(desc_with_tiebreakers("film_count", "name")).limit(k)


def revenue_per_staff_name(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return revenue per staff name, or null for names without payments."""
    return _sum_revenue(_staff_revenue(open_source(spark, source)), "name")


def top_renters_non_null(
    spark: SparkSession, source: SourceLike, *, k: int = 10
) -> DataFrame:
    """Return the top `k` customer IDs by rental count. Null customer IDs are not counted."""
    rental = open_source(spark, source)["rental"]
    counts = rental.groupBy("customer_id").agg(
        F.count("customer_id").alias("rental_count")
    )
    return counts.orderBy(desc_with_tiebreakers("rental_count", "customer_id")).limit(k)


def top_spenders_by_name(
    spark: SparkSession, source: SourceLike, *, k: int = 10
) -> DataFrame:
    """Return the top `k` spenders by store and name. Null totals sort first, as in the source."""
    totals = _sum_revenue(
        _customer_revenue(open_source(spark, source)), "name", "store_id"
    )
    return top_k(
        totals, k, [F.desc_nulls_first("revenue"), F.asc_nulls_last("store_id"), "name"]
    )


def top_films_live(
    spark: SparkSession, source: SourceLike, *, k: int = 10
) -> DataFrame:
    """Recompute the `k` most rented titles. Null titles are ranked as one group."""
    tables = open_source(spark, source)
    per_film = views.rentals_per_film(tables["rental"], tables["inventory"])
    counts = views.rentals_per_title(per_film, tables["film"])
    return counts.orderBy(desc_with_tiebreakers("rental_count", "title")).limit(k)


def top_categories_live(
    spark: SparkSession, source: SourceLike, *, k: int = 3
) -> DataFrame:
    """Recompute the `k` most rented categories. Null names are ranked as one group."""
    tables = open_source(spark, source)
    per_film = views.rentals_per_film(tables["rental"], tables["inventory"])
    counts = views.rentals_per_category(per_film, tables["film"]).toDF(
        "name", "rental_count"
    )
    return counts.orderBy(desc_with_tiebreakers("rental_count", "name")).limit(k)


def customer_status_view(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customers with their address, labelled active or inactive by the integer flag."""
    tables = open_source(spark, source)
    customer_locations = views.join_customer_location(
        tables["rental_customer"], tables["address"], tables["city"]
    )
    return customer_locations.select(
        F.col("customer_id").alias("id"),
        full_name_null_as_empty().alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        active_code_label("active").alias("notes"),
        F.col("store_id").alias("sid"),
    )


def reconcile_reports(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return rows that differ between the ID-based reports and their name-based cross-checks.

    Compares the full actor, staff and spender reports, with no top-k limit. `target_rows` counts a
    row's occurrences in the ID-based report, and `source_rows` counts them in the name-based one.
    """
    tables = open_source(spark, source)
    film_counts = (
        tables["film_actor"]
        .groupBy("actor_id")
        .agg(F.count_distinct("film_id").alias("films"))
    )
    actors = _select_with_name(tables["actor"], "actor_id").join(
        film_counts, "actor_id", "left"
    )
    staff = _staff_revenue(tables)
    customers = _customer_revenue(tables)

    def to_report_rows(report: str, df: DataFrame, measure: str, *by: str) -> DataFrame:
        return prepend_literals(
            df.select(*by, F.col(measure).cast(TOTAL_TYPE).alias("value")),
            report=report,
        )

    by_id = union_by_name(
        [
            to_report_rows("spenders", customers, "revenue", "name", "store_id"),
            to_report_rows("staff", staff, "revenue", "name"),
            to_report_rows("actors", actors, "films", "name"),
        ]
    ).withColumn("value", total_or_zero("value"))
    customers_by_name = _sum_revenue(customers, "name", "store_id")
    by_name = union_by_name(
        [
            to_report_rows(
                "spenders", customers_by_name, "revenue", "name", "store_id"
            ),
            to_report_rows("staff", _sum_revenue(staff, "name"), "revenue", "name"),
            to_report_rows(
                "actors", _films_per_actor_name(tables), "film_count", "name"
            ),
        ]
    )
    return compare_multisets(source=by_name, target=by_id)


def _select_with_name(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, full_name_null_as_empty().alias("name"))


def _staff_revenue(tables: Source) -> DataFrame:
    return views.with_revenue(
        _select_with_name(tables["staff"], "staff_id"), tables["payment"], "staff_id"
    )


def _customer_revenue(tables: Source) -> DataFrame:
    customers = _select_with_name(tables["rental_customer"], "customer_id", "store_id")
    return views.with_revenue(customers, tables["payment"], "customer_id")


def _sum_revenue(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))


def _films_per_actor_name(tables: Source) -> DataFrame:
    actors = _select_with_name(tables["actor"], "actor_id")
    film_actor = tables["film_actor"].select("actor_id", "film_id")
    joined_df = lookup_join(
        film_actor.distinct(), actors, "actor_id", skew_of=film_actor
    )
    # The union adds a null film_id row per actor, so actors without films appear with a count of 0.
    film_count = F.count_distinct("film_id").alias("film_count")
    return union_by_name([joined_df, actors]).groupBy("name").agg(film_count)
