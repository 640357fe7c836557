"""Store performance and inventory metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.operators.changes import latest_per_key
from reelshift.operators.ranking import desc_with_tiebreakers, top_k_per_group
from reelshift.plans import views
from reelshift.sources import SourceLike, open_source


def store_scorecard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize inventory, staff, customers, rentals and revenue for each store.

    Rentals are attributed to the store that owns the copy, and payments to the store of the staff
    member who processed them. Metrics are aggregated per store before joining to avoid fan-out.
    """
    tables = open_source(spark, source)
    rentals_per_copy = views.count_rentals_by(tables["rental"], "inventory_id")
    inventory_metrics = (
        tables["inventory"]
        .join(rentals_per_copy, "inventory_id", "left")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("film_id").alias("films"),
            F.sum("rental_count").alias("rentals"),
        )
    )
    staff_metrics = (
        views.with_revenue(tables["staff"], tables["payment"], "staff_id")
        .groupBy("store_id")
        .agg(F.count("*").alias("staff_count"), F.sum("revenue").alias("revenue"))
    )
    customer_metrics = (
        tables["rental_customer"]
        .groupBy("store_id")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("activebool").alias("active_customers"),
        )
    )
    scorecard = tables["store"].select("store_id")
    for metrics in (inventory_metrics, staff_metrics, customer_metrics):
        scorecard = scorecard.join(metrics, "store_id", "left")
    count_columns = [
        "copies",
        "films",
        "staff_count",
        "customers",
        "active_customers",
        "rentals",
    ]
    return scorecard.fillna(0, count_columns).select(
        "store_id", *count_columns, total_or_zero("revenue").alias("revenue")
    )


def copies_on_shelf(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each store's available, on-loan and never-rented copies.

    A copy is on loan if its latest rental has no return date; a null rental date sorts as the
    earliest. `films_on_shelf` is the number of distinct films among the available copies.
    """
    tables = open_source(spark, source)
    rentals = tables["rental"].selectExpr(
        "inventory_id", "rental_date", "rental_id", "return_date IS NULL AS is_out"
    )
    latest_rentals = latest_per_key(
        rentals, ["inventory_id"], ["rental_date", "rental_id"]
    )
    is_on_loan = F.col("is_out").eqNullSafe(True)
    return (
        tables["inventory"]
        .join(latest_rentals, "inventory_id", "left")
        .groupBy("store_id")
        .agg(
            F.count_if(is_on_loan).alias("on_loan"),
            F.count_if(~is_on_loan).alias("on_shelf"),
            F.count_if(F.col("is_out").isNull()).alias("never_rented"),
            F.count_distinct(F.when(~is_on_loan, F.col("film_id"))).alias(
                "films_on_shelf"
            ),
        )
    )


def top_titles_per_store(
    spark: SparkSession, source: SourceLike, *, k: int = 10
) -> DataFrame:
    """Return the `k` most rented titles per store, attributing rentals to the copy's store.

    Rentals are pre-aggregated to one row per store and film before joining to the titles.
    """
    tables = open_source(spark, source)
    inventory = tables["inventory"].filter("store_id IS NOT NULL")
    rentals_per_copy = views.count_rentals_by(tables["rental"], "inventory_id")
    rentals_per_film = views.sum_inventory_rentals(
        rentals_per_copy, inventory, "store_id", "film_id"
    )
    titles = tables["film"].filter("title IS NOT NULL").select("film_id", "title")
    counts = views.sum_rental_counts(
        rentals_per_film.join(titles, "film_id"), "store_id", "title"
    )
    top_titles = top_k_per_group(
        counts, k, ["store_id"], desc_with_tiebreakers("rental_count", "title")
    )
    return top_titles.select("store_id", "position", "title", "rental_count")
