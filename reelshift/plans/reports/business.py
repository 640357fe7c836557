"""The nine business reports.

People are grouped by ID, so those with the same name stay separate. Revenue is 0 for anyone without
payments. Ties are broken by ascending ID or name, which makes every ranking deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import format_money, total_or_zero
from reelshift.functions.text import full_name_null_as_empty
from reelshift.model import (
    CATEGORY_COUNTS,
    CUSTOMER_LIST,
    LIVE_CATEGORY_COUNTS,
    TITLE_COUNTS,
)
from reelshift.operators.frames import count_as
from reelshift.operators.ranking import desc_with_tiebreakers, top_k
from reelshift.plans.migration.loader import Migration
from reelshift.plans.views import count_rentals_by, with_revenue
from reelshift.sources import SourceLike, TargetLike, open_source


def inventory_total(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count inventory items across all stores, whether in stock or rented out."""
    return count_as(open_source(spark, source)["inventory"], "copies")


def films_per_store(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the distinct films in each store's inventory."""
    inventory = open_source(spark, source).require("inventory", ["store_id", "film_id"])
    return inventory.groupBy("store_id").agg(
        F.count_distinct("film_id").alias("film_count")
    )


def top_actors(spark: SparkSession, source: SourceLike, *, k: int = 10) -> DataFrame:
    """Return the top `k` actors by film count. IDs missing from `actor` have null names."""
    tables = open_source(spark, source)
    film_count = F.count_distinct("film_id").alias("film_count")
    counts = (
        tables.require("film_actor", ["actor_id", "film_id"])
        .groupBy("actor_id")
        .agg(film_count)
    )
    top_counts = top_k(counts, k, desc_with_tiebreakers("film_count", "actor_id"))
    # Both broadcast sides have at most k rows, so the actor table is scanned and never shuffled.
    actors = tables.require("actor", ["actor_id", "first_name", "last_name"])
    actor_names = actors.join(F.broadcast(top_counts), "actor_id", "left_semi")
    return (
        top_counts.join(F.broadcast(actor_names), "actor_id", "left")
        .select("position", "actor_id", "first_name", "last_name", "film_count")
        .orderBy("position")
    )


def revenue_per_staff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return revenue per staff member, net of refunds, as a number and as formatted text."""
    tables = open_source(spark, source)
    payments = tables.require("payment", ["staff_id", "amount"])
    return (
        with_revenue(tables.require("staff", ["staff_id"]), payments, "staff_id")
        .select("staff_id", total_or_zero("revenue").alias("revenue"))
        .withColumn("revenue_text", format_money("revenue"))
    )


def top_renters(spark: SparkSession, source: SourceLike, *, k: int = 10) -> DataFrame:
    """Return the top `k` customer IDs by rental count. Null IDs are ranked as one group."""
    rentals = open_source(spark, source).require("rental", ["customer_id"])
    counts = count_rentals_by(rentals, "customer_id")
    return top_k(counts, k, desc_with_tiebreakers("rental_count", "customer_id"))


def top_spenders(spark: SparkSession, source: SourceLike, *, k: int = 10) -> DataFrame:
    """Return the top `k` customers by total spend, with their name and home store."""
    tables = open_source(spark, source)
    customer_columns = ["customer_id", "first_name", "last_name", "store_id"]
    customers = tables.require("rental_customer", customer_columns)
    payments = tables.require("payment", ["customer_id", "amount"])
    customer_revenue = with_revenue(customers, payments, "customer_id").select(
        "customer_id",
        full_name_null_as_empty().alias("name"),
        "store_id",
        total_or_zero("revenue").alias("revenue"),
    )
    return top_k(customer_revenue, k, desc_with_tiebreakers("revenue", "customer_id"))


def top_films(
    spark: SparkSession, source: SourceLike, target: TargetLike = None, *, k: int = 10
) -> DataFrame:
    """Return the `k` most rented titles from the title summary, materializing it if needed."""
    summary = Migration(spark, source, target).loaded(TITLE_COUNTS).read()
    return top_k(summary, k, desc_with_tiebreakers("rental_count", "title"))


def top_categories(
    spark: SparkSession, source: SourceLike, target: TargetLike = None, *, k: int = 3
) -> DataFrame:
    """Return the `k` most rented categories from the category summary, materializing it if needed.

    If `stream_category_counts` maintains live counts in the target, those are read instead.
    """
    migration = Migration(spark, source, target)
    live_table = migration.target.table(LIVE_CATEGORY_COUNTS)
    summary = (
        live_table if live_table.is_loaded else migration.loaded(CATEGORY_COUNTS)
    ).read()
    return top_k(summary, k, desc_with_tiebreakers("rental_count", "category_name"))


def customer_preview(
    spark: SparkSession, source: SourceLike, target: TargetLike = None, *, k: int = 10
) -> DataFrame:
    """Return the first `k` customer list rows by ID, using the materialized list if available."""
    return (
        Migration(spark, source, target).current(CUSTOMER_LIST).orderBy("id").limit(k)
    )
