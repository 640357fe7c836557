"""Joins and aggregations shared across jobs.

Rentals and payments are pre-aggregated by key before any join. This reduces the largest tables in
the scan stage and avoids skew: an inventory item or customer with a third of all rows reaches the
join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.functions.text import active_flag_label, full_name_or_null
from reelshift.model import CUSTOMER_LIST
from reelshift.operators.skew import lookup_join


def count_rentals_by(rental: DataFrame, column: str) -> DataFrame:
    """Return `rental_count` for each value of `column`, including null."""
    return rental.groupBy(column).agg(F.count("*").alias("rental_count"))


def sum_rental_counts(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("rental_count").alias("rental_count"))


def sum_inventory_rentals(
    per_item: DataFrame, inventory: DataFrame, *by: str
) -> DataFrame:
    """Sum per-item rental counts by inventory columns, dropping unmatched inventory IDs."""
    return sum_rental_counts(per_item.join(inventory, "inventory_id"), *by)


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return `rental_count` for each rented `film_id`, including IDs missing from `film`."""
    return sum_inventory_rentals(
        count_rentals_by(rental, "inventory_id"), inventory, "film_id"
    )


def rentals_per_title(per_film: DataFrame, film: DataFrame) -> DataFrame:
    """Sum rental counts across films with the same title. Null titles form one group."""
    return sum_rental_counts(per_film.join(film, "film_id"), "title")


def rentals_per_category(per_film: DataFrame, film: DataFrame) -> DataFrame:
    """Sum rentals by category name, once per film-category link. Null names form one group."""
    exploded_df = (
        per_film.join(film, "film_id")
        .select(F.explode("categories").alias("category"), "rental_count")
        .filter("category IS NOT NULL")
        .withColumn("category_name", F.col("category.name"))
    )
    return sum_rental_counts(exploded_df, "category_name")


def with_film(inventory: DataFrame, film: DataFrame, how: str = "inner") -> DataFrame:
    """Enrich inventory with the `film` columns, so rentals need only one join to reach both."""
    return lookup_join(inventory, film, "film_id", how)


def with_revenue(people_df: DataFrame, payment: DataFrame, join_key: str) -> DataFrame:
    """Add each staff member's or customer's exact payment total as `revenue`, or null if none."""
    totals_df = payment.groupBy(join_key).agg(F.sum("amount").alias("revenue"))
    return people_df.join(totals_df, join_key, "left")


def join_address_location(
    address: DataFrame, city: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `city` and `country` to addresses. Cities with a null country are treated as missing."""
    city_lookup = city.filter("country IS NOT NULL").select(
        "city_id", "city", "country"
    )
    return lookup_join(address, city_lookup, "city_id", how)


def join_customer_location(
    customer: DataFrame, address: DataFrame, city: DataFrame
) -> DataFrame:
    """Join customers to their address, city and country, dropping unmatched customers."""
    address = address.select("address_id", "address", "postal_code", "phone", "city_id")
    return lookup_join(customer, join_address_location(address, city), "address_id")


def select_customer_list(
    customer_locations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project customers and their locations to the customer list schema, plus `extra_columns`."""
    return customer_locations.withColumns(
        {
            "id": F.col("customer_id"),
            "name": full_name_or_null(),
            "notes": active_flag_label("activebool"),
            "sid": F.col("store_id"),
        }
    ).select(*CUSTOMER_LIST.columns, *extra_columns)
