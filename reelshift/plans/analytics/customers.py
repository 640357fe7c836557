"""Customer rental history, overdue rentals and revenue by location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.operators.frames import prepend_literals, single_row, union_by_name
from reelshift.operators.ranking import number_within_groups
from reelshift.operators.skew import lookup_join, lookup_join_many
from reelshift.plans import views
from reelshift.scratch import materialize
from reelshift.sources import SourceLike, TargetLike, open_source, open_target


def rentals_by_customer(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Write each customer's full rental history, newest first, with store and title.

    The table is keyed and sorted by customer and `position`, so reading one customer skips nearly
    all other data. Numbering of large histories is distributed across tasks. Source rentals are
    read at most twice: once to detect hot inventory ids and once for the join.
    """
    tables = open_source(spark, source)
    rentals = (
        tables["rental"]
        .filter("customer_id IS NOT NULL")
        .select("customer_id", "rental_id", "rental_date", "inventory_id")
    )
    inventory = views.with_film(
        tables["inventory"], tables["film"].select("film_id", "title"), "left"
    )
    lookup = inventory.select(
        "inventory_id", F.struct("store_id", "film_id", "title").alias("copy")
    )
    joined = lookup_join_many(rentals, "rental_id", [materialize(lookup)])
    enriched = materialize(
        joined.select("customer_id", "rental_id", "rental_date", "copy.*")
    )
    newest_first = [F.desc_nulls_last("rental_date"), F.desc("rental_id")]
    history = number_within_groups(enriched, ["customer_id"], newest_first).select(
        "customer_id",
        "position",
        "rental_id",
        "rental_date",
        "store_id",
        "film_id",
        "title",
    )
    key = ["customer_id", "position"]
    return open_target(spark, target).save("rentals_by_customer", history, key)


def overdue_rentals(
    spark: SparkSession, source: SourceLike, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return rentals that were due before `as_of` and still unreturned at the start of that day.

    The due date is the rental date plus the film's `rental_duration` in days. Each row includes the
    customer, store, title, `due_date` and `days_overdue`.
    """
    tables = open_source(spark, source)
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    open_rentals = (
        tables["rental"]
        .filter(
            f"return_date IS NULL OR return_date >= CAST({as_of_sql} AS timestamp_ntz)"
        )
        .select("rental_id", "inventory_id", "customer_id", "rental_date")
    )
    films = tables["film"].select("film_id", "title", "rental_duration")
    days_overdue = f"bigint(datediff({as_of_sql}, date(rental_date))) - rental_duration"
    return (
        lookup_join(
            open_rentals, views.with_film(tables["inventory"], films), "inventory_id"
        )
        .filter(f"rental_duration >= 0 AND {days_overdue} > 0")
        .selectExpr(
            "rental_id",
            "customer_id",
            "store_id",
            "title",
            "date_add(date(rental_date), rental_duration) AS due_date",
            f"{days_overdue} AS days_overdue",
        )
    )


def revenue_by_place(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up customer counts and revenue at each `level`: `city`, `country` and `total`.

    Only customers whose address resolves to a country are included, so each level sums to the next.
    """
    tables = open_source(spark, source)

    def sum_metrics(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(
            F.sum("customers").alias("customers"),
            total_or_zero(F.sum("revenue")).alias("revenue"),
        )

    customers = views.with_revenue(
        tables["rental_customer"], tables["payment"], "customer_id"
    )
    per_address = sum_metrics(prepend_literals(customers, customers=1), "address_id")
    per_city = sum_metrics(per_address.join(tables["address"], "address_id"), "city_id")
    levels = (
        per_city.join(tables["city"].filter("country IS NOT NULL"), "city_id")
        .withColumn("level", F.explode(F.lit(["city", "country", "total"])))
        .selectExpr(
            "level",
            "if(level <> 'total', country, NULL) AS country",
            "if(level = 'city', city_id, NULL) AS city_id",
            "if(level = 'city', city, NULL) AS city",
            "customers",
            "revenue",
        )
    )
    zero_total = single_row(spark, level="total", customers=0)
    return sum_metrics(
        union_by_name([levels, zero_total]), "level", "country", "city_id", "city"
    )
