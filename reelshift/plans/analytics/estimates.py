"""Approximate reports that shuffle a small sketch per group instead of the underlying rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.functions.times import format_month
from reelshift.operators.sketches import estimate_distinct_count, frequent_values
from reelshift.operators.skew import lookup_join
from reelshift.plans import views
from reelshift.sources import SourceLike, open_source


def approx_films_per_store(
    spark: SparkSession, source: SourceLike, *, precision: int = 15
) -> DataFrame:
    """Return each store's exact number of `copies` and approximate distinct film count.

    The sketch has `2**precision` registers; the default gives a standard error of 0.6%, which keeps
    the total error small even when one store holds all the inventory.
    """
    return (
        open_source(spark, source)["inventory"]
        .groupBy("store_id")
        .agg(
            F.count("*").alias("copies"),
            F.hll_sketch_agg("film_id", precision).alias("films"),
        )
        .select(
            "store_id",
            "copies",
            estimate_distinct_count("films").alias("film_estimate"),
        )
    )


def approx_frequent_renters(
    spark: SparkSession,
    source: SourceLike,
    *,
    share: float = 0.0025,
    error: float = 0.0004
) -> DataFrame:
    """Find customers accounting for roughly `share` or more of the rentals with a customer id.

    Estimates are off by at most `error` times the total, so customers above `share + error` are
    always reported and those below `share - error` never are.
    """
    heavy_hitters = frequent_values(
        open_source(spark, source)["rental"], "customer_id", share, error
    )
    return heavy_hitters.toDF("customer_id", "rental_estimate", "total_rentals")


def approx_spend_quantiles(
    spark: SparkSession, source: SourceLike, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of customer spend for each store.

    Each value is an actual customer's spend, with a relative rank error of at most `rank_error`.
    """
    tables = open_source(spark, source)
    customers = views.with_revenue(
        tables["rental_customer"], tables["payment"], "customer_id"
    )
    quantiles = F.percentile_approx(
        total_or_zero("revenue"), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        customers.groupBy("store_id")
        .agg(F.count("*").alias("customers"), quantiles.alias("spends"))
        .selectExpr(
            "store_id",
            "customers",
            "spends[0] AS p50",
            "spends[1] AS p90",
            "spends[2] AS p99",
        )
    )


def approx_viewers_per_category(
    spark: SparkSession, source: SourceLike, *, precision: int = 14
) -> DataFrame:
    """Estimate the distinct customers who rented each category, per month and over `all` time.

    The all-time estimate merges the monthly sketches with the sketch of undated rentals, so rentals
    are read only once. The default `precision` gives a standard error of 0.8%.
    """
    tables = open_source(spark, source)
    categories = F.array_distinct(F.array_compact("categories.name")).alias("names")
    inventory = views.with_film(
        tables["inventory"], tables["film"].select("film_id", categories)
    )
    rentals = tables["rental"].filter("customer_id IS NOT NULL")
    monthly_sketches = (
        lookup_join(rentals, inventory, "inventory_id")
        .withColumn("category_name", F.explode("names"))
        .groupBy(
            "category_name",
            F.trunc(F.col("rental_date").cast("date"), "MM").alias("month"),
        )
        .agg(F.hll_sketch_agg("customer_id", precision).alias("viewers"))
    )
    periods = F.array_compact(F.array(format_month("month"), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("category_name", "period")
        .agg(F.hll_union_agg("viewers").alias("viewers"))
        .select(
            "category_name",
            "period",
            estimate_distinct_count("viewers").alias("viewer_estimate"),
        )
    )
