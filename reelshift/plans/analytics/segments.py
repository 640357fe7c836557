"""Customer segmentation by rental activity and spend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.operators.clustering import nearest_centroid, refine_centroids
from reelshift.operators.ranking import number_rows
from reelshift.plans import views
from reelshift.scratch import materialize
from reelshift.sources import SourceLike, open_source

# Log-transform the features so that a few outliers do not each get their own segment.
_FEATURE_EXPRESSIONS = {
    "activity": "log1p(rental_count)",
    "spend": "log1p(greatest(double(revenue), 0))",
}


def segment_customers(
    spark: SparkSession, source: SourceLike, *, segments: int = 5
) -> DataFrame:
    """Assign each customer a `segment` based on rental count and revenue.

    Both features are log-transformed and scaled to equal variance. k-means is initialized from
    equal-sized revenue buckets, the usual heuristic, so its clusters are at least as compact as
    those buckets. Segments are numbered from least to most active.
    """
    tables = open_source(spark, source)
    features = (
        views.with_revenue(tables["rental_customer"], tables["payment"], "customer_id")
        .join(
            views.count_rentals_by(tables["rental"], "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id", "rental_count", total_or_zero("revenue").alias("revenue")
        )
        .fillna(0, ["rental_count"])
        .withColumns(
            {
                name: F.expr(expression)
                for name, expression in _FEATURE_EXPRESSIONS.items()
            }
        )
    )
    customers = number_rows(features, ["revenue", "customer_id"])
    row_count, *stddevs = customers.agg(
        F.count("*"), *map(F.stddev_pop, _FEATURE_EXPRESSIONS)
    ).first()
    points = customers.withColumns(
        {
            name: F.col(name) / (stddev or 1.0)
            for name, stddev in zip(_FEATURE_EXPRESSIONS, stddevs)
        }
    )

    bucket = _ntile_bucket(row_count, segments).alias("band")
    distinct_points = points.groupBy(*_FEATURE_EXPRESSIONS, bucket).agg(
        F.count("*").alias("weight")
    )
    centroids = refine_centroids(
        materialize(distinct_points), list(_FEATURE_EXPRESSIONS), F.col("band")
    )
    segment = nearest_centroid(list(_FEATURE_EXPRESSIONS), centroids)
    return points.select(
        "customer_id", "rental_count", "revenue", segment.alias("segment")
    )


def _ntile_bucket(row_count: int, num_buckets: int) -> Column:
    """Split positions 1 to `row_count` into equal buckets; earlier buckets take the remainder."""
    size, remainder = divmod(row_count, num_buckets)
    upper_bounds = [
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets + 1)
    ]
    return sum((F.col("position") > bound).cast("int") for bound in upper_bounds)
