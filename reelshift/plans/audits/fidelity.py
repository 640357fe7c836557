"""Migration data loss checks: id overflow, precision loss, flag conflicts and row mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import round_trip_float32
from reelshift.functions.text import active_code_label, active_flag_label
from reelshift.model import RENTAL, TOTAL_TYPE
from reelshift.operators.compare import compare_by_key
from reelshift.operators.profile import profile_columns
from reelshift.plans.maintenance.keyed_writes import apply_changes
from reelshift.plans.migration.loader import Migration
from reelshift.sources import SourceLike, TargetLike, open_source

LARGE_TABLES = ("rental", "payment", "inventory", "rental_customer", "address")


def profile_source_columns(
    spark: SparkSession, source: SourceLike, *, tables: tuple[str, ...] = LARGE_TABLES
) -> DataFrame:
    """Count the nulls and distinct values of every column, and the ids that overflow 32 bits."""
    source_tables = open_source(spark, source)
    return profile_columns({name: source_tables[name] for name in tables})


def money_float_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the revenue error per staff id caused by storing amounts as 32-bit floats."""
    payment = open_source(spark, source)["payment"].filter("amount IS NOT NULL")
    return (
        payment.withColumn("stored", round_trip_float32("amount"))
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").cast(TOTAL_TYPE).alias("exact_revenue"),
            F.sum("stored").cast(TOTAL_TYPE).alias("stored_revenue"),
            F.count_if(F.col("stored") != F.col("amount")).alias("damaged_payments"),
        )
        .withColumn(
            "drift", (F.col("stored_revenue") - F.col("exact_revenue")).cast(TOTAL_TYPE)
        )
    )


def active_flag_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find customers marked active by only one of their two active flags.

    The stored customer list uses the boolean flag (`list_notes`), while the status view uses
    the integer flag (`view_notes`).
    """
    customer = open_source(spark, source)["rental_customer"]
    return customer.select(
        "customer_id",
        "store_id",
        active_flag_label("activebool").alias("list_notes"),
        active_code_label("active").alias("view_notes"),
    ).filter("(list_notes = 'active') <> (view_notes <=> 'active')")


def reconcile_rentals(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """List the rentals that differ between source and target, with the mismatched columns.

    Both tables are always compared in full. If the target has no rentals loaded yet, a temporary
    target in scratch space is loaded, updated from the change log, and compared instead.
    """
    migration = Migration(spark, source, target)
    if not migration.target.table(RENTAL).is_loaded:
        migration = Migration(spark, migration.source)
        apply_changes(migration, RENTAL)
    source_rentals = migration.source.require("rental", RENTAL.columns)
    comparison = compare_by_key(source_rentals, migration.current(RENTAL), RENTAL.key)
    return comparison.filter("status <> 'equal'")
