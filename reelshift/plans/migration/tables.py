"""Single-table migration jobs. Each upserts by key and returns the resulting target table."""

from pyspark.sql import DataFrame, SparkSession

from reelshift import model
from reelshift.plans.migration.loader import Migration
from reelshift.sources import SourceLike, TargetLike


def migrate_film(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy films without categories, using float prices and millisecond timestamps."""
    return Migration(spark, source, target).load(model.FILM).read()


def migrate_inventory(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy all inventory items, including those that reference a missing store or film."""
    return Migration(spark, source, target).load(model.INVENTORY).read()


def migrate_rental(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy rentals without their date columns."""
    return Migration(spark, source, target).load(model.RENTAL).read()


def migrate_film_actor(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy deduplicated film-actor pairs with a composite UUID key, rejecting negative IDs."""
    return Migration(spark, source, target).load(model.FILM_ACTOR).read()


def migrate_actor(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy actors with UUID keys, rejecting rows with a negative ID."""
    return Migration(spark, source, target).load(model.ACTOR).read()


def migrate_staff(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy staff with their credentials. Passwords never appear in query plans or logs."""
    return Migration(spark, source, target).load(model.STAFF).read()


def migrate_payment(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy payments without their dates, rounding each amount to the nearest 32-bit float."""
    return Migration(spark, source, target).load(model.PAYMENT).read()


def migrate_payment_ledger(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Load only the payment ledger, which holds exact amounts for target reports and audits."""
    return Migration(spark, source, target).load(model.PAYMENT_LEDGER).read()


def migrate_customer(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy customers, keeping the boolean active flag and dropping the integer one."""
    return Migration(spark, source, target).load(model.CUSTOMER).read()


def migrate_city(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy cities with the country ID but without the country name."""
    return Migration(spark, source, target).load(model.CITY).read()


def migrate_country(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Load the country table with one name per ID."""
    return Migration(spark, source, target).load(model.COUNTRY).read()


def migrate_address(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy addresses without their phone numbers."""
    return Migration(spark, source, target).load(model.ADDRESS).read()


def migrate_store(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy stores with their manager and address."""
    return Migration(spark, source, target).load(model.STORE).read()


def materialize_customer_list(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Materialize the denormalized customer list with name, address, city, country and status."""
    return Migration(spark, source, target).load(model.CUSTOMER_LIST).read()


def materialize_title_counts(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Materialize the rental count for each rented title."""
    return Migration(spark, source, target).load(model.TITLE_COUNTS).read()


def materialize_category_counts(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Materialize rental counts per category. A film counts toward each of its categories."""
    return Migration(spark, source, target).load(model.CATEGORY_COUNTS).read()
