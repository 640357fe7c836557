"""Source data quality issues that a migration would carry over or silently merge."""

from pyspark.sql import DataFrame, SparkSession

from reelshift.model import SOURCE_TABLES
from reelshift.operators.frames import build_table_report, filter_not_null
from reelshift.operators.keys import audit_key, find_duplicates
from reelshift.operators.ranking import with_preceding_max
from reelshift.sources import SourceLike, open_source


def check_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check that each source table's key is non-null and unique, as keyed loads assume.

    Returns the `row_count`, the rows with `null_keys`, the `repeated_keys`, and the `surplus_rows`
    beyond the first of each key. Duplicates are valid only in `film_actor` and the change log.
    """
    tables = open_source(spark, source)
    return build_table_report(
        *(
            (name, audit_key(tables[name], layout.key))
            for name, layout in SOURCE_TABLES.items()
        )
    )


def find_double_bookings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find duplicate rentals with the same copy, customer and rental timestamp.

    Returns all but the first rental in each group, with the first rental's id as `first_id`.
    """
    rental = open_source(spark, source)["rental"]
    return find_duplicates(
        rental, "rental_id", ["inventory_id", "customer_id", "rental_date"]
    )


def find_double_charges(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find duplicate payments with the same customer, amount and payment timestamp.

    Returns all but the first payment in each group, with the first payment's id as `first_id`.
    """
    payment = open_source(spark, source)["payment"]
    return find_duplicates(
        payment, "payment_id", ["customer_id", "amount", "payment_date"]
    )


def find_overlapping_loans(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find rentals that started before an earlier rental of the same copy was returned.

    The conflicting rental is reported as `previous_rental_id`, with its return date. It is the
    immediately preceding rental if that overlaps or was never returned, and otherwise the earlier
    rental with the latest return date. A missing return date therefore flags only the next rental,
    and frequently rented copies cause no pairwise row explosion.
    """
    columns = ["rental_id", "inventory_id", "rental_date"]
    rental = open_source(spark, source).require("rental", [*columns, "return_date"])
    loans = filter_not_null(rental, "inventory_id", "rental_date").selectExpr(
        *columns,
        "struct(rental_date, rental_id, struct(return_date, rental_id) AS loan) AS start",
        "struct(return_date, rental_id) AS loan",
    )
    overlaps_previous = "coalesce(earlier_start.loan.return_date > rental_date, true)"
    return (
        with_preceding_max(
            loans, ["inventory_id"], ["rental_date", "rental_id"], ["start", "loan"]
        )
        .filter("earlier_loan IS NOT NULL")
        .filter(f"{overlaps_previous} OR earlier_loan.return_date > rental_date")
        .selectExpr(
            *columns,
            f"if({overlaps_previous}, earlier_start.loan, earlier_loan) AS out",
        )
        .selectExpr(
            *columns,
            "out.rental_id AS previous_rental_id",
            "out.return_date AS previous_return_date",
        )
    )
