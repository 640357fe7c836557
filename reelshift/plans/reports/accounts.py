"""Revenue reconciliation reports that each sum to the same payment total."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.functions.text import full_name_null_as_empty
from reelshift.model import TARGET_TABLES
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.plans.migration.loader import Migration
from reelshift.plans.reports.business import revenue_per_staff, top_spenders
from reelshift.plans.reports.suite import write_report
from reelshift.session import run_concurrently
from reelshift.sources import Source, SourceLike, TargetLike, open_source


def account_for_money(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the number of `payments` and exact `revenue` per staff member and per customer.

    Each of the two reports includes an unattributed row for payments with a null or unmatched
    person ID, so both reconcile to the total of all payments.
    """
    tables = open_source(spark, source)
    by_staff = prepend_literals(
        _summarize_payments(tables, "staff", "staff_id"), report="staff"
    )
    by_customer = prepend_literals(
        _summarize_payments(tables, "rental_customer", "customer_id"), report="customer"
    )
    return union_by_name([by_staff, by_customer])


def migrate_then_report_money(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Run the migration, then return `account_for_money` computed from the target alone.

    The report is written to the target, along with `revenue_per_staff` and `top_spenders`.
    """
    migration = Migration(spark, source, target)
    migration.run(TARGET_TABLES)
    reports = account_for_money, revenue_per_staff, top_spenders
    return run_concurrently(
        spark, [partial(write_report, migration.target, r) for r in reports]
    )[0]


def _summarize_payments(tables: Source, table_name: str, join_key: str) -> DataFrame:
    people_df = tables.require(
        table_name, [join_key, "store_id", "first_name", "last_name"]
    )
    totals_df = (
        tables.require("payment", [join_key, "amount"])
        .groupBy(join_key)
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    )
    person_columns = (
        F.col(join_key).alias("person_id"),
        "store_id",
        full_name_null_as_empty().alias("name"),
    )
    per_person_df = people_df.join(totals_df, join_key, "left").select(
        *person_columns, "payments", "revenue"
    )
    unmatched_df = totals_df.join(people_df, join_key, "left_anti").agg(
        F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")
    )
    return union_by_name([per_person_df, unmatched_df]).withColumns(
        {
            "payments": F.coalesce("payments", F.lit(0)),
            "revenue": total_or_zero("revenue"),
        }
    )
