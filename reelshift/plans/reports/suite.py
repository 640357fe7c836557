"""All nine business reports in one job, computed from the target."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelshift import model
from reelshift.operators.frames import union_by_name
from reelshift.operators.ranking import number_rows
from reelshift.plans.migration.loader import Migration
from reelshift.plans.reports import business
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, Target, TargetLike

_INPUT_TABLES = (
    model.RENTAL,
    model.PAYMENT_LEDGER,
    model.INVENTORY,
    model.FILM_ACTOR,
    model.ACTOR,
    model.STAFF,
    model.CUSTOMER,
    model.CUSTOMER_LIST,
    *model.SUMMARY_TABLES,
)
_DERIVED_TABLE_REPORTS = (
    business.top_films,
    business.top_categories,
    business.customer_preview,
)


class _Section(NamedTuple):
    """A report's overview heading and the SQL expressions for its item, value and sort order."""

    heading: str
    item: str
    value: str
    order: str = "position"


_SECTIONS = {
    business.inventory_total: _Section("copies", "'all'", "copies", order="1"),
    business.films_per_store: _Section(
        "store_films", "store_id", "film_count", order="store_id"
    ),
    business.top_actors: _Section("top_actors", "actor_id", "film_count"),
    business.revenue_per_staff: _Section(
        "staff_revenue", "staff_id", "revenue", order="staff_id"
    ),
    business.top_renters: _Section("top_renters", "customer_id", "rental_count"),
    business.top_spenders: _Section("top_spenders", "customer_id", "revenue"),
    business.top_films: _Section("top_films", "title", "rental_count"),
    business.top_categories: _Section(
        "top_categories", "category_name", "rental_count"
    ),
    business.customer_preview: _Section("customers", "id", "NULL", order="id"),
}


def write_report(target: Target, report: Callable[..., DataFrame]) -> DataFrame:
    """Compute a business report from the target and save it there as `report_<name>`."""
    kwargs = {"target": target} if report in _DERIVED_TABLE_REPORTS else {}
    return target.save(
        f"report_{report.__name__}", report(target.spark, target, **kwargs)
    )


def write_reports(migration: Migration) -> list[DataFrame]:
    """Load any input tables missing from the target, then write all nine reports."""
    migration.load_missing(_INPUT_TABLES)
    write_actions = [
        partial(write_report, migration.target, report) for report in _SECTIONS
    ]
    return run_concurrently(migration.spark, write_actions)


def report_suite(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Run the nine business reports on the migrated tables and save each to its own table.

    Returns a combined overview with each row's `report`, `position` within that report, `item` and
    `value`. Amounts come from the payment ledger, so sums are exact. A target loaded by
    `migrate_all` has all required inputs and can be passed as the source.
    """
    if target is None and isinstance(source, Target):
        target = source
    report_dfs = write_reports(Migration(spark, source, target))
    overview_df = union_by_name(
        report_df.selectExpr(
            f"'{section.heading}' AS report",
            f"CAST({section.item} AS string) AS item",
            f"CAST({section.value} AS {model.TOTAL_TYPE}) AS value",
            f"CAST({section.order} AS bigint) AS place",
        )
        for report_df, section in zip(report_dfs, _SECTIONS.values())
    )
    numbered_df = number_rows(
        overview_df, [overview_df["place"].asc_nulls_last()], by=["report"]
    )
    return numbered_df.select("report", "position", "item", "value")
