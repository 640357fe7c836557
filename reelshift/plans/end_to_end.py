"""Entry point for the end-to-end migration, reporting and maintenance workflow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import ADDRESS, CITY, STAFF, STORE, TARGET_TABLES
from reelshift.operators.frames import count_as, build_table_report
from reelshift.plans.maintenance.passwords import rotate_staff_passwords
from reelshift.plans.maintenance.purge import (
    FILM_CASCADE_TABLES,
    SHORT_FILM_MINUTES,
    build_short_film_purge,
)
from reelshift.plans.maintenance.relocation import (
    NewStore,
    open_store,
    relocate_inventory,
)
from reelshift.plans.migration.loader import Migration
from reelshift.plans.reports.suite import write_reports
from reelshift.sources import SourceLike, TargetLike

_MAINTAINED_TABLES = (STAFF, CITY, ADDRESS, STORE, *FILM_CASCADE_TABLES)


def migrate_report_maintain(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    password_file: str | None = None,
    store: NewStore = NewStore(),
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Migrate, report, rotate passwords, move inventory to a new store, and purge short films.

    Reports are written before any maintenance. The relocation and purge are verified in the
    target, and the first failing stage aborts the run with its error. A restarted run resumes
    at that stage, or at an earlier one whose arguments have changed.

    Returns row counts for each maintained table: initially loaded, added, deleted, and remaining
    at the end of the run.
    """
    migration = Migration(spark, source, target)
    run = migration.target.run("workflow")

    def collect_row_counts() -> dict[str, int]:
        counts = (
            (table.name, count_as(migration.current(table), "rows"))
            for table in _MAINTAINED_TABLES
        )
        return dict(build_table_report(*counts).collect())

    def migrate() -> dict[str, int]:
        migration.run(TARGET_TABLES)
        return collect_row_counts()

    def generate_reports() -> None:
        write_reports(migration)

    def rotate_passwords() -> None:
        rotate_staff_passwords(
            spark, migration.source, migration.target, password_file=password_file
        )

    def move_inventory() -> dict[str, int]:
        open_store(migration, store)
        relocate_inventory(migration, store.store_id)
        return collect_row_counts()

    def purge() -> dict[str, int]:
        build_short_film_purge(migration, minutes).run()
        return collect_row_counts()

    loaded_counts = run.stage("migrating", migrate)
    run.stage("writing the reports", generate_reports)
    run.stage(
        f"setting passwords from {password_file or 'the change log'}", rotate_passwords
    )
    # Row counts peak after this stage: keys are only added until then and only deleted afterwards.
    peak_counts = run.stage(f"moving the stock to {store}", move_inventory)
    final_counts = run.stage(f"purging films shorter than {minutes} minutes", purge)
    run.finish()

    def build_summary_row(name: str) -> Column:
        metrics = {
            "rows_loaded": loaded_counts[name],
            "rows_added": peak_counts[name] - loaded_counts[name],
            "rows_deleted": peak_counts[name] - final_counts[name],
            "rows_final": final_counts[name],
        }
        counts = (
            F.lit(value).cast("bigint").alias(column)
            for column, value in metrics.items()
        )
        return F.struct(F.lit(name).alias("table_name"), *counts)

    summary_rows = F.array(
        *(build_summary_row(table.name) for table in _MAINTAINED_TABLES)
    )
    return spark.range(1, numPartitions=1).select(F.inline(summary_rows))
