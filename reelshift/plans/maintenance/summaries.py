"""Keep the stored rental summaries consistent with their base tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import (
    FILM,
    INVENTORY,
    RENTAL,
    SUMMARY_TABLES,
    TITLE_COUNTS,
    Layout,
)
from reelshift.operators.changes import DELETED
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.plans import views
from reelshift.plans.maintenance.purge import (
    FILM_CASCADE_TABLES,
    SHORT_FILM_MINUTES,
    is_short_film,
)
from reelshift.plans.migration.extracts import build_rental_summary
from reelshift.plans.migration.loader import Migration
from reelshift.scratch import materialize
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.change_log import compact_to_rows, read_change_log


def refresh_summaries_after_purge(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Recompute the title and category summaries for the films that remain after the purge.

    The tables are fully overwritten because an upsert would leave stale keys. Short films are
    excluded even if they have not been purged yet. Returns each name with its `stored_count`,
    its `fresh_count` and a `status` of `removed`, `changed` or `unchanged`.
    """
    migration = Migration(spark, source, target)

    def count_retained_film_rentals() -> DataFrame:
        per_film = views.rentals_per_film(
            migration.current(RENTAL), migration.current(INVENTORY)
        )
        retained_films = migration.current(FILM).filter(~is_short_film(minutes))
        return materialize(per_film.join(retained_films, "film_id", "left_semi"))

    load_missing_summaries = partial(migration.load_missing, SUMMARY_TABLES)
    per_film, _ = run_concurrently(
        spark, [count_retained_film_rentals, load_missing_summaries]
    )

    def refresh_summary(layout: Layout) -> DataFrame:
        table = migration.target.table(layout)
        stored_counts = table.read().toDF("name", "stored_count")
        table.replace(build_rental_summary(migration.source, layout, per_film))
        joined = stored_counts.join(
            table.read().toDF("name", "fresh_count"), "name", "full"
        ).fillna(0)
        return prepend_literals(
            joined, summary="title" if layout is TITLE_COUNTS else "category"
        )

    fresh_count = F.col("fresh_count")
    status = (
        F.when(fresh_count == 0, "removed")
        .when(fresh_count == F.col("stored_count"), "unchanged")
        .otherwise("changed")
    )
    refreshed = run_concurrently(
        spark, [partial(refresh_summary, layout) for layout in SUMMARY_TABLES]
    )
    return union_by_name(refreshed).withColumn("status", status)


def maintain_title_counts(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Apply rental changes from the change log and incrementally update the title summary.

    A changed rental decrements the count of its old title and increments that of its new one. The
    rental table is also updated, so replaying a batch is idempotent. The summary records the base
    table versions it reflects. If those are stale, for example after a crash between the two
    writes, it is fully recomputed first.

    Returns each title with its `old_count` and current `rental_count`, either of which may be 0.
    """
    migration = Migration(spark, source, target)
    rental_table = migration.loaded(RENTAL)
    counts_table = migration.target.table(TITLE_COUNTS)
    film, inventory, old_rentals = map(migration.current, FILM_CASCADE_TABLES)

    def get_base_versions() -> dict:
        return {
            layout.name: migration.target.table(layout).version
            for layout in FILM_CASCADE_TABLES
        }

    def aggregate_by_title(inventory_rentals: DataFrame) -> DataFrame:
        per_film = views.sum_inventory_rentals(inventory_rentals, inventory, "film_id")
        return views.rentals_per_title(per_film, film.filter("title IS NOT NULL"))

    if counts_table.note != get_base_versions():
        counts_table.replace(
            aggregate_by_title(views.count_rentals_by(old_rentals, "inventory_id")),
            get_base_versions(),
        )
    old_counts = counts_table.read().toDF("title", "old_count")

    log = read_change_log(migration.source, RENTAL.columns)
    changes = rental_table.upsert(compact_to_rows(log, RENTAL, "put", "delete"))
    decrements = prepend_literals(
        old_rentals.join(changes, "rental_id", "left_semi"), rental_count=-1
    )
    increments = prepend_literals(changes.filter(~F.col(DELETED)), rental_count=1)
    new_counts = (
        aggregate_by_title(
            views.sum_rental_counts(
                union_by_name([decrements, increments]), "inventory_id"
            )
        )
        .filter("rental_count <> 0")
        .join(old_counts, "title", "left")
        .selectExpr("title", "coalesce(old_count, 0) + rental_count AS rental_count")
    )
    counts_table.upsert(
        new_counts.withColumn(DELETED, F.col("rental_count") == 0), get_base_versions()
    )
    return old_counts.join(counts_table.read(), "title", "full").fillna(0)
