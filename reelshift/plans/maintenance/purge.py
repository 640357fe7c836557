"""Delete films from the catalogue, cascading to their inventory and rentals.

Film-actor links, payments and stored summaries are not modified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import FILM, INVENTORY, RENTAL, Layout
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.operators.skew import lookup_join
from reelshift.plans.maintenance.cascade import Cascade
from reelshift.plans.migration.loader import Migration
from reelshift.plans.views import count_rentals_by
from reelshift.sources import SourceLike, TargetLike, open_source
from reelshift.sources.change_log import changed_keys, read_change_log

SHORT_FILM_MINUTES = 60
FILM_CASCADE_TABLES = (FILM, INVENTORY, RENTAL)

_ID_BLOCK_BITS = 16


def is_short_film(minutes: int) -> Column:
    """Return whether a film is shorter than `minutes`. A null length evaluates to false."""
    return F.col("length").isNotNull() & (F.col("length") < minutes)


def build_short_film_purge(
    migration: Migration,
    minutes: int = SHORT_FILM_MINUTES,
    chain: Sequence[Layout] = FILM_CASCADE_TABLES,
) -> Cascade:
    """Build the cascade delete for short films without running it."""
    cause = F.when(is_short_film(minutes), F.col("film_id"))
    name = "purge" if chain[1:] else "catalogue_purge"
    return Cascade(migration, name, chain, lambda film: film.withColumn("cause", cause))


def purge_short_films(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Delete short films with their inventory and rentals, and verify that none remain.

    Returns one row per deleted row: its table, its key as `row_id`, and the `film_id` that caused
    the delete. Rerunning after a failure resumes the same purge.
    """
    purge = build_short_film_purge(Migration(spark, source, target), minutes).run()
    return union_by_name(
        prepend_literals(
            purge.deleted(layout)
            .select(*layout.key, "cause")
            .toDF("row_id", "film_id"),
            table_name=layout.name,
        )
        for layout in FILM_CASCADE_TABLES
    )


def finish_purge(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Complete a short film purge and reconcile the row and orphan counts of each table."""
    return (
        build_short_film_purge(Migration(spark, source, target), minutes)
        .run()
        .balance()
    )


def restore_purged_films(
    spark: SparkSession, source: SourceLike, target: TargetLike
) -> DataFrame:
    """Roll back the latest purge, even an interrupted one, from its saved deleted rows.

    Returns the output of `purge_short_films` with a `restored` flag. A key that has since been
    written with different values keeps them and is not restored. The job is idempotent.
    """
    migration = Migration(spark, source, target)
    purge = build_short_film_purge(migration)

    def get_restore_status(layout: Layout) -> DataFrame:
        values = F.struct(*layout.values)
        deleted = purge.deleted(layout).select(
            *layout.key, "cause", values.alias("then")
        )
        current = migration.current(layout).select(*layout.key, values.alias("now"))
        joined = deleted.join(current, list(layout.key), "left")
        compared = joined.select(
            *layout.key, "cause", F.col("then").eqNullSafe(F.col("now"))
        )
        return prepend_literals(
            compared.toDF("row_id", "film_id", "restored"), table_name=layout.name
        )

    return union_by_name(map(get_restore_status, purge.undo()))


def delete_short_films(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Delete short films without cascading and return the remaining films.

    The target `film` table is rewritten with all its columns, and deleted films are saved to
    `catalogue_purge_deleted_film`. Only the returned DataFrame is projected to id, title and length.
    """
    migration = Migration(spark, source, target)
    build_short_film_purge(migration, minutes, chain=[FILM]).run()
    return migration.current(FILM).select("film_id", "title", "length")


def withdraw_films(migration: Migration, film_ids: DataFrame) -> Cascade:
    """Delete films by key, cascading to their inventory and rentals. Unknown keys are ignored."""
    delete_keys = (
        film_ids.select("film_id").distinct().withColumn("cause", F.col("film_id"))
    )
    return Cascade(
        migration,
        "withdrawal",
        FILM_CASCADE_TABLES,
        lambda film: film.join(delete_keys, "film_id", "left"),
    ).run()


def cascade_film_deletes(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Cascade the change log's film deletes and return the remaining rentals."""
    migration = Migration(spark, source, target)
    withdraw_films(
        migration,
        changed_keys(read_change_log(migration.source, FILM.key), FILM, "delete"),
    )
    return migration.current(RENTAL)


def purge_manifest(
    spark: SparkSession, source: SourceLike, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """List each short film with the inventory ids and number of rentals a purge would delete.

    Each film's inventory ids form a single array. To mitigate skew, they are first collected and
    sorted in blocks by id range, so the task for a film with many ids only has to concatenate
    sorted blocks. `purge_short_films` records one row per inventory item instead, so it is not
    limited by array size.
    """
    tables = open_source(spark, source)
    films = (
        tables["film"]
        .filter(is_short_film(minutes))
        .select("film_id", "title", "length")
    )
    inventory = lookup_join(
        tables["inventory"].select("inventory_id", "film_id"),
        films,
        "film_id",
        "left_semi",
    ).join(count_rentals_by(tables["rental"], "inventory_id"), "inventory_id", "left")
    total_rentals = F.sum("rental_count").alias("rental_count")
    per_film = (
        inventory.groupBy("film_id", F.shiftright("inventory_id", _ID_BLOCK_BITS))
        .agg(F.sort_array(F.collect_list("inventory_id")).alias("block"), total_rentals)
        .groupBy("film_id")
        .agg(
            F.flatten(F.sort_array(F.collect_list("block"))).alias("inventory_ids"),
            total_rentals,
        )
    )
    return films.join(per_film, "film_id", "left").selectExpr(
        *films.columns,
        "coalesce(inventory_ids, array()) AS inventory_ids",
        "coalesce(rental_count, 0) AS rental_count",
    )
