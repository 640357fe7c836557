"""Referential integrity checks, needed because the target does not enforce foreign keys."""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import FILM, FOREIGN_KEYS, Layout, get_foreign_key
from reelshift.operators.frames import (
    count_as,
    prepend_literals,
    union_by_name,
    build_table_report,
    filter_not_null,
)
from reelshift.operators.keys import audit_foreign_keys, find_child_rows
from reelshift.operators.skew import lookup_join
from reelshift.plans.maintenance.purge import (
    FILM_CASCADE_TABLES,
    SHORT_FILM_MINUTES,
    is_short_film,
    build_short_film_purge,
)
from reelshift.plans.migration.loader import Migration
from reelshift.plans.views import with_film
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, TargetLike, open_source


def check_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each of the 16 foreign keys, count its rows, nulls, orphans and distinct missing keys."""
    tables = open_source(spark, source)
    names = {name for fk in FOREIGN_KEYS for name in (fk.child, fk.parent)}
    frames = {
        name: tables.countries() if name == "country" else tables[name]
        for name in names
    }
    return audit_foreign_keys(frames, FOREIGN_KEYS)


def check_orphan_rentals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find rentals that reference a nonexistent copy (`missing_copy`) or film (`missing_film`)."""
    tables = open_source(spark, source)
    films = prepend_literals(tables.require("film", ["film_id"]), has_film=True)
    inventory = with_film(
        tables.require("inventory", ["inventory_id", "film_id"]), films, "left"
    )
    rentals = filter_not_null(
        tables.require("rental", ["rental_id", "inventory_id"]), "inventory_id"
    )
    reason = F.when(F.col("has_copy").isNull(), "missing_copy").when(
        F.col("film_id").isNotNull() & F.col("has_film").isNull(), "missing_film"
    )
    return (
        lookup_join(
            rentals, prepend_literals(inventory, has_copy=True), "inventory_id", "left"
        )
        .select("rental_id", "inventory_id", "film_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def check_dangling_cast(
    spark: SparkSession, source: SourceLike, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Find `film_actor` rows that are orphaned after the purge, which does not cascade to them.

    The `cause` is `purged`, or `already_missing` if the film is absent from the source.
    """
    tables = open_source(spark, source)
    films = tables["film"].select("film_id", is_short_film(minutes).alias("short"))
    film_actors = tables["film_actor"].select("actor_id", "film_id")
    cause = F.when(F.col("short").isNull(), "already_missing").when(
        F.col("short"), "purged"
    )
    return (
        lookup_join(
            film_actors.distinct(), films, "film_id", "left", skew_of=film_actors
        )
        .select("actor_id", "film_id", cause.alias("cause"))
        .filter("cause IS NOT NULL")
    )


def check_none_remaining(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Run the short film purge and check for rows still pending deletion after each stage.

    Stage 0 is the initial state; 1 to 3 follow the deletion of films, inventory and rentals.
    Returns each table's total (`table_rows`) and pending (`remaining`) row counts per stage.

    The keys to delete are snapshotted up front, independently of the purge's own deletion log, so
    a rental is still detected after its copy and film are deleted. The remaining keys are saved to
    `remaining_<table>_<stage>`, for all three tables at every stage.
    """
    migration = Migration(spark, source, target)

    def save_keys(layout: Layout, stage: int, df: DataFrame) -> DataFrame:
        return migration.target.save(
            f"remaining_{layout.name}_{stage}", df.select(*layout.key)
        )

    keys_to_delete = {
        FILM: save_keys(FILM, 0, migration.current(FILM).filter(is_short_film(minutes)))
    }
    for parent, layout in pairwise(FILM_CASCADE_TABLES):
        df, fk = migration.current(layout), get_foreign_key(layout.name, parent.name)
        keys_to_delete[layout] = save_keys(
            layout, 0, find_child_rows(df, keys_to_delete[parent], fk)
        )

    def check_remaining_keys(layout: Layout, stage: int) -> DataFrame:
        df = migration.current(layout).join(
            keys_to_delete[layout], [*layout.key], "left_semi"
        )
        return save_keys(layout, stage, df)

    def build_stage_report(stage: int, remaining: Iterable[DataFrame]) -> DataFrame:
        counts = build_table_report(
            *(
                (t.name, count_as(migration.current(t), "table_rows"))
                for t in FILM_CASCADE_TABLES
            ),
            *(
                (t.name, count_as(keys, "remaining"))
                for t, keys in zip(FILM_CASCADE_TABLES, remaining)
            ),
        )
        return prepend_literals(counts, stage=stage)

    stage_reports = [build_stage_report(0, keys_to_delete.values())]
    for stage, _ in enumerate(
        build_short_film_purge(migration, minutes).stages(), start=1
    ):
        checks = [
            partial(check_remaining_keys, layout, stage)
            for layout in FILM_CASCADE_TABLES
        ]
        stage_reports.append(build_stage_report(stage, run_concurrently(spark, checks)))
    return union_by_name(stage_reports).withColumn(
        "any_remaining", F.col("remaining") > 0
    )
