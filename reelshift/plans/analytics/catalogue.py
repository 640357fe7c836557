"""Views of the film catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.ids import uuid_to_id
from reelshift.model import ACTOR, FILM, FILM_ACTOR, FILM_CATALOGUE
from reelshift.operators.compare import new_or_changed
from reelshift.operators.ranking import desc_with_tiebreakers, number_rows
from reelshift.operators.skew import lookup_join
from reelshift.plans import views
from reelshift.plans.migration.loader import Migration
from reelshift.sources import Source, SourceLike, TargetLike, open_source, open_target


def rank_all_titles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank all titles by rental count, including unrented ones, giving each a unique `position`."""
    tables = open_source(spark, source)
    film_rentals = views.rentals_per_film(tables["rental"], tables["inventory"])
    films = (
        tables["film"].filter("title IS NOT NULL").join(film_rentals, "film_id", "left")
    )
    counts = views.sum_rental_counts(films, "title").fillna(0)
    return number_rows(counts, desc_with_tiebreakers("rental_count", "title"))


def films_by_actor(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """List each actor's films from the target, where `film_actor` uses UUIDs and `film` integer ids.

    Rows referencing a missing film are dropped; rows referencing a missing actor have null names.
    """
    migration = Migration(spark, source, target)
    film_actors = (
        migration.loaded(FILM_ACTOR)
        .read()
        .toDF("actor_uuid", "film_uuid")
        .withColumn("film_id", uuid_to_id("film_uuid"))
    )
    actors = migration.current(ACTOR).withColumnRenamed("actor_id", "actor_uuid")
    roles = lookup_join(
        film_actors, migration.current(FILM).select("film_id", "title"), "film_id"
    )
    return lookup_join(roles, actors, "actor_uuid", "left", skew_of=film_actors).select(
        *film_actors.columns, "title", "first_name", "last_name"
    )


def materialize_film_catalogue(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Upsert one `film_catalogue` row per film, with its categories, cast, inventory and rentals.

    Both arrays are sorted, deduplicated and never null; missing actors have null names. `stores`
    counts the distinct stores holding the film's `copies`. Subsequent runs write only new or
    changed films.
    """
    tables = open_source(spark, source)
    categories_expr = (
        "coalesce(sort_array(array_distinct(array_compact(categories.name))), array())"
    )
    films = (
        tables.require("film", ["film_id", "title", "categories"])
        .selectExpr("film_id", "title", f"{categories_expr} AS category_names")
        .join(_actors_per_film(tables), "film_id", "left")
        .join(_inventory_stats_per_film(tables), "film_id", "left")
        .withColumn("actors", F.expr("coalesce(actors, array())"))
        .fillna(0, ["copies", "stores", "rental_count"])
    )
    table = open_target(spark, target).table(FILM_CATALOGUE)
    table.create()
    table.upsert(
        new_or_changed(films, table.read(), FILM.key) if table.is_loaded else films
    )
    return table.read()


def _actors_per_film(tables: Source) -> DataFrame:
    film_actors = tables.require("film_actor", FILM_ACTOR.columns)
    actors = tables.require("actor", ["actor_id", "first_name", "last_name"])
    roles = lookup_join(
        film_actors.distinct(), actors, "actor_id", "left", skew_of=film_actors
    )
    actor_list = F.sort_array(F.collect_list(F.struct(*actors.columns)))
    return roles.groupBy("film_id").agg(actor_list.alias("actors"))


def _inventory_stats_per_film(tables: Source) -> DataFrame:
    rental_counts = views.count_rentals_by(
        tables.require("rental", ["inventory_id"]), "inventory_id"
    )
    return (
        tables.require("inventory", ["inventory_id", "store_id", "film_id"])
        .join(rental_counts, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("store_id").alias("stores"),
            F.sum("rental_count").alias("rental_count"),
        )
    )
