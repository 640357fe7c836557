"""Top-k film recommendations for each customer.

Customers mostly rent films stocked by their primary store. The model therefore scores a film by a
weighted average of its popularity in that store and its global popularity, with the weight derived
from average customer loyalty. Global popularity alone is the evaluation baseline.

To avoid a cross join of customers and films, films are ranked by score per store and globally. For
a customer who has rented n films, the top k unseen films must be within the first n + k positions
of a ranking, so only those are joined and the result is still exact. The cost scales with the
number of rentals.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.operators.frames import count_as, prepend_literals, union_by_name
from reelshift.operators.ranking import (
    desc_with_tiebreakers,
    number_rows,
    number_within_groups,
    top_k_per_group,
)
from reelshift.operators.skew import lookup_join, lookup_join_many
from reelshift.plans import views
from reelshift.scratch import materialize
from reelshift.session import run_concurrently
from reelshift.sources import Source, SourceLike, TargetLike, open_source, open_target

log = logging.getLogger(__name__)

# Loyalty below the minimum is treated as noise. The cap lets global popularity break ties.
_MIN_LOYALTY = 0.25
_MAX_LOYALTY = 0.99
_PAGE_LENGTH = 32
_INTERACTION_KEY = ["customer_id", "film_id"]


def recommend_films(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    k: int = 10,
    train_before: date = date(2024, 10, 1),
) -> DataFrame:
    """Recommend the top `k` films that each customer has not rented, ranked by score.

    The model is trained on rentals before `train_before` and its output is saved as
    `recommendations`. Later rentals form the holdout set: `recommendation_hits` records, for the
    model and the baseline, how many customers went on to rent a recommended film.
    """
    output = open_target(spark, target)
    interactions = materialize(
        _build_interactions(open_source(spark, source), train_before)
    )
    seen = interactions.filter("in_training")
    training = seen.select(*_INTERACTION_KEY, F.explode("stores").alias("store_id"))

    global_ranking, customers, store_shares = run_concurrently(
        spark,
        [
            partial(_rank_films_globally, seen),
            partial(_build_customer_profiles, training, seen, k),
            partial(_store_shares, training),
        ],
    )
    candidates = _generate_candidates(customers, store_shares, global_ranking)
    unseen = candidates.join(seen, _INTERACTION_KEY, "left_anti")
    scored = unseen.groupBy(_INTERACTION_KEY).agg(F.max("score").alias("score"))
    top_k = top_k_per_group(
        scored, k, ["customer_id"], desc_with_tiebreakers("score", "film_id")
    )
    key = ["customer_id", "position"]
    recommendations = output.save(
        "recommendations", top_k.select(*key, "film_id", "score"), key
    )

    matched = recommendations.join(
        interactions.filter("NOT in_training"), _INTERACTION_KEY, "left_semi"
    )
    hits = {
        "model": matched.select("customer_id").distinct(),
        "baseline": _baseline_hits(interactions, global_ranking, customers, k),
    }
    metrics = union_by_name(
        prepend_literals(count_as(df, "hits"), method=name) for name, df in hits.items()
    )
    log.info(
        "recommendation hits: %s",
        dict(output.save("recommendation_hits", metrics).collect()),
    )
    return recommendations


def _build_interactions(tables: Source, train_before: date) -> DataFrame:
    """Return each rented customer-film pair with its training flag and training-period `stores`."""
    inventory = views.with_film(tables["inventory"], tables["film"].select("film_id"))
    rentals = tables["rental"].filter(
        "customer_id IS NOT NULL AND rental_date IS NOT NULL"
    )
    in_training = (
        f"rental_date < TIMESTAMP_NTZ '{train_before.isoformat()}' AS in_training"
    )
    stores = F.expr("collect_set(if(in_training, store_id, NULL)) AS stores")
    film_rentals = lookup_join(rentals, inventory, "inventory_id").selectExpr(
        *_INTERACTION_KEY, "store_id", in_training
    )
    return film_rentals.groupBy(_INTERACTION_KEY).agg(
        F.max("in_training").alias("in_training"), stores
    )


def _rank_films_globally(seen: DataFrame) -> DataFrame:
    """Rank films by distinct renters, with each film's share of interactions as `chain_share`."""
    ranking = number_rows(
        seen.groupBy("film_id").count(), desc_with_tiebreakers("count", "film_id")
    )
    share = F.col("count") / seen.count()
    return materialize(
        ranking.select("film_id", "position", share.alias("chain_share"))
    )


def _store_shares(training: DataFrame) -> DataFrame:
    """Compute each film's share of a store's interactions as `store_share`."""
    per_film = training.groupBy("store_id", "film_id").count()
    per_store = training.groupBy("store_id").agg(F.count("*").alias("total"))
    joined = lookup_join(per_film, materialize(per_store), "store_id", skew_of=training)
    return materialize(
        joined.selectExpr("store_id", "film_id", "count / total AS store_share")
    )


def _build_customer_profiles(training: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Return each customer's primary store, `loyalty` to it, and ranking `depth` to search.

    Loyalty is the leave-one-out share of their films rented from that store. Without leaving one
    out, any customer with a single film would appear fully loyal.
    """
    film_counts = seen.groupBy("customer_id").agg(F.count("*").alias("films"))
    store_counts = training.groupBy("customer_id", "store_id").count()
    primary_stores = top_k_per_group(
        store_counts, 1, ["customer_id"], desc_with_tiebreakers("count", "store_id")
    )
    return materialize(
        film_counts.join(primary_stores, "customer_id", "left").selectExpr(
            "customer_id",
            "store_id",
            "try_divide(count - 1, films - 1) AS loyalty",
            f"films + {k} AS depth",
        )
    )


def _generate_candidates(
    customers: DataFrame, store_shares: DataFrame, global_ranking: DataFrame
) -> DataFrame:
    """Generate scored candidates guaranteed to include each customer's top unseen films."""
    avg_loyalty = round(customers.agg(F.avg("loyalty")).first()[0] or 0.0, 2)
    weight = min(avg_loyalty, _MAX_LOYALTY) if avg_loyalty >= _MIN_LOYALTY else 0.0

    global_ranking = global_ranking.withColumn(
        "score", F.col("chain_share") * (1 - weight)
    )
    blended = store_shares.join(global_ranking, "film_id").select(
        "store_id",
        "film_id",
        (F.col("store_share") * weight + F.col("score")).alias("score"),
    )
    score_order = desc_with_tiebreakers("score", "film_id")
    store_rankings = materialize(
        number_within_groups(blended, ["store_id"], score_order, skew_of=store_shares)
    )

    # Fall back to the global ranking only if fewer than `depth` store films exceed its top score.
    exceeds_global_max = F.col("score") > global_ranking.agg(F.max("score")).first()[0]
    lead_counts = store_rankings.groupBy("store_id").agg(
        F.count_if(exceeds_global_max).alias("lead")
    )
    fallback_customers = lookup_join(customers, lead_counts, "store_id", "left").filter(
        "coalesce(lead, 0) < depth"
    )
    return union_by_name(
        [
            _read(customers, store_rankings, "store_id"),
            _read(fallback_customers, global_ranking),
        ]
    )


def _read(customers: DataFrame, rankings: DataFrame, *join_keys: str) -> DataFrame:
    """Look up each customer's top `depth` films, joining by page so most need only one row."""
    page = F.expr(f"(position - 1) DIV {_PAGE_LENGTH} AS page")
    entries = F.collect_list(F.struct("position", "film_id", "score")).alias("entries")
    pages = rankings.groupBy(*join_keys, page).agg(entries)
    last_page = f"(depth - 1) DIV {_PAGE_LENGTH}"
    customer_pages = customers.selectExpr(
        "*", f"explode(sequence(0, {last_page})) AS page"
    )
    return (
        lookup_join(customer_pages, pages, [*join_keys, "page"])
        .select("customer_id", "depth", F.inline("entries"))
        .filter("position <= depth")
    )


def _baseline_hits(
    interactions: DataFrame, global_ranking: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return customers who later rented one of their `k` most popular unseen films.

    A customer is a hit if fewer than `k` unseen films outrank their top-ranked holdout film.
    Only the few interactions within the customer's `depth` matter; they are selected in one pass.
    """
    hashed = interactions.select(
        *_INTERACTION_KEY, "in_training", F.xxhash64(*_INTERACTION_KEY).alias("pair")
    )
    lookups = global_ranking.select("film_id", "position"), customers.select(
        "customer_id", "depth"
    )
    ranked = materialize(
        lookup_join_many(hashed, "pair", lookups).filter("position <= depth")
    )
    holdout = ranked.filter("NOT in_training")
    best_holdout_ranks = holdout.groupBy("customer_id").agg(
        F.min("position").alias("best")
    )
    return (
        lookup_join(ranked, best_holdout_ranks, "customer_id")
        .groupBy("customer_id", "best")
        .agg(F.expr("count_if(position < best) AS seen_above"))
        .filter(f"best - seen_above <= {k}")
    )
