"""Compare recommendations and customer segments with brute-force results and baselines."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from reelshift.plans.analytics import recommendations
from reelshift.plans.analytics.segments import segment_customers
from reelshift.sources import Target
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    sample_data_dir,
    settings,
    sql_rows,
    table,
)

RENTED_SQL = """
    SELECT DISTINCT customer_id, film_id, store_id, rental_date < '2024-10-01'
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
"""


def brute_force_recommendations(training_rows):
    """Return each customer's top 10 unseen films by model and baseline, from training data only."""
    seen = defaultdict(set)
    visits = defaultdict(Counter)
    renters = defaultdict(set)
    for customer, film, store in training_rows:
        seen[customer].add(film)
        renters[film].add(customer)
        if store is not None:
            visits[customer][store] += 1
    store_film_counts = Counter(
        (store, film) for _, film, store in training_rows if store is not None
    )
    store_totals = Counter(store for _, _, store in training_rows)
    loyalty_scores = [
        (max(store_visits.values()) - 1) / (len(seen[customer]) - 1)
        for customer, store_visits in visits.items()
        if len(seen[customer]) > 1
    ]
    mean_loyalty = round(mean(loyalty_scores or [0]), 2)
    store_weight = min(mean_loyalty, 0.99) if mean_loyalty >= 0.25 else 0
    pair_count = sum(map(len, renters.values()))

    def score(store, film):
        store_share = store_film_counts[store, film] / max(store_totals[store], 1)
        return store_share * store_weight + len(renters[film]) / pair_count * (
            1 - store_weight
        )

    model, baseline = {}, {}
    for customer, films in seen.items():
        preferred_store = min(
            visits[customer], key=lambda s: (-visits[customer][s], s), default=None
        )
        unseen = sorted(renters.keys() - films)
        baseline[customer] = sorted(unseen, key=lambda film: -len(renters[film]))[:10]
        model[customer] = sorted(
            unseen, key=lambda film: -score(preferred_store, film)
        )[:10]
    return {"model": model, "baseline": baseline}


def check_recommendations(spark, source, target):
    rentals = sql_rows(source, RENTED_SQL)
    expected = brute_force_recommendations([row[:3] for row in rentals if row[3]])
    result_df = recommendations.recommend_films(spark, source, target)
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    rows = sorted(result_df.collect())
    assert [row[:3] for row in rows] == [
        (customer, position, film)
        for customer, films in sorted(expected["model"].items())
        for position, film in enumerate(films, 1)
    ]
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]) if b.position > 1)

    held_out = [row[:2] for row in rentals if not row[3]]
    hits = {
        method: len(
            {customer for customer, film in held_out if film in films.get(customer, ())}
        )
        for method, films in expected.items()
    }
    assert dict(Target(spark, target)["recommendation_hits"].read().collect()) == hits
    return hits


def test_recommendations_beat_popularity_baseline_on_held_out_rentals(spark, target):
    hits = check_recommendations(spark, sample_data_dir("sf0.01"), target)
    assert hits["model"] > 1.5 * hits["baseline"]


def test_recommendations_are_exact_for_customer_with_few_unseen_films(
    spark, awkward_source, target, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE_LENGTH", 4)
    with settings(spark, NO_BROADCASTS):
        check_recommendations(spark, awkward_source, target)


def test_recommendations_fall_back_to_baseline_without_store_loyalty(
    spark, make_source, target
):
    rng = random.Random(2)
    inventory = [
        (key, rng.randrange(40), int(rng.expovariate(0.05))) for key in range(600)
    ]
    dates = [datetime(2024, 1, 1)] * 4 + [datetime(2024, 12, 1)]
    rentals = [
        (key, rng.randrange(600), key % 100, rng.choice(dates)) for key in range(2000)
    ]
    source = make_source(
        film=[{"film_id": key} for key in range(100)],
        inventory=table("inventory_id store_id film_id", *inventory),
        rental=table("rental_id inventory_id customer_id rental_date", *rentals),
    )
    hits = check_recommendations(spark, source, target)
    assert hits["model"] == hits["baseline"] > 0


def test_no_recommendations_without_rentals(spark, bare_source, target):
    assert check_recommendations(spark, bare_source, target) == {
        "model": 0,
        "baseline": 0,
    }


def scatter(clusters):
    return sum(
        ((points - points.mean(axis=0)) ** 2).sum()
        for points in clusters
        if len(points)
    )


@pytest.mark.parametrize("case", ["sample", "awkward"])
def test_segments_have_lower_inertia_than_revenue_quintiles(
    spark, awkward_source, case
):
    source = awkward_source if case == "awkward" else sample_data_dir("sf0.01")
    rows = sorted(
        segment_customers(spark, source).collect(), key=lambda r: (r.revenue, r[0])
    )
    metrics_sql = """
        SELECT customer_id,
               (SELECT count(*) FROM rental WHERE customer_id = c.customer_id),
               (SELECT coalesce(sum(amount), 0) FROM payment WHERE customer_id = c.customer_id)
        FROM rental_customer c
    """
    assert_rows([row[:3] for row in rows], sql_rows(source, metrics_sql))

    points = np.log1p([[row.rental_count, max(float(row.revenue), 0)] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(5))
    assert scatter(points[segments == n] for n in range(5)) < scatter(
        np.array_split(points, 5)
    )
    assert len({(*point, n) for point, n in zip(points, segments)}) == len(
        set(map(tuple, points))
    )


@pytest.mark.parametrize("customers", [0, 1, 7])
def test_identical_customers_share_a_segment(spark, make_source, customers):
    source = make_source(
        rental_customer=[{"customer_id": key} for key in range(customers)]
    )
    expected = [(key, 0, Decimal(0), 0) for key in range(customers)]
    assert_rows(segment_customers(spark, source), expected)
