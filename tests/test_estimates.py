"""Compare approximate aggregations with exact results."""

import math

import pytest

from reelshift.plans.analytics import estimates
from tests.support import sample_data_dir, sql_rows


@pytest.fixture(params=["sample", "awkward", "bare"])
def source(request, awkward_source, bare_source):
    sources = {
        "sample": sample_data_dir("sf0.1"),
        "awkward": awkward_source,
        "bare": bare_source,
    }
    return sources[request.param]


def test_films_per_store(spark, source):
    sql = (
        "SELECT store_id, count(*), count(DISTINCT film_id) FROM inventory GROUP BY ALL"
    )
    exact = {(store, copies): films for store, copies, films in sql_rows(source, sql)}
    rows = estimates.approx_films_per_store(spark, source).collect()
    estimated = {(store, copies): films for store, copies, films in rows}
    assert estimated == pytest.approx(exact, rel=0.1, abs=5)
    assert (
        sum(abs(estimated[key] - exact[key]) for key in exact)
        <= 0.03 * sum(exact.values()) + 5
    )


def test_films_per_store_at_high_cardinality(spark):
    inventory = spark.range(70_000).selectExpr("3 AS store_id", "id AS film_id")
    estimate = estimates.approx_films_per_store(spark, {"inventory": inventory}).first()
    assert estimate.film_estimate == pytest.approx(70_000, rel=0.02)


def test_frequent_renters(spark, source):
    sql = "SELECT customer_id, count(*) FROM rental WHERE customer_id IS NOT NULL GROUP BY ALL"
    exact = dict(sql_rows(source, sql))
    total = sum(exact.values())
    rows = estimates.approx_frequent_renters(spark, source).collect()
    assert {key for key, count in exact.items() if count >= 0.003 * total} <= {
        r[0] for r in rows
    }
    for customer, estimate, total_rentals in rows:
        assert exact[customer] >= 0.002 * total and total_rentals == total
        assert abs(estimate - exact[customer]) <= 0.001 * total


def test_spend_quantiles(spark, source):
    sql = """
        SELECT store_id, list(spend ORDER BY spend)
        FROM (SELECT store_id, coalesce(sum(amount), 0) AS spend
              FROM rental_customer LEFT JOIN payment USING (customer_id)
              GROUP BY customer_id, store_id)
        GROUP BY ALL
    """
    spends = dict(sql_rows(source, sql))
    rows = estimates.approx_spend_quantiles(spark, source).collect()
    assert {row.store_id: row.customers for row in rows} == {
        s: len(v) for s, v in spends.items()
    }
    for store, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for q, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(1, math.floor((q - 0.005) * count))
            max_rank = math.ceil((q + 0.005) * count)
            assert value in spends[store][min_rank - 1 : max_rank]


def test_viewers_per_category(spark, source):
    sql = """
        SELECT name, period, count(DISTINCT customer_id)
        FROM (SELECT customer_id, name, unnest(['all', strftime(rental_date, '%Y-%m')]) AS period
              FROM (SELECT customer_id, rental_date, unnest(categories).name AS name
                    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)))
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY ALL
    """
    exact = {(name, period): count for name, period, count in sql_rows(source, sql)}
    rows = estimates.approx_viewers_per_category(spark, source).collect()
    assert len(rows) == len(exact)
    assert {(name, period): n for name, period, n in rows} == pytest.approx(
        exact, rel=0.05, abs=3
    )
