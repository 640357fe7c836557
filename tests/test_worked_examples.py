"""Check jobs on the small shop dataset against results computed by hand, independently of the jobs' SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from reelshift.jobs import JOBS
from tests.shop import LARGE_AMOUNT, day
from tests.support import assert_rows


def uuid(number):
    return f"00000000-0000-0000-0000-{number:012x}"


def minute(number):
    return datetime(2025, 1, 1, 0, number)


def make_rows_for_ids(label, ids, *values):
    return [(label, row_id, *values) for row_id in ids]


EXPECTED_ACCOUNT_TOTALS = [
    ("staff", 1, 1, "Al Ng", 1, LARGE_AMOUNT),
    ("staff", 2, 1, "Al Ng", 2, 5),
    ("staff", 3, 4, " Roe", 0, 0),
    ("staff", None, None, None, 2, -1),
    ("customer", 1, 1, "Jo Li", 1, LARGE_AMOUNT),
    ("customer", 2, 1, "Jo Li", 2, 5),
    ("customer", 3, 2, "Jo ", 0, 0),
    ("customer", 4, 4, "Max Ode", 1, -1),
    ("customer", None, None, None, 1, 0),
]

EXPECTED = {
    "migrate_inventory": [(10, 1, 1), (11, 1, 1), (20, 2, 2), (30, 4, None)],
    "migrate_city": [(1, "Ulm", 7), (2, "Rye", 8), (3, "Lost", 9)],
    "migrate_staff": [
        (1, "Al", "Ng", 1, None, None),
        (2, "Al", "Ng", 1, None, None),
        (3, None, "Roe", 4, None, None),
    ],
    "migrate_payment_ledger": [
        (1, 1, 1, LARGE_AMOUNT),
        (2, 2, 2, 2.5),
        (3, 2, 2, 2.5),
        (4, 4, None, -1),
        (5, 404, 404, None),
    ],
    "account_for_money": EXPECTED_ACCOUNT_TOTALS,
    "migrate_then_report_money": EXPECTED_ACCOUNT_TOTALS,
    "report_suite": [
        (report, position, *row)
        for report, rows in {
            "copies": [("all", 4)],
            "store_films": [("1", 1), ("2", 1), ("4", 0)],
            "top_actors": [("2", 3), ("1", 1), ("9", 1)],
            "staff_revenue": [("1", LARGE_AMOUNT), ("2", 5), ("3", 0)],
            "top_renters": [(None, 3), ("2", 2), ("1", 1), ("3", 1)],
            "top_spenders": [("1", LARGE_AMOUNT), ("2", 5), ("3", 0), ("4", -1)],
            "top_films": [("Twin", 5)],
            "top_categories": [("Drama", 6), ("Action", 5)],
            "customers": [("1", None), ("2", None), ("3", None)],
        }.items()
        for position, row in enumerate(rows, 1)
    ],
    "inventory_film_count": [(3,)],
    "top_actors_by_name": [("Ed Wu", 3), ("Idle ", 0)],
    "revenue_per_staff_name": [("Al Ng", LARGE_AMOUNT + 5), (" Roe", None)],
    "top_renters_non_null": [(2, 2), (1, 1), (3, 1), (None, 0)],
    "top_spenders_by_name": [
        (1, "Jo ", 2, None),
        (2, "Jo Li", 1, LARGE_AMOUNT + 5),
        (3, "Max Ode", 4, -1),
    ],
    "customer_status_view": [
        (1, "Jo Li", "1 Elm", "001", "11", "Ulm", "Orvanthia", "active", 1),
        (2, "Jo Li", "2 Oak", "002", "22", "Rye", "Elsewhere", "inactive", 1),
        (3, "Jo ", "2 Oak", "002", "22", "Rye", "Elsewhere", "active", 2),
    ],
    "active_flag_conflicts": [(2, 1, "active", "inactive"), (3, 2, "", "active")],
    "reconcile_reports": [
        ("spenders", "Jo Li", 1, LARGE_AMOUNT, 1, 0),
        ("spenders", "Jo Li", 1, 5, 1, 0),
        ("spenders", "Jo Li", 1, LARGE_AMOUNT + 5, 0, 1),
        ("spenders", "Jo ", 2, 0, 1, 0),
        ("spenders", "Jo ", 2, None, 0, 1),
        ("staff", "Al Ng", None, LARGE_AMOUNT, 1, 0),
        ("staff", "Al Ng", None, 5, 1, 0),
        ("staff", "Al Ng", None, LARGE_AMOUNT + 5, 0, 1),
        ("staff", " Roe", None, 0, 1, 0),
        ("staff", " Roe", None, None, 0, 1),
        ("actors", "Ed Wu", None, 1, 1, 0),
    ],
    "apply_change_log": [
        ("rental", 7, 2, 1, 7),
        ("payment_ledger", 5, 0, 0, 5),
        ("inventory", 4, 3, 1, 4),
        ("address", 3, 0, 0, 3),
        ("staff", 3, 0, 0, 3),
    ],
    "delete_rentals_by_key": [
        (1, 10, 1, 1),
        (3, 10, None, 1),
        (4, 20, 2, 3),
        (5, 20, 2, 3),
        (6, 30, None, 3),
        (2**40, 404, None, 3),
    ],
    "lookup_rentals_by_key": [
        (1, True, 10, 1, 1),
        (2, True, 10, 3, 1),
        (8, False, *[None] * 3),
    ],
    "reconcile_rentals": [
        (1, "different", ["customer_id"]),
        (2, "only_source", []),
        (8, "only_target", []),
    ],
    "audit_inventory_stores": [
        ("before", 1, 2),
        *make_rows_for_ids("before", [2, 4], 1),
        ("after", 3, 4),
    ],
    "check_dangling_cast": [(2, 2, "purged"), (2, 404, "already_missing")],
    "check_keys": [
        *(
            (name, 3, 0, 0, 0)
            for name in ("city", "address", "store", "staff", "film", "actor")
        ),
        ("rental_customer", 4, 0, 0, 0),
        ("inventory", 4, 0, 0, 0),
        ("payment", 5, 0, 0, 0),
        ("rental", 7, 0, 0, 0),
        ("film_actor", 6, 0, 1, 1),
        ("change_log", 13, 0, 1, 1),
    ],
    "find_double_bookings": [(5, 20, 2, day(7), 4)],
    "find_double_charges": [(3, 2, 2.5, day(2), 2)],
    # Rental 3 starts after rental 2 ends, but still overlaps the longer rental 1.
    "find_overlapping_loans": [
        (2, 10, day(2), 1, day(30)),
        (3, 10, day(5), 1, day(30)),
        (5, 20, day(7), 4, None),
    ],
    "money_float_drift": [
        (1, 1, LARGE_AMOUNT, 16777218, 1, Decimal("0.99")),
        (2, 2, 5, 5, 0, 0),
        (None, 1, -1, -1, 0, 0),
    ],
    "cascade_store_closures": [
        ("store", 1, 0),
        *make_rows_for_ids("staff", [1, 2], 1),
        *make_rows_for_ids("rental_customer", [1, 2], 1),
        *make_rows_for_ids("inventory", [10, 11], 1),
        *make_rows_for_ids("rental", [1, 2, 3, 4, 5], 2),
        *make_rows_for_ids("payment", [1, 2, 3], 2),
        ("store", 2, 2),
        ("rental_customer", 3, 3),
        ("inventory", 20, 3),
    ],
    "close_stores": [
        ("store", 4, 1),
        ("staff", 3, 0),
        ("rental_customer", 4, 0),
        ("inventory", 30, 0),
        ("rental", 6, 0),
        ("rental", 2**40, 1),
        ("payment", 4, 0),
        ("payment", 5, 2),
    ],
    "migration_wave": [
        ("store", 1, True),
        *make_rows_for_ids("inventory", [10, 11], True),
        *make_rows_for_ids("rental", [1, 2, 3], True),
        ("film", 1, False),
        *make_rows_for_ids("rental_customer", [1, 3], False),
        ("store", 2, False),
        *(
            row
            for name in ("staff", "address", "city")
            for row in make_rows_for_ids(name, [1, 2], False)
        ),
    ],
    "copies_on_shelf": [(1, 0, 2, 1, 1), (2, 1, 0, 0, 0), (4, 0, 1, 0, 0)],
    "rank_all_titles": [("Twin", 5, 1), ("Unseen", 0, 2)],
    "films_by_actor": [
        (uuid(1), uuid(1), 1, "Twin", "Ed", "Wu"),
        (uuid(2), uuid(1), 1, "Twin", "Ed", "Wu"),
        (uuid(2), uuid(2), 2, "Twin", "Ed", "Wu"),
        (uuid(9), uuid(3), 3, "Unseen", None, None),
    ],
    "rentals_by_customer": [
        (1, 1, 1, day(1), 1, 1, "Twin"),
        (2, 1, 5, day(7), 2, 2, "Twin"),
        (2, 2, 4, day(7), 2, 2, "Twin"),
        (3, 1, 2, day(2), 1, 1, "Twin"),
    ],
    "overdue_rentals": [
        (rental_id, 2, 2, "Twin", date(2024, 1, 12), 355) for rental_id in (4, 5)
    ],
    "materialize_film_catalogue": [
        (1, "Twin", ["Action", "Drama"], [(1, "Ed", "Wu"), (2, "Ed", "Wu")], 2, 1, 3),
        (2, "Twin", ["Action"], [(2, "Ed", "Wu")], 1, 1, 2),
        (3, "Unseen", [], [(9, None, None)], 0, 0, 0),
    ],
    "stream_replicate_inventory": [
        (10, None, 3),
        (11, 1, 1),
        (20, 2, 2),
        (40, None, None),
    ],
    "inventory_history": [
        (10, 1, 1, 1, None, minute(5)),
        (10, 2, 2, 1, minute(5), minute(7)),
        (10, 3, None, 3, minute(8), None),
        (11, 1, 1, 1, None, None),
        (20, 1, 2, 2, None, None),
        (30, 1, 4, None, None, minute(11)),
        (40, 1, None, None, minute(12), None),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, shop_source):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    items = [
        item for item in request.session.items if item.function is test_worked_example
    ]
    pool = ThreadPoolExecutor(4)

    def run_job(name):
        return JOBS[name](spark.newSession(), shop_source).collect()

    job_names = [item.callspec.params["name"] for item in items]
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


def test_profile_counts_nulls_distinct_values_and_ids_exceeding_int32(
    spark, shop_source
):
    profile_df = JOBS["profile_source_columns"](spark, shop_source, tables=("rental",))
    expected = {
        "rental_id": (0, 7, 1),
        "inventory_id": (0, 4, 0),
        "customer_id": (3, 3, 0),
        "staff_id": (0, 2, 0),
        "rental_date": (1, 5, None),
        "return_date": (2, 4, None),
    }
    assert_rows(
        profile_df,
        [("rental", column, 7, *counts) for column, counts in expected.items()],
    )
