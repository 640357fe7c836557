"""Tests for the JDBC reader, using an embedded Derby database so no server is needed."""

import uuid
from datetime import datetime

import pytest

from reelshift.errors import MissingColumnsError
from reelshift.plans.maintenance.passwords import update_existing_passwords
from reelshift.plans.migration import tables
from reelshift.sources import Database, WithChangeLog, open_source
from tests.support import assert_rows, make_change_row, max_partition_fraction, settings

SPARSE_IDS = [-(2**63), *range(400), *range(10**12, 10**12 + 400), 2**63 - 1]

# A small normalized source database. The credentials are dummy test values.
SEED_TABLES = {
    "country (country_id INT, country VARCHAR(20))": "(1, 'Orvanthia'), (2, 'Cityless')",
    "city (city_id INT, city VARCHAR(20), country_id SMALLINT)": "(1, 'Ulm', 1), (2, 'Lost', 9)",
    "address (address_id INT, address VARCHAR(20), city_id INT, postal_code VARCHAR(9), "
    "phone VARCHAR(9))": "(1, 'Stra\u00dfe 1', 1, '007', NULL), (2, 'Nowhere', 2, '', '')",
    "customer (customer_id INT, store_id INT, first_name VARCHAR(9), last_name VARCHAR(9), "
    "address_id INT, activebool BOOLEAN)": (
        "(1, 4, 'Ann', 'Lee', 1, true), (2, 4, 'B', 'C', 2, true)"
    ),
    "staff (staff_id INT, first_name VARCHAR(9), last_name VARCHAR(9), store_id INT, "
    "username VARCHAR(9), password VARCHAR(9))": "(1, 'A', 'B', 4, 'ab', 'old')",
    "actor (actor_id INT, first_name VARCHAR(9), last_name VARCHAR(9), last_update TIMESTAMP)": (
        "(10, 'Jo', NULL, TIMESTAMP('2024-01-10 02:30:00.123999'))"
    ),
    "film (film_id INT, title VARCHAR(9))": "(1, 'A'), (2, 'A '), (3, 'A'), (4, NULL), (5, 'Idle')",
    "category (category_id INT, name VARCHAR(9))": "(1, 'Noir'), (2, 'Epic')",
    "film_category (film_id INT, category_id INT)": "(1, 1), (1, 2), (2, 1)",
    "inventory (inventory_id INT, film_id INT)": "(1, 1), (2, 2), (3, 3), (4, 4), (5, 99)",
    "rental (rental_id INT, inventory_id INT)": "(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)",
    "payment (payment_id BIGINT, staff_id INT, amount DECIMAL(12, 2))": ", ".join(
        f"({key}, NULL, 9999999999.99)" for key in ["NULL", *SPARSE_IDS]
    ),
    "store (store_id INT)": None,
}


@pytest.fixture(scope="module")
def url(spark):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{jdbc_url};create=true"
    )
    statement = connection.createStatement()
    for definition, rows in SEED_TABLES.items():
        statement.execute(f"CREATE TABLE {definition}")
        if rows:
            statement.execute(f"INSERT INTO {definition.split()[0]} VALUES {rows}")
    connection.close()
    return jdbc_url


def test_empty_table_returns_no_rows(spark, url):
    assert Database(spark, url).scan("store", "store_id").isEmpty()


def test_reads_connection_settings_from_session_config(spark, url):
    with pytest.raises(ValueError, match="spark.reelshift.jdbc.url"):
        Database(spark)
    jdbc_conf = {
        "spark.reelshift.jdbc.url": url,
        "spark.reelshift.jdbc.numPartitions": 2,
    }
    with settings(spark, jdbc_conf):
        payments = Database(spark).scan("payment", "payment_id")
    assert max_partition_fraction(payments) == pytest.approx(0.5, abs=0.13)


def test_job_fails_on_missing_table_or_column(spark, url):
    with pytest.raises(Exception, match="FILM_ACTOR' does not exist"):
        tables.migrate_film_actor(spark, url)
    with pytest.raises(MissingColumnsError, match="district"):
        tables.migrate_address(spark, url)


def test_jobs_run_on_normalized_database(spark, url):
    assert_rows(
        tables.materialize_customer_list(spark, url),
        [(1, "Ann Lee", "Stra\u00dfe 1", "007", None, "Ulm", "Orvanthia", "active", 4)],
    )
    assert_rows(
        tables.materialize_category_counts(spark, url), [("Noir", 3), ("Epic", 2)]
    )
    assert_rows(tables.migrate_country(spark, url), [(1, "Orvanthia"), (2, "Cityless")])
    assert_rows(
        tables.migrate_actor(spark, url).select("actor_id", "last_update"),
        [
            (
                "00000000-0000-0000-0000-00000000000a",
                datetime(2024, 1, 10, 2, 30, 0, 123_000),
            )
        ],
    )


def test_reads_change_log_from_separate_directory(spark, url, make_source):
    # The password is a dummy test value.
    change = make_change_row(
        1, "staff", "patch", staff_id=1, password="new", set_columns=["password"]
    )
    log_source = open_source(spark, make_source(change_log=[change]))
    source = WithChangeLog(open_source(spark, url), log_source)
    assert_rows(update_existing_passwords(spark, source), [(1, "ab", "new", True)])
