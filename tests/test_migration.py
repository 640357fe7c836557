import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from reelshift.errors import MissingColumnsError, TooManyIdsError
from reelshift.model import (
    CITY,
    COPIED_TABLES,
    FILM_ACTOR,
    INVENTORY,
    RENTAL,
    STORE,
    TARGET_TABLES,
)
from reelshift.plans.audits.integrity import check_orphan_rentals, check_references
from reelshift.plans.maintenance.keyed_writes import upsert_payments
from reelshift.plans.migration import renumbering, runs, tables
from reelshift.plans.migration.loader import Migration
from reelshift.plans.migration.publish import load_wide_column_store
from reelshift.plans.migration.renumbering import renumber_keys
from reelshift.plans.reports import business
from reelshift.plans.reports.suite import report_suite
from reelshift.sources import Target
from reelshift.sources.wide_column import Keyspace
from tests.awkward import EDGE_CASE_TIMESTAMPS
from tests.shop import LARGE_AMOUNT
from tests.support import assert_rows, executed_plan, table

STORE_COLUMNS = "store_id manager_staff_id address_id"


def test_reload_of_unchanged_source_writes_no_rows(spark, awkward_source, target):
    first_load_df = tables.migrate_film(spark, awkward_source, target)
    assert_rows(tables.migrate_film(spark, awkward_source, target), first_load_df)
    assert spark.read.parquet(
        *Target(spark, target)["film"].folders("changes")
    ).isEmpty()


def test_reload_upserts_source_rows_and_keeps_target_only_rows(
    spark, make_source, target
):
    existing_rows = table(STORE_COLUMNS, (1, 1, None), (2, 9, 9), (7, 7, 7))
    tables.migrate_store(spark, make_source(store=existing_rows), target)
    source = make_source(
        store=table(STORE_COLUMNS, (1, 1, None), (2, None, 9), (3, 3, 3), (4, 4, 4))
    )
    summary_df = runs.reload_tables(spark, source, target, tables=[STORE])
    assert_rows(summary_df, [("store", 2, 1, 1, 1, 5)])
    assert_rows(
        Target(spark, target)["store"].read(),
        [(1, 1, None), (2, None, 9), (3, 3, 3), (4, 4, 4), (7, 7, 7)],
    )


def test_payment_reload_updates_ledger_with_exact_amounts(spark, make_source, target):
    upsert_payments(spark, make_source(), target)
    amount = Decimal("16777217.01")
    source = make_source(payment=table("payment_id amount", (1, amount)))
    tables.migrate_payment(spark, source, target)
    assert_rows(
        Target(spark, target)["payment_ledger"].read(), [(1, None, None, amount)]
    )


def test_verification_detects_all_mismatches_without_writing(
    spark, make_source, target
):
    initial_source = make_source(
        store=table(STORE_COLUMNS, (1, 5, None)), rental=table("rental_id", (1,))
    )
    Migration(spark, initial_source, target).run([STORE, RENTAL, CITY])
    source = make_source(
        store=table(STORE_COLUMNS, (1, None, 5)), rental=table("rental_id", (1,), (2,))
    )
    files_before = sorted(Path(target).rglob("*"))
    result_df = runs.verify_migration(
        spark, source, target, tables=[STORE, RENTAL, CITY, INVENTORY]
    )
    mismatches = [
        ("store", 1, 1, False),
        ("rental", 2, 1, False),
        ("inventory", 0, None, False),
    ]
    assert_rows(result_df, [*mismatches, ("city", 0, 0, True)])
    assert sorted(Path(target).rglob("*")) == files_before


def test_reports_and_audits_need_only_the_migrated_target(spark, shop_source, target):
    assert runs.migrate_all(spark, shop_source, target).count() == 15
    report_df = report_suite(spark, Target(spark, target)).filter(
        "report = 'staff_revenue'"
    )
    assert_rows(
        report_df.select("item", "value"), [("1", LARGE_AMOUNT), ("2", 5), ("3", 0)]
    )
    audit_df = check_references(spark, Target(spark, target)).filter(
        "child_table = 'payment'"
    )
    assert_rows(
        audit_df.select("child_column", "orphan_rows"),
        [("customer_id", 1), ("staff_id", 1)],
    )


def test_stale_title_is_removed_only_on_overwrite(spark, make_source, target):
    def source_with_title(title):
        return make_source(
            film=table("film_id title", (1, title)),
            inventory=table("inventory_id film_id", (1, 1)),
            rental=table("rental_id inventory_id", (1, 1), (2, 1)),
        )

    tables.materialize_title_counts(spark, source_with_title("Old"), target)
    reloaded_df = tables.materialize_title_counts(
        spark, source_with_title("New"), target
    )
    assert_rows(reloaded_df, [("Old", 2), ("New", 2)])
    runs.migrate_all(spark, source_with_title("New"), target, overwrite=True)
    assert_rows(
        Target(spark, target)["film_rental_count_by_title"].read(), [("New", 2)]
    )


def test_missing_column_fails_only_dependent_jobs(spark, make_source):
    source = make_source()
    for table_name, column in {"payment": "amount", "rental": "inventory_id"}.items():
        path = Path(source) / f"{table_name}.parquet" / "first.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnsError, match="payment lacks amount"):
        business.revenue_per_staff(spark, source)
    with pytest.raises(MissingColumnsError, match="rental lacks inventory_id"):
        check_orphan_rentals(spark, source)
    with pytest.raises(AnalysisException, match="inventory_id"):
        check_references(spark, source)
    assert business.top_renters(spark, source).isEmpty()


def test_renumbering_preserves_references_orphans_and_duplicates(
    spark, shop_source, target
):
    with pytest.raises(
        TooManyIdsError, match="more than 6 different values of rental_id"
    ):
        renumber_keys(spark, shop_source, target, largest_id=6)
    assert Target(spark, target).names() == []
    mapping_df = renumber_keys(spark, shop_source, target, largest_id=7)
    assert_rows(
        mapping_df.filter(
            "table_name = 'store' OR old_id >= 30 OR (table_name, old_id) = ('actor', 3L)"
        ),
        [
            ("store", 1, 1, [1, 1]),
            ("store", 2, 2, [2, 2]),
            ("store", 4, 3, [4, 3]),
            ("inventory", 30, 4, [3, None]),
            ("rental", 2**40, 7, [5, None, 3]),
            ("actor", 3, 3, []),
        ],
    )
    film_actor_df = Target(spark, target)["renumbered_film_actor"].read()
    assert_rows(film_actor_df, [(1, 1), (1, 1), (2, 1), (2, 2), (2, 4), (4, 3)])


@pytest.mark.parametrize(
    "pages, shuffled_by",
    [(100, {"rental_id"}), (5, {"rental_id", "inventory_id"})],
)
def test_renumbering_shuffles_rentals_only_for_large_id_mappings(
    spark, make_source, target, no_broadcasts, monkeypatch, pages, shuffled_by
):
    inventory_ids = [
        -(2**63),
        -65,
        -64,
        -2,
        -1,
        0,
        31,
        32,
        62,
        63,
        64,
        2**40,
        2**63 - 2,
        2**63 - 1,
    ]
    rentals = [
        (10 * n, inventory_id, 7 * n, -n)
        for n, inventory_id in enumerate(inventory_ids)
    ] + [(999, None, None, 5)]
    source = make_source(
        rental=table("rental_id inventory_id customer_id staff_id", *rentals)
    )
    original_save, plans = Target.save, {}

    def recording_save(self, name, rows, key):
        plans[name] = executed_plan(rows)
        return original_save(self, name, rows, key)

    monkeypatch.setattr(Target, "save", recording_save)
    monkeypatch.setattr(renumbering, "MAX_BROADCAST_PAGES", pages)
    expected = [("rental", 10 * n, n + 1, [n + 1, n + 1, 14 - n]) for n in range(14)]
    expected.append(("rental", 999, 15, [None, None, 15]))
    assert_rows(renumber_keys(spark, source, target), expected)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+_id)#", plans["renumbered_rental"]
    )
    assert (
        set(shuffle_keys) == shuffled_by
        and "xxhash64" not in plans["renumbered_rental"]
    )


def test_negative_ids_are_quarantined(spark, make_source, target):
    film_actor_rows = table(
        "actor_id film_id", (255, 1), (255, 1), (-1, 1), (-1, 1), (1, -2)
    )
    assert_rows(
        tables.migrate_film_actor(
            spark, make_source(film_actor=film_actor_rows), target
        ),
        [
            (
                "00000000-0000-0000-0000-0000000000ff",
                "00000000-0000-0000-0000-000000000001",
            )
        ],
    )
    assert_rows(
        Target(spark, target)["rejected_film_actor"].read(), [(-1, 1), (-1, 1), (1, -2)]
    )


def test_missing_column_fails_before_any_table_is_written(spark, make_source, target):
    source = make_source()
    path = Path(source) / "address.parquet" / "first.parquet"
    pq.write_table(pq.read_table(path).drop_columns("phone"), path)
    with pytest.raises(MissingColumnsError, match="address lacks phone"):
        runs.migrate_all(spark, source, target)
    assert Target(spark, target).names() == []


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables.migrate_rental(spark, str(tmp_path))


def test_failed_migration_resumes_and_skips_completed_tables(
    spark, make_source, target
):
    def source_with_rentals(*rental_ids):
        rentals = [{"rental_id": key} for key in rental_ids]
        return make_source(
            film=[{"film_id": 1}], inventory=[{"inventory_id": 1}], rental=rentals
        )

    with pytest.raises(SparkRuntimeException, match="null key"):
        runs.copy_tables_in_turn(spark, source_with_rentals(1, 2, None), target)
    partial_target = Target(spark, target)
    film_folders = partial_target["film"].folders("rows")
    assert (
        partial_target.names() == ["film", "inventory", "rental"]
        and not partial_target["rental"].is_loaded
    )

    expected = {"film": (1, 1), "inventory": (1, 1), "rental": (2, 3)}
    assert_rows(
        runs.copy_tables_in_turn(spark, source_with_rentals(1, 2, 3), target),
        [(spec.name, *expected.get(spec.name, (2, 0))) for spec in COPIED_TABLES],
    )
    film = Target(spark, target)["film"]
    assert (film.folders("rows"), film.folders("changes")) == (film_folders, [])


def test_composite_key_maps_to_partition_and_clustering_keys():
    statement = Keyspace("store.rentals").table_statement(FILM_ACTOR)
    assert statement.startswith("CREATE TABLE IF NOT EXISTS store.rentals.film_actor (")
    assert statement.endswith(
        "BY (actor_id) TBLPROPERTIES (clustering_key = 'film_id.asc')"
    )


def test_keyspace_requires_configured_catalog(spark):
    with pytest.raises(ValueError, match="spark.sql.catalog.store"):
        Keyspace("store.rentals").create(spark)


def test_all_tables_are_published_through_catalog(spark, make_source):
    """Use Spark's session catalog in place of the database, so upserts by key are not covered."""
    source = make_source(
        actor=[{"actor_id": 1, "last_update": EDGE_CASE_TIMESTAMPS[2]}],
        payment=table(
            "payment_id staff_id amount", (1, 5, Decimal("2.50")), (2, 6, None)
        ),
    )
    counts_df = load_wide_column_store(
        spark, source, keyspace=Keyspace("delivered", "parquet")
    )
    expected = {"actor": 1, "payment": 2}
    assert_rows(
        counts_df, [(spec.name, expected.get(spec.name, 0)) for spec in TARGET_TABLES]
    )
    payments_df = spark.sql(
        "SELECT payment_id, staff_id, amount FROM delivered.payment"
    )
    assert_rows(payments_df, [(1, 5, 2.5), (2, 6, None)])
    utc_check_sql = (
        "SELECT last_update = TIMESTAMP '2024-03-10 02:30:00.123Z' FROM delivered.actor"
    )
    assert_rows(spark.sql(utc_check_sql), [(True,)])
