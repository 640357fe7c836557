"""Tests for the target state after maintenance jobs, including reruns and interrupted runs."""

from decimal import Decimal

import pytest

from reelshift.errors import UnknownCountryError, VerificationError
from reelshift.model import FILM, INVENTORY, RENTAL, STORE, TITLE_COUNTS
from reelshift.plans.audits.fidelity import reconcile_rentals
from reelshift.plans.audits.integrity import check_none_remaining, check_orphan_rentals
from reelshift.plans.maintenance import (
    keyed_writes,
    openings,
    purge,
    relocation,
    summaries,
)
from reelshift.plans.maintenance.cascade import Cascade
from reelshift.plans.maintenance.closings import close_stores
from reelshift.plans.maintenance.passwords import update_existing_passwords
from reelshift.plans.migration import tables
from reelshift.plans.migration.loader import Migration
from reelshift.sources import Table, Target
from tests.support import assert_rows, to_multiset, make_change_row, table

SHOP_TABLES = {
    "film": table(
        "film_id title length", (1, "Short", 59), (2, "Long", 60), (3, "Odd", None)
    ),
    "inventory": table(
        "inventory_id film_id", (10, 1), (11, 1), (20, 2), (30, 3), (40, 404)
    ),
    "rental": table(
        "rental_id inventory_id",
        (1, 10),
        (2, 11),
        (3, 20),
        (4, 40),
        (5, 404),
        (6, None),
    ),
}
EXPECTED_PURGE_COUNTS = [
    ("film", 3, 1, 2, 0),
    ("inventory", 5, 2, 3, 1),
    ("rental", 6, 2, 4, 1),
]
CITIES = table("city_id city country_id country", (5, "Ulm", 2, "Orvanthia"))


def stored(spark, target, table_name, *columns):
    return Target(spark, target)[table_name].read().select(*columns or "*")


@pytest.mark.parametrize(
    "job", [keyed_writes.merge_inventory_changes, keyed_writes.patch_addresses]
)
def test_applying_change_log_is_idempotent(spark, awkward_source, target, job):
    assert_rows(job(spark, awkward_source, target), job(spark, awkward_source, target))


def test_payment_upsert_updates_both_payment_tables(spark, make_source, target):
    amount = Decimal("16777217.01")
    source = make_source(
        change_log=[make_change_row(1, "payment", "put", payment_id=1, amount=amount)]
    )
    tables.migrate_payment(spark, source, target)
    assert_rows(
        keyed_writes.upsert_payments(spark, source, target), [(1, None, None, amount)]
    )
    assert_rows(stored(spark, target, "payment", "amount"), [(16777218.0,)])


def test_updates_passwords_from_file(spark, make_source, tmp_path):
    # All passwords here are made up for the test.
    source = make_source(staff=table("staff_id password", (1, "old"), (2, "kept")))
    csv_path = tmp_path / "passwords.csv"
    csv_path.write_text('1,"new, ""quoted"""\n9,unknown\n')
    updated_df = update_existing_passwords(spark, source, password_file=csv_path)
    assert_rows(
        updated_df, [(1, None, 'new, "quoted"', True), (2, None, "kept", False)]
    )
    for invalid_csv in ("1,first\n1,second\n", "swapped,1\n"):
        csv_path.write_text(invalid_csv)
        with pytest.raises(ValueError, match="staff id of its own"):
            update_existing_passwords(spark, source, password_file=csv_path)


def test_reconciliation_uses_current_target_state(spark, make_source, target):
    source = make_source(
        **SHOP_TABLES, change_log=[make_change_row(1, "rental", "delete", rental_id=3)]
    )
    purge.purge_short_films(spark, source, target)
    missing = [(1, "only_source", []), (2, "only_source", [])]
    assert_rows(reconcile_rentals(spark, source, target), missing)


def test_reconciliation_detects_merge_dropping_unchanged_rows(
    spark, make_source, monkeypatch
):
    source = make_source(
        **SHOP_TABLES, change_log=[make_change_row(1, "rental", "delete", rental_id=3)]
    )
    monkeypatch.setattr(
        "reelshift.sources.target.merge_rows", lambda df, *_: df.limit(0)
    )
    assert reconcile_rentals(spark, source).count() == len(SHOP_TABLES["rental"])


def test_only_valid_city_requests_are_applied(spark, make_source, target):
    changes = [
        make_change_row(1, "city", "put", city_id=6, city="Early", country="Orvanthia"),
        make_change_row(2, "city", "put", city_id=6, city="Late", country="Orvanthia"),
        make_change_row(
            3, "city", "put", city_id=6, city="Misspelt", country="orvanthia"
        ),
        make_change_row(4, "city", "put", city="Keyless"),
    ]
    openings.insert_cities_by_country_name(
        spark, make_source(city=CITIES, change_log=changes), target
    )
    assert_rows(stored(spark, target, "city"), [(5, "Ulm", 2), (6, "Late", 2)])
    rejected_df = stored(spark, target, "rejected_city_requests", "change_id", "reason")
    assert_rows(rejected_df, [(3, "unknown_country"), (4, "no_key")])


def test_open_stores_preserves_other_address_columns_and_rejects_invalid_requests(
    spark, make_source, target
):
    location = {
        "address": "New St",
        "city": "Ulm",
        "country": "Orvanthia",
        "postal_code": "1",
    }
    changes = [
        make_change_row(
            1,
            "store",
            "open",
            store_id=1,
            staff_id=8,
            address_id=7,
            city_id=6,
            **location
        ),
        make_change_row(2, "store", "open", store_id=2, city_id=66, **location),
    ]
    address = table(
        "address_id address district postal_code", (7, "Old St", "North", "007")
    )
    openings.open_stores(
        spark, make_source(city=CITIES, address=address, change_log=changes), target
    )
    assert_rows(stored(spark, target, "city"), [(5, "Ulm", 2), (6, "Ulm", 2)])
    assert_rows(stored(spark, target, "address"), [(7, "New St", "North", 5, "007")])
    assert_rows(stored(spark, target, "store"), [(1, 8, 7)])
    assert_rows(
        stored(spark, target, "rejected_store_openings", "reason"), [("no_address_id",)]
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (relocation.move_stock_to_new_store, [(10, 1, 8, 3, 999, 999, 2)]),
        (
            openings.insert_cities_by_country_name,
            [(5, 5, "New", 2, "replaced"), (6, 6, "New", 2, "inserted")],
        ),
    ],
)
def test_rerun_produces_same_result_and_target_state(
    spark, make_source, target, job, expected
):
    changes = [
        make_change_row(n, "city", "put", city_id=n, city="New", country="Orvanthia")
        for n in (5, 6)
    ]
    inventory = table("inventory_id film_id store_id", (10, 1, 8))
    source = make_source(city=CITIES, inventory=inventory, change_log=changes)
    snapshots = []
    for _ in range(2):
        assert_rows(job(spark, source, target), expected)
        snapshots.append(
            {
                name: to_multiset(stored(spark, target, name))
                for name in Target(spark, target).names()
            }
        )
    assert snapshots[0] == snapshots[1]


def test_interrupted_store_closure_resumes_and_is_idempotent(
    spark, shop_source, target
):
    failing_target = Target(spark, target)
    Migration(spark, shop_source, failing_target).load(STORE).replace = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        close_stores(spark, shop_source, failing_target)
    # The delete cascades to store 2 via its now-deleted manager, so only the saved keys identify it.
    assert_rows(stored(spark, target, "staff", "staff_id"), [(3,)])

    resumed_rows = close_stores(spark, shop_source, target).collect()
    assert Target(spark, target)["rental"].version == failing_target["rental"].version
    assert_rows(stored(spark, target, "store"), [(4, 404, 3)])
    assert_rows(stored(spark, target, "payment", "payment_id"), [(4,), (5,)])
    assert_rows(close_stores(spark, shop_source, target), resumed_rows)
    assert stored(spark, target, "closure_deleted_keys").count() == 18


def test_store_closure_fails_verification_when_table_is_skipped(spark, shop_source):
    faulty_migration = Migration(spark, shop_source)
    faulty_migration.load(RENTAL).replace = lambda *_: None
    with pytest.raises(VerificationError, match="left rows behind in rental$"):
        close_stores(spark, shop_source, faulty_migration.target)


def test_relocation_to_unknown_country_fails_before_any_write(
    spark, make_source, target
):
    store = relocation.NewStore(country="orvanthia")
    with pytest.raises(UnknownCountryError):
        relocation.move_stock_to_new_store(
            spark, make_source(city=CITIES), target, store=store
        )
    assert Target(spark, target).names() == []


def test_relocation_fails_verification_when_inventory_rows_are_lost(
    spark, make_source, monkeypatch
):
    migration = Migration(spark, make_source(**SHOP_TABLES))
    inventory = migration.target.table(INVENTORY)
    monkeypatch.setattr(
        inventory, "replace", lambda df: Table.replace(inventory, df.limit(4))
    )
    with pytest.raises(VerificationError, match="4 of 5 copies"):
        relocation.relocate_inventory(migration, 3)


@pytest.mark.parametrize("stages_done", [1, 2])
def test_interrupted_purge_resumes_and_keeps_existing_orphans(
    spark, make_source, target, stages_done
):
    source = make_source(**SHOP_TABLES)
    first_run = Migration(spark, source, target)
    first_run.run(purge.FILM_CASCADE_TABLES)
    stages = purge.build_short_film_purge(first_run).stages()
    for _ in range(stages_done):
        next(stages)
    assert check_orphan_rentals(spark, Target(spark, target)).count() == 4

    assert_rows(purge.finish_purge(spark, source, target), EXPECTED_PURGE_COUNTS)
    assert Target(spark, target)["film"].version == first_run.target["film"].version
    source_orphans_df = check_orphan_rentals(spark, source)
    assert_rows(check_orphan_rentals(spark, Target(spark, target)), source_orphans_df)


def test_interrupted_purge_retains_film_keys_across_other_writes(
    spark, make_source, target
):
    source = make_source(
        **SHOP_TABLES, change_log=[make_change_row(1, "film", "delete", film_id=3)]
    )
    next(purge.build_short_film_purge(Migration(spark, source, target)).stages())
    purge.cascade_film_deletes(spark, source, target)
    assert purge.purge_short_films(spark, source, target).count() == 5
    assert_rows(stored(spark, target, "inventory", "inventory_id"), [(20,), (40,)])
    assert purge.purge_short_films(spark, source, target).isEmpty()


def test_interrupted_purge_can_restart_with_higher_length_threshold(
    spark, make_source, target
):
    source = make_source(**SHOP_TABLES)
    next(purge.build_short_film_purge(Migration(spark, source, target)).stages())
    deleted_df = purge.purge_short_films(spark, source, target, minutes=61)
    assert_rows(deleted_df.groupBy("film_id").count(), [(1, 5), (2, 3)])


def test_purge_verification_detects_remaining_rentals_after_inventory_is_deleted(
    spark, make_source, monkeypatch
):
    migration = Migration(spark, make_source(**SHOP_TABLES))
    monkeypatch.setattr(
        migration.target.table(RENTAL), "replace_except", lambda *_: None
    )
    with pytest.raises(VerificationError, match="left rows behind in rental"):
        purge.build_short_film_purge(migration).run()


def test_non_cascading_delete_records_deleted_films(spark, make_source, target):
    purge.delete_short_films(spark, make_source(**SHOP_TABLES), target, minutes=61)
    assert Target(spark, target).names() == ["catalogue_purge_deleted_film", "film"]
    assert_rows(
        stored(spark, target, "catalogue_purge_deleted_film", "film_id"), [(1,), (2,)]
    )


def test_remaining_keys_are_saved_per_stage(spark, make_source, target):
    check_none_remaining(spark, make_source(**SHOP_TABLES), target)
    assert_rows(stored(spark, target, "remaining_rental_0"), [(1,), (2,)])
    assert_rows(stored(spark, target, "remaining_rental_2"), [(1,), (2,)])
    assert stored(spark, target, "remaining_rental_3").isEmpty()


def test_detects_film_reinserted_during_later_stage(spark, make_source, monkeypatch):
    original_stages = Cascade.stages

    def stages_with_reinserted_film(cascade):
        film = cascade._migration.loaded(FILM)
        original_df = film.read()
        for spec in original_stages(cascade):
            purged_df = film.read()
            film.replace(original_df if spec is INVENTORY else purged_df)
            yield spec
            film.replace(purged_df)

    monkeypatch.setattr(Cascade, "stages", stages_with_reinserted_film)
    film_audit_df = check_none_remaining(spark, make_source(**SHOP_TABLES)).filter(
        "table_name = 'film'"
    )
    assert_rows(
        film_audit_df.select("stage", "remaining"), [(0, 1), (1, 0), (2, 1), (3, 0)]
    )


def test_summary_refresh_removes_purged_titles(spark, make_source, target):
    source = make_source(**SHOP_TABLES)
    tables.materialize_title_counts(spark, source, target)
    purge.purge_short_films(spark, source, target)
    assert_rows(
        summaries.refresh_summaries_after_purge(spark, source, target),
        [("title", "Short", 2, 0, "removed"), ("title", "Long", 1, 1, "unchanged")],
    )
    assert_rows(stored(spark, target, TITLE_COUNTS.name), [("Long", 1)])


def test_title_counts_are_correct_after_failure_and_rerun(
    spark, make_source, target, monkeypatch
):
    changes = [make_change_row(1, "rental", "put", rental_id=3, inventory_id=30)]
    source = make_source(**SHOP_TABLES, change_log=changes)
    failing_target = Target(spark, target)
    monkeypatch.setattr(failing_target.table(TITLE_COUNTS), "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        summaries.maintain_title_counts(spark, source, failing_target)
    for _ in range(2):
        summaries.maintain_title_counts(spark, source, target)
        assert_rows(
            stored(spark, target, TITLE_COUNTS.name), [("Short", 2), ("Odd", 1)]
        )
