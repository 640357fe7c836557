"""Tests for restoring rows deleted by a purge."""

import pytest

from reelshift.operators.frames import single_row
from reelshift.plans.maintenance.purge import (
    purge_short_films,
    restore_purged_films,
    build_short_film_purge,
)
from reelshift.plans.migration.loader import Migration
from reelshift.sources import Target
from tests.support import assert_rows, table


@pytest.fixture
def source(make_source):
    return make_source(
        film=table("film_id length", (1, 30), (2, 50), (3, 90)),
        inventory=table(
            "inventory_id store_id film_id", (10, 1, 1), (11, 1, 1), (20, 1, 2)
        ),
        rental=table("rental_id inventory_id", (100, 10), (200, 20), (300, None)),
    )


def test_restores_deleted_rows_without_overwriting_newer_writes(spark, source, target):
    purge_short_films(spark, source, target, minutes=40)
    reused_key_df = single_row(spark, inventory_id=11, store_id=2, film_id=3)
    Target(spark, target)["inventory"].upsert(reused_key_df)
    expected_inventory = [("inventory", 10, 1, True), ("inventory", 11, 1, False)]
    for _ in range(2):
        restored_df = restore_purged_films(spark, source, target)
        assert_rows(
            restored_df,
            [("film", 1, 1, True), *expected_inventory, ("rental", 100, 1, True)],
        )
    tables = Target(spark, target)
    assert_rows(tables["inventory"].read(), [(10, 1, 1), (11, 2, 3), (20, 1, 2)])
    assert_rows(tables["rental"].read().select("rental_id"), [(100,), (200,), (300,)])


def test_rolling_back_interrupted_purge_does_not_undo_previous_purge(
    spark, source, target
):
    purge_short_films(spark, source, target, minutes=40)
    next(build_short_film_purge(Migration(spark, source, target)).stages())
    assert_rows(restore_purged_films(spark, source, target), [("film", 2, 2, True)])
    assert_rows(Target(spark, target)["inventory"].read(), [(20, 1, 2)])


def test_restore_without_prior_purge_raises(spark, source, target):
    with pytest.raises(KeyError, match="no record of a purge"):
        restore_purged_films(spark, source, target)
