"""Streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelshift.plans.reports.business import top_categories
from reelshift.sources import Table, Target
from reelshift.streaming import replication, totals
from reelshift.streaming.runner import MicroBatchConfig
from tests.shop import make_shop_tables
from tests.support import (
    assert_rows,
    make_change_row,
    count_scanned_rows,
    table,
    write_table,
)

STREAM_SOURCE_TABLES = {
    replication.stream_replicate_rentals: "change_log",
    replication.stream_replicate_payments: "change_log",
    replication.stream_replicate_inventory: "change_log",
    replication.stream_customer_list: "change_log",
    totals.stream_change_volume: "change_log",
    totals.stream_revenue_per_staff: "payment",
    totals.stream_category_counts: "rental",
}


def write_stream_input(source, table_name, file_stem, rows):
    write_table(
        Path(source) / f"{table_name}.parquet" / f"{file_stem}.parquet",
        table_name,
        rows,
    )


def test_late_put_does_not_restore_deleted_rental(spark, make_source, target):
    source = make_source(
        change_log=[make_change_row(9, "rental", "delete", rental_id=1)]
    )
    replication.stream_replicate_rentals(spark, source, target)
    late_changes = [
        make_change_row(1, "rental", "put", rental_id=1),
        make_change_row(2, "rental", "put", rental_id=2),
    ]
    write_stream_input(source, "change_log", "late", late_changes)
    rentals_df = replication.stream_replicate_rentals(spark, source, target)
    assert_rows(rentals_df, [(2, None, None, None)])


def test_payments_catch_up_with_ledger_after_crash_between_writes(
    spark, make_source, target, monkeypatch
):
    large_amount = Decimal("16777217.01")
    changes = [
        make_change_row(n, "payment", "put", payment_id=n % 2, amount=large_amount + n)
        for n in (3, 0, 1)
    ]
    source = make_source(
        payment=table("payment_id amount", (1, 5), (2, 6)), change_log=changes
    )
    original_upsert = Table.upsert

    def fail_on_payment_upsert(self, df, note=None):
        if self.layout.name == "payment" and self.is_loaded:
            raise RuntimeError("power cut")
        return original_upsert(self, df, note)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", fail_on_payment_upsert)
        replication.stream_replicate_payments(spark, source, target)
    ledger_df = replication.stream_replicate_payments(spark, source, target)
    float_payments_df = Target(spark, target)["payment"].read()
    assert_rows(
        ledger_df.select("payment_id", "amount"),
        [(0, large_amount), (1, large_amount + 3), (2, 6)],
    )
    assert_rows(
        float_payments_df.select("payment_id", "amount"),
        [(0, 16777218), (1, 16777220), (2, 6)],
    )


def test_late_inventory_changes_apply_only_to_columns_without_newer_writes(
    spark, make_source, target
):
    def make_patch(sequence_number, inventory_id, **values):
        values |= {"inventory_id": inventory_id, "set_columns": [*values]}
        return make_change_row(sequence_number, "inventory", "patch", **values)

    inventory = table("inventory_id store_id film_id", (1, 1, 1), (2, 2, 2))
    changes = [make_patch(8, 1, store_id=8), make_patch(9, 2, store_id=9)]
    source = make_source(inventory=inventory, change_log=changes)
    first_run_df = replication.stream_replicate_inventory(spark, source, target)
    assert_rows(first_run_df, [(1, 8, 1), (2, 9, 2)])
    late_changes = [
        make_patch(1, 1, store_id=5, film_id=5),
        make_change_row(2, "inventory", "delete", inventory_id=2),
    ]
    write_stream_input(source, "change_log", "late", late_changes)
    second_run_df = replication.stream_replicate_inventory(spark, source, target)
    assert_rows(second_run_df, [(1, 8, 5), (2, 9, None)])


def test_category_report_reflects_streamed_rentals(spark, make_source, target):
    source = make_source(**make_shop_tables())
    assert top_categories(spark, source, target).first() == (1, "Drama", 6)
    write_stream_input(
        source, "rental", "more", table("rental_id inventory_id", (8, 20), (9, 20))
    )
    totals.stream_category_counts(spark, source, target)
    assert top_categories(spark, source, target).first() == (1, "Action", 7)


def test_small_batch_avoids_full_scan_of_addresses_and_customers(
    spark, make_source, monkeypatch
):
    source = make_source(
        address=[{"address_id": n * 7919 % 20_000} for n in range(20_000)],
        rental_customer=[
            {"customer_id": n, "address_id": n * 31 % 20_000} for n in range(20_000)
        ],
        change_log=[
            make_change_row(n, "address", "patch", address_id=n) for n in (5, 17_000)
        ],
    )
    original_upsert = Table.upsert
    scanned_row_counts = []

    def measure_and_upsert(self, df, note=None):
        scanned_row_counts.append(count_scanned_rows(df))
        return original_upsert(self, df, note)

    monkeypatch.setattr(Table, "upsert", measure_and_upsert)
    replication.stream_customer_list(spark, source)
    assert 0 < scanned_row_counts[-1] < 5000


def test_rentals_without_matching_film_are_quarantined(spark, make_source, target):
    source = make_source(
        film=[{"film_id": 1}],
        inventory=table("inventory_id film_id", (1, 1), (2, 404), (3, None)),
        rental=table(
            "rental_id inventory_id", (1, 1), (2, 2), (3, 3), (4, 404), (5, None)
        ),
    )
    totals.stream_category_counts(spark, source, target)
    unmatched_df = Target(spark, target)["rentals_without_film"].read()
    assert_rows(unmatched_df.select("rental_id"), [(2,), (3,), (4,), (5,)])


def test_running_stream_processes_new_files(spark, tmp_path, target):
    (tmp_path / "change_log.parquet").mkdir()
    write_table(
        tmp_path / "arriving", "change_log", [make_change_row(1, "film", "delete")] * 2
    )
    with ThreadPoolExecutor(1) as pool:
        batch_config = MicroBatchConfig(every="100 milliseconds")
        future = pool.submit(
            totals.stream_change_volume, spark, tmp_path, target, pace=batch_config
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (tmp_path / "arriving").rename(
            tmp_path / "change_log.parquet" / "first.parquet"
        )
        for query in spark.streams.active:
            while query.isActive and not any(
                p.numInputRows for p in query.recentProgress
            ):
                time.sleep(0.1)
            query.stop()
        assert_rows(future.result().drop("hour_start"), [("film", "delete", 1)])


def test_stream_preserves_session_config_and_leaves_no_active_queries(
    spark, bare_source
):
    original_conf = spark.conf.getAll
    totals.stream_change_volume(spark, bare_source)
    assert spark.conf.getAll == original_conf and not spark.streams.active
