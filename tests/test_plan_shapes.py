"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from reelshift.jobs import JOBS
from reelshift.model import COPIED_TABLES, COUNTRY, FILM_ACTOR, RENTAL, SOURCE_TABLES
from reelshift.plans.migration.extracts import extract
from reelshift.sources import open_source
from reelshift.sources.change_log import compact_to_rows
from tests.support import executed_plan, sample_data_dir, settings


@pytest.fixture
def source(spark, no_broadcasts):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield open_source(spark, sample_data_dir("sf0.001"))


def columns_read(plan, table_name):
    read_schemas = re.findall(
        rf"/{table_name}\.parquet\].*ReadSchema: struct<(.*)>", plan
    )
    return {
        column for schema in read_schemas for column in re.findall(r"(\w+):", schema)
    }


def operators_above_scan(plan, table_name):
    """Return the operator names between the scan of `table_name` and its first shuffle."""
    lines = plan.splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if f"/{table_name}.parquet]" in line
    )
    operators = [re.search(r"\w+", line)[0] for line in reversed(lines[:scan_index])]
    return operators[: operators.index("Exchange")]


def test_initial_load_shuffles_only_tables_needing_deduplication(source):
    shuffled = [
        t for t in COPIED_TABLES if "Exchange" in executed_plan(extract(source, t))
    ]
    assert shuffled == [FILM_ACTOR, COUNTRY]


@pytest.mark.parametrize(
    "job, fact, columns",
    [
        ("top_spenders", "payment", {"customer_id", "amount"}),
        ("revenue_per_staff", "payment", {"staff_id", "amount"}),
        ("revenue_by_place", "payment", {"customer_id", "amount"}),
        ("top_films_live", "rental", {"inventory_id"}),
        ("top_titles_per_store", "rental", {"inventory_id"}),
        ("store_scorecard", "rental", {"inventory_id"}),
        ("purge_manifest", "rental", {"inventory_id"}),
    ],
)
def test_fact_tables_are_pruned_and_aggregated_before_shuffle(
    spark, source, job, fact, columns
):
    plan = executed_plan(JOBS[job](spark, source))
    assert columns_read(plan, fact) == columns
    assert "HashAggregate" in operators_above_scan(plan, fact)


def test_length_filter_is_pushed_down(spark, source):
    plan = executed_plan(JOBS["purge_manifest"](spark, source))
    assert "LessThan(length,60)" in plan
    assert columns_read(plan, "film") == {"film_id", "title", "length"}


def test_change_log_compaction_pushes_down_filters_and_aggregates_before_shuffle(
    source,
):
    plan = executed_plan(compact_to_rows(source["change_log"], RENTAL, "put", "delete"))
    assert "EqualTo(table_name,rental)" in plan
    assert "password" not in columns_read(plan, "change_log")
    assert any(
        op.endswith("Aggregate") for op in operators_above_scan(plan, "change_log")
    )


@pytest.mark.parametrize(
    "job", ["rentals_by_customer", "prune_orphans", "cascade_store_closures"]
)
def test_job_scans_rentals_at_most_twice_across_all_actions(spark, source, job):
    rentals_df = source["rental"].withColumns(
        {key: F.expr(f"if(rental_id % 3 = 0, 1, {key})") for key in RENTAL.values}
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {name: source[name] for name in SOURCE_TABLES}
    JOBS[job](
        spark, tables | {"rental": rentals_df.mapInArrow(count_rows, rentals_df.schema)}
    ).collect()
    assert 1 <= rows_read.value / rentals_df.count() <= 2
