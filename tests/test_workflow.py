"""Tests for the end-to-end workflow, its side outputs and the CLI."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reelshift import cli
from reelshift.jobs import JOBS
from reelshift.model import RENTAL, SOURCE_TABLES, TARGET_TABLES
from reelshift.plans.audits.integrity import check_references
from reelshift.plans.audits.pruning import prune_orphans
from reelshift.plans.end_to_end import migrate_report_maintain
from reelshift.plans.reports.ad_hoc import run_query
from reelshift.plans.reports.export import export_customer_list_text
from reelshift.sources import Target, open_source
from reelshift.sql import equivalent_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_change_row,
    sample_data_dir,
    table,
)

REPORTS = [
    "inventory_total",
    "films_per_store",
    "top_actors",
    "revenue_per_staff",
    "top_renters",
    "top_spenders",
    "top_films",
    "top_categories",
    "customer_preview",
]
UNTOUCHED_TABLES = {
    "film_actor": "migrate_film_actor",
    "actor": "migrate_actor",
    "payment": "migrate_payment",
    "customer": "migrate_customer",
    "country": "migrate_country",
    "customer_list": "materialize_customer_list",
    "film_rental_count_by_title": "materialize_title_counts",
    "category_rental_count": "materialize_category_counts",
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the end-to-end workflow and return its target."""
    target_dir = tmp_path_factory.mktemp("workflow")
    migrate_report_maintain(spark, sample_data_dir("sf0.01"), str(target_dir))
    return Target(spark, target_dir)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("name", UNTOUCHED_TABLES)
def test_maintenance_leaves_other_tables_unchanged(finished, name):
    sql = equivalent_sql(JOBS[UNTOUCHED_TABLES[name]])
    assert_matches_sql(finished[name].read(), sample_data_dir("sf0.01"), sql)


def test_target_reflects_all_maintenance_changes(finished):
    assert {layout.name for layout in TARGET_TABLES} <= set(finished.names())
    inventory_sql = """
        SELECT inventory_id, 3::BIGINT AS store_id, film_id
        FROM inventory ANTI JOIN (FROM film WHERE length < 60) USING (film_id)
    """
    staff_sql = f"SELECT * EXCLUDE (outcome) FROM ({equivalent_sql(JOBS['rotate_staff_passwords'])})"
    for name, sql in {"inventory": inventory_sql, "staff": staff_sql}.items():
        assert_matches_sql(finished[name].read(), sample_data_dir("sf0.01"), sql)
    assert_rows(finished["store"].read().filter("store_id = 3"), [(3, 1, 999)])


def test_workflow_resumes_from_failed_purge_step(spark, shop_source, target):
    failing_target = Target(spark, target)
    failing_target.table(RENTAL).replace_except = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        migrate_report_maintain(spark, shop_source, failing_target)
    versions = {name: failing_target[name].version for name in failing_target.names()}

    insert_counts = [(name, 3, 1, 0, 4) for name in ("city", "address", "store")]
    purge_counts = [
        ("film", 3, 0, 1, 2),
        ("inventory", 4, 0, 1, 3),
        ("rental", 7, 0, 2, 5),
    ]
    row_counts_df = migrate_report_maintain(spark, shop_source, target)
    assert_rows(row_counts_df, [("staff", 3, 0, 0, 3), *insert_counts, *purge_counts])
    resumed_target = Target(spark, target)
    assert [
        name for name in versions if resumed_target[name].version != versions[name]
    ] == ["rental"]


def test_cli_flag_is_false_unless_passed():
    assert not cli.parse_arguments(["migrate_all", "--source", "x"]).overwrite
    assert cli.parse_arguments(
        ["migrate_all", "--source", "x", "--overwrite"]
    ).overwrite


def test_prune_orphans_restores_referential_integrity_without_data_loss(
    spark, awkward_source, target
):
    prune_orphans(spark, awkward_source, target)
    source = open_source(spark, awkward_source)
    output = Target(spark, target)
    valid_tables = {
        name[6:]: output[name].read()
        for name in output.names()
        if name.startswith("sound_")
    }
    for name, valid_df in valid_tables.items():
        assert_rows(
            valid_df.union(output[f"pruned_{name}"].read().drop("distance")),
            source[name],
        )
    audit_df = check_references(
        spark, {name: source[name] for name in SOURCE_TABLES} | valid_tables
    )
    assert {row.child_table for row in audit_df.collect() if row.orphan_rows} <= {
        "film_actor",
        "city",
    }


def test_exported_files_concatenate_into_one_document(spark, awkward_source, tmp_path):
    output_dir = tmp_path / "list"
    lines_df = export_customer_list_text(spark, awkward_source, folder=output_dir)
    document = b"".join(
        file.read_bytes() for file in sorted(output_dir.glob("*.txt"))
    ).decode()
    header, separator, *records, trailing_text = document.split("\n")
    assert header.split() == "id name address zip phone city country notes sid".split()
    assert (len(header), header.index("zip"), separator, trailing_text) == (
        144,
        67,
        "-" * 144,
        "",
    )
    assert sorted(records) == sorted(row.line for row in lines_df.collect())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_customer_list_text(spark, awkward_source, folder=output_dir)


def test_sql_for_normalized_schema_runs_on_denormalized_tables(spark):
    source = sample_data_dir("sf0.01")
    sql = """
        WITH rented AS (SELECT film_id FROM rental JOIN inventory USING (inventory_id))
        SELECT name, count(*) AS rental_count
        FROM rented JOIN film_category USING (film_id) JOIN category USING (category_id)
        WHERE name IS DISTINCT FROM '{braces}'
        GROUP BY name ORDER BY rental_count DESC, name LIMIT 3;
    """
    expected = JOBS["top_categories_live"](spark, source).collect()
    assert run_query(spark, source, sql=sql).collect() == expected
    assert not [view for view in spark.catalog.listTables() if view.isTemporary]


def test_sql_runs_on_target(spark, finished):
    sql = """
        SELECT city, country, name IS NOT NULL
        FROM store JOIN address USING (address_id) JOIN city USING (city_id)
        JOIN staff_list ON id = manager_staff_id
        WHERE store_id = 3
    """
    assert_rows(run_query(spark, finished, sql=sql), [("Quellmoor", "Orvanthia", True)])


def test_cli_passes_options_and_writes_result(command, tmp_path):
    output_args = ["--output", tmp_path / "out", "--format", "json"]
    command(
        "top_renters", "--source", sample_data_dir("sf0.001"), "--k", 2, *output_args
    )
    lines = [
        line
        for file in tmp_path.glob("out/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line)["position"] for line in lines] == [1, 2]


def test_cli_reads_from_target_when_source_is_omitted(command, finished):
    stdout = command("films_per_store", "--target", finished.path)
    assert [line.split("|")[1].strip() for line in stdout.splitlines()[3:-2]] == ["3"]


def test_cli_creates_store_from_options_and_compacts_target(
    spark, command, make_source, target
):
    source = make_source(city=table("city_id country_id country", (1, 4, "Elsewhere")))
    store_args = [
        "--store-id",
        77,
        "--country",
        "Elsewhere",
        "--address",
        "Stra\u00dfe 1",
    ]
    command(
        "move_stock_to_new_store", "--source", source, "--target", target, *store_args
    )
    unused_dirs = command("compact", "--target", target).split()
    table_names = [
        Path(path).name.split("-")[0] for path in unused_dirs if Path(path).is_dir()
    ]
    assert table_names == sorted(
        ["address", "city", "store"] * 2 + ["inventory_store_audit"]
    )
    assert "Stra\u00dfe 1" in command("show", "address", "--target", target)
    assert_rows(Target(spark, target)["store"].read(), [(77, 1, 999)])


def test_passwords_are_neither_printed_nor_logged(command, make_source, target, caplog):
    # Both passwords are made up for the test.
    password_change = make_change_row(
        1, "staff", "patch", staff_id=1, set_columns=["password"]
    )
    staff = table("staff_id password", (1, "secret-old"), (2, "secret-old"))
    source = make_source(
        staff=staff, change_log=[{**password_change, "password": "secret-new"}]
    )
    with caplog.at_level(logging.DEBUG):
        stdout = command(
            "rotate_staff_passwords", "--source", source, "--target", target
        )
    journal_text = "".join(file.read_text() for file in Path(target).rglob("*.json"))
    assert "updated" in stdout and "secret-" not in stdout + caplog.text + journal_text


def test_cli_requires_source_or_target():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["top_films"])
