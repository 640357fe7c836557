from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelshift import scratch
from reelshift.model import Layout
from reelshift.operators.changes import DELETED
from reelshift.sources import Target
from reelshift.sources import target as target_module
from reelshift.sources.journal import Journal
from tests.support import assert_rows, executed_plan

NOTES = Layout("notes", ("id",), {"id": "bigint", "text": "string"})


@pytest.fixture
def rows(spark):
    def make_df(*records):
        flagged_records = [(key, text, text == "gone") for key, text in records]
        return spark.createDataFrame(
            flagged_records, f"{NOTES.ddl}, {DELETED} boolean"
        ).coalesce(1)

    return make_df


@pytest.fixture
def reopen(spark, target):
    """Return a function that reopens the table from storage, as a new job would."""
    return lambda: Target(spark, target).table(NOTES)


def test_created_table_is_empty_and_persists_its_layout(spark, target, reopen):
    reopen().create()
    reopen().create()
    table = Target(spark, target)["notes"]
    assert (table.version, table.is_loaded, table.layout.key) == (1, False, ("id",))
    assert table.read().dtypes == list(NOTES.columns.items()) and table.read().isEmpty()
    with pytest.raises(ValueError, match="another layout"):
        Target(spark, target).table(NOTES.with_columns(text="int"))
    with pytest.raises(KeyError):
        Target(spark, target)["other"]


def test_upsert_updates_inserts_deletes_and_preserves_other_rows(rows, reopen):
    reopen().upsert(rows((1, "a"), (2, "b"), (3, "c"), (9, "gone")))
    snapshot_df = reopen().read()
    reopen().upsert(rows((1, None), (2, "gone"), (4, "d"), (8, "gone")))
    reopen().upsert(rows((2, "back"), (4, "gone")))
    assert_rows(reopen().read(), [(1, None), (2, "back"), (3, "c")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b"), (3, "c")])
    assert set(snapshot_df.inputFiles()) < set(reopen().read().inputFiles())


def test_accumulated_changes_are_compacted(rows, reopen, monkeypatch):
    monkeypatch.setattr(target_module, "MAX_CHANGE_FOLDERS", 2)
    table = reopen()
    for batch in [(1, "a"), (2, "b"), (1, "gone"), (2, "c")]:
        table.upsert(rows(batch))
    assert len(table.folders("changes")) == 1
    table.upsert(rows((2, "d")))
    assert_rows(table.read(), [(2, "d")])

    monkeypatch.setattr(target_module, "FOLD_ABOVE_BYTES", 0)
    table.upsert(rows((3, "e")), note={"batch": 5})
    assert_rows(reopen().read(), [(2, "d"), (3, "e")])
    assert reopen().note == {"batch": 5} and "Join" not in executed_plan(
        reopen().read()
    )


def test_compacting_small_batches_does_not_rewrite_large_batch(
    rows, reopen, monkeypatch
):
    monkeypatch.setattr(target_module, "MAX_CHANGE_FOLDERS", 2)
    table = reopen()
    table.replace(rows((-1, "first")))
    table.upsert(rows(*((key, "large") for key in range(5000))))
    (large_batch_dir,) = table.folders("changes")
    for batch in [(1, "gone"), (2, "small"), (2, "smaller")]:
        table.upsert(rows(batch))
    assert table.folders("changes")[:-1] == [large_batch_dir]
    assert_rows(
        table.read().filter("id < 3"), [(-1, "first"), (0, "large"), (2, "smaller")]
    )


def test_failed_write_leaves_table_unchanged(rows, reopen):
    reopen().replace(rows((1, "a")))
    with pytest.raises(SparkRuntimeException, match="null key in notes.id"):
        reopen().upsert(rows((2, "b"), (None, "c")))
    assert_rows(reopen().read(), [(1, "a")])


def test_stale_writer_fails_on_commit_conflict(rows, reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    concurrent_writer.replace(rows((1, "quick")))
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows((1, "slow")))
    assert_rows(reopen().read(), [(1, "quick")])


def test_replace_except_keeps_null_predicate_rows_and_tracks_shared_directory(
    spark, target, rows
):
    target_db = Target(spark, target)
    table = target_db.table(NOTES)
    excluded_table = target_db.table(NOTES.renamed("aside"))
    table.replace_except(
        rows((1, "a"), (2, "b"), (3, None)), F.col("text") == "b", excluded_table
    )
    assert_rows(table.read(), [(1, "a"), (3, None)])
    assert_rows(excluded_table.read(), [(2, "b")])

    table.replace(rows((4, "d")))
    assert target_db.unused_folders() == []
    table.replace_except(table.read(), F.lit(False), excluded_table)
    assert excluded_table.read().isEmpty() and len(target_db.unused_folders()) == 2


def test_run_is_resumed_until_marked_finished(spark, target, rows, reopen):
    first_attempt = Target(spark, target).run("job")
    reopen().replace(rows((1, "a")), first_attempt.note)
    second_attempt = Target(spark, target).run("job")
    assert second_attempt.note["attempt"] == 2 and second_attempt.wrote(reopen())
    second_attempt.finish()
    assert not Target(spark, target).run("job").wrote(reopen())


def test_journal_finds_latest_entry_at_any_length(spark, target):
    for number in range(1, 19):
        Journal(spark, target).append(number=number)
        assert Journal(spark, target).latest == {"number": number}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_directories(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_own_folders", [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dir = Path(
        scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    ).parent
    unrelated_dir = scratch_dir.with_name("someone-elses")
    unrelated_dir.mkdir()
    scratch.release_scratch()
    assert (
        scratch_dir.is_relative_to(checkpoint_dir)
        and not scratch_dir.exists()
        and unrelated_dir.exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
