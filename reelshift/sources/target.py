"""The target store: a namespace of Parquet tables that support upserts by key.

Spark cannot update Parquet files or overwrite a folder that it is reading, so every write goes
to a new folder, which is then committed to the table's journal. A job that fails mid-write leaves
the table unchanged, and a DataFrame that was read earlier keeps its snapshot. This module never
deletes files.

    <target>/tables/<table>/0000000003.json   schema, key and active data folders
    <target>/data/<table>-<id>/               a full snapshot or a batch of upserts
    <target>/runs/<job>/                      completion status of a multi-write job
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.files import Folder
from reelshift.model import Layout
from reelshift.operators.changes import DELETED, latest_per_key, merge_rows
from reelshift.scratch import ScratchFolder
from reelshift.sources.journal import Journal

log = logging.getLogger(__name__)

T = TypeVar("T")

# Compact once pending changes exceed both this size and this fraction of the base data size.
FOLD_ABOVE_BYTES = 8 * 2**20
COMPACTION_THRESHOLD_RATIO = 0.25
MAX_CHANGE_FOLDERS = 16


def _serialize_layout(layout: Layout) -> dict:
    return {"key": list(layout.key), "columns": dict(layout.columns)}


class Table:
    """A target table. Input rows must be unique by key; a null key fails the write.

    Every write can carry a `note`, metadata that is committed atomically with the rows. Jobs use
    it to identify their own writes after a restart.
    """

    def __init__(self, data: Folder, journal: Journal, layout: Layout):
        self.layout = layout
        self._data = data
        self._journal = journal
        self._size = lru_cache(data.size)
        self._change_layout = layout.with_columns(
            **{DELETED: "boolean", "_version": "bigint"}
        )
        self.definition = journal.latest.get("definition", _serialize_layout(layout))

    @property
    def version(self) -> int:
        """The current version, which increases with every write; 0 if the table does not exist."""
        return self._journal.length

    @property
    def is_loaded(self) -> bool:
        """Whether any write has been committed, including an empty one."""
        return "rows" in self._journal.latest

    @property
    def note(self) -> dict:
        """The commit metadata of the latest write."""
        return self._journal.latest.get("note") or {}

    def folders(self, kind: str) -> list[str]:
        """Return the Parquet folders holding the table's base `rows` or its pending `changes`."""
        return [self._data / name for name in self._listed(kind)]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._journal.append(definition=self.definition)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        base_df = self._scan(self._listed("rows"), self.layout)
        change_folders = self._listed("changes")
        return (
            merge_rows(base_df, self._net_changes(change_folders), self.layout.key)
            if change_folders
            else base_df
        )

    def replace(self, rows: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._publish(rows=[self._write(rows, self.layout)], changes=[], note=note)

    def upsert(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Upsert full rows by key and delete those flagged `DELETED`. Other rows are unchanged.

        The cost scales with the size of `rows` rather than the table, unless the write triggers
        compaction. Returns the rows as stored, so that the caller need not recompute them.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        if not self.is_loaded:
            self.replace(rows.filter(f"NOT {DELETED}"), note)
            return self.read().withColumn(DELETED, F.lit(False))
        change_folder = self._write_changes(rows)
        self._publish(changes=[*self._listed("changes"), change_folder], note=note)
        self._fold_if_due()
        return self._net_changes([change_folder])

    def replace_except(
        self,
        rows: DataFrame,
        condition: Column,
        side_table: "Table",
        note: dict | None = None,
    ) -> None:
        """Overwrite `side_table` with the rows matching `condition` and this table with the rest.

        The split takes one pass, and a null condition counts as false. `side_table` is committed
        first, so no row is ever missing from both tables.
        """
        columns = {
            **self.layout.columns,
            **side_table.layout.columns,
            "set_aside": "boolean",
        }
        flagged_df = rows.withColumn("set_aside", F.coalesce(condition, F.lit(False)))
        folder = self._write(
            flagged_df, Layout(self.layout.name, (), columns), ["set_aside"]
        )
        for table, flag in ((side_table, "true"), (self, "false")):
            partition = f"{folder}/set_aside={flag}"
            table._publish(
                rows=[partition] if self._data.has(partition) else [],
                changes=[],
                note=note,
            )

    def compact(self) -> None:
        """Merge pending changes into the base data, so that reads are plain scans again."""
        if self._listed("changes"):
            self.replace(self.read(), self.note)

    def _fold_if_due(self) -> None:
        change_folders = self._listed("changes")
        sizes = [self._size(name) for name in change_folders]
        table_size = sum(map(self._size, self._listed("rows")))
        if sum(sizes) > max(FOLD_ABOVE_BYTES, COMPACTION_THRESHOLD_RATIO * table_size):
            self.compact()
        elif len(change_folders) > MAX_CHANGE_FOLDERS:
            # Skip leading folders larger than all later ones combined to limit write amplification.
            start = 0
            while start < len(change_folders) - 2 and sizes[start] > sum(
                sizes[start + 1 :]
            ):
                start += 1
            merged_folder = self._write_changes(
                self._net_changes(change_folders[start:])
            )
            self._publish(changes=[*change_folders[:start], merged_folder])

    def _listed(self, kind: str) -> list[str]:
        return self._journal.latest.get(kind, [])

    def _scan(self, folders: list[str], layout: Layout) -> DataFrame:
        spark = self._data.spark
        if folders:
            return spark.read.schema(layout.ddl).parquet(
                *(self._data / name for name in folders)
            )
        nulls = [
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in layout.columns.items()
        ]
        return spark.range(0).selectExpr(*nulls)

    def _net_changes(self, folders: list[str]) -> DataFrame:
        changes = self._scan(folders, self._change_layout)
        if len(folders) == 1:
            return changes.drop("_version")
        return latest_per_key(changes, self.layout.key, ["_version"])

    def _write_changes(self, rows: DataFrame) -> str:
        return self._write(
            rows.withColumn("_version", F.lit(self.version)), self._change_layout
        )

    def _write(
        self, rows: DataFrame, layout: Layout, partition_by: Sequence[str] = ()
    ) -> str:
        def build_cast_expr(column: str) -> str:
            expr = f"CAST(`{column}` AS {layout.columns[column]})"
            if column in layout.key:
                expr = f"coalesce({expr}, raise_error('null key in {layout.name}.{column}'))"
            return f"{expr} AS `{column}`"

        name = f"{layout.name}-{uuid.uuid4().hex}"
        rows = rows.selectExpr(*map(build_cast_expr, layout.columns))
        # Sorting by key lets selective key filters skip most pages using Parquet statistics.
        sort_columns = [*partition_by, *self.layout.key]
        writer = (
            rows.sortWithinPartitions(sort_columns) if sort_columns else rows
        ).write
        writer.parquet(self._data / name, partitionBy=list(partition_by))
        return name

    def _publish(self, **state: object) -> None:
        self._journal.append(definition=self.definition, **state)
        log.info("%s is at version %d", self.layout.name, self.version)


class Run:
    """A resumable run of a multi-table job. It persists across restarts until it is finished.

    The job passes `note` with each write and skips the tables for which `wrote` returns True.
    """

    def __init__(self, journal: Journal, job: str):
        self._journal = journal
        if journal.latest.get("finished", True):
            journal.append(
                run=f"{job}-{uuid.uuid4().hex}", attempt=1, finished=False, stages=[]
            )
        else:
            journal.append(attempt=journal.latest["attempt"] + 1)
            log.info("resuming %s, attempt %d", job, journal.latest["attempt"])
        self.note = {"run": journal.latest["run"], "attempt": journal.latest["attempt"]}
        self._stages: list[list] = []

    def wrote(self, table: Table) -> bool:
        """Return whether this run committed the table's latest write."""
        return table.note.get("run") == self.note["run"]

    def stage(self, name: str, action: Callable[[], T]) -> T:
        """Run the next stage, unless an earlier attempt completed it after the same prior stages.

        The result of `action` is persisted as JSON, so that later attempts can reuse it.
        """
        completed_stages = self._journal.latest.get("stages", [])[len(self._stages) :]
        if completed_stages and completed_stages[0][0] == name:
            log.info("%s: done already", name)
            self._stages.append(completed_stages[0])
        else:
            log.info("%s", name)
            self._stages.append([name, action()])
            self._journal.append(stages=self._stages)
        return self._stages[-1][1]

    def finish(self) -> None:
        self._journal.append(finished=True)


class Target:
    """A namespace of keyed tables stored at `path`, or in a new scratch folder by default.

    An instance sees each table's snapshot as of first access, plus its own writes. Reopen the
    target to see what other jobs have written since.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            ScratchFolder(spark, "target").path
            if path is None
            else str(path).rstrip("/")
        )
        self._data = Folder(spark, f"{self.path}/data")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        """Return an existing table with its declared layout."""
        if name in self._tables:
            return self._tables[name]
        definition = self._journal(name).latest.get("definition")
        if definition is None:
            raise KeyError(f"the target has no table {name}")
        return self.table(Layout(name, tuple(definition["key"]), definition["columns"]))

    def table(self, layout: Layout) -> Table:
        """Return the table for `layout`. A new table is created on its first write."""
        if layout.name not in self._tables:
            self._tables[layout.name] = Table(
                self._data, self._journal(layout.name), layout
            )
        table = self._tables[layout.name]
        if table.definition != _serialize_layout(layout):
            raise ValueError(
                f"table {layout.name} exists with another layout: {table.definition}"
            )
        return table

    def names(self) -> list[str]:
        return Folder(self.spark, f"{self.path}/tables").names()

    def save(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Save a report or other output, replacing its previous version, and read it back."""
        table = self.table(Layout(name, tuple(key), dict(rows.dtypes)))
        table.replace(rows)
        return table.read()

    def run(self, job: str) -> Run:
        """Resume the unfinished run of `job` if there is one, and otherwise start a new one."""
        return Run(Journal(self.spark, f"{self.path}/runs/{job}"), job)

    def unused_folders(self) -> list[str]:
        """List data folders from old versions and uncommitted writes, for a retention policy."""
        referenced = {
            folder.rsplit("/set_aside=", 1)[0]
            for name in self.names()
            for kind in ("rows", "changes")
            for folder in self[name].folders(kind)
        }
        return sorted({self._data / name for name in self._data.names()} - referenced)

    def _journal(self, table: str) -> Journal:
        return Journal(self.spark, f"{self.path}/tables/{table}")


TargetLike = Target | str | None


def open_target(spark: SparkSession, target: TargetLike) -> Target:
    return target if isinstance(target, Target) else Target(spark, target)
