"""Cascading deletes that can safely resume after a restart."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.errors import VerificationError
from reelshift.model import Layout, get_foreign_key
from reelshift.operators.frames import count_as, build_table_report
from reelshift.operators.keys import find_child_rows, find_orphans, select_parent_keys
from reelshift.operators.skew import lookup_join
from reelshift.plans.migration.loader import Migration
from reelshift.sources import Table

_DELETE_CONDITION = "cause IS NOT NULL"


class Cascade:
    """A cascading delete over a `chain` of tables, each of which references the previous one.

    `mark_for_deletion` adds a `cause` column to the root table: the row's key if it should be
    deleted, and null otherwise. A child row is deleted if it references a deleted row, and
    inherits its cause. Rows with a null foreign key and existing orphans are therefore retained.

    Each table is split into retained and deleted rows in one pass. Deleted rows are written to the
    deletion log `<name>_deleted_<table>` before the table changes. The next table needs only that
    log, so an interrupted cascade can resume even after its root rows have been deleted.
    """

    def __init__(
        self,
        migration: Migration,
        name: str,
        chain: Sequence[Layout],
        mark_for_deletion: Callable[[DataFrame], DataFrame],
    ):
        self.chain = tuple(chain)
        self._migration = migration
        self._name = name
        self._condemn = mark_for_deletion
        self._parents = dict(zip(self.chain[1:], self.chain))

    def run(self) -> "Cascade":
        """Run and verify the cascading delete, resuming any unfinished run."""
        list(self.stages())
        return self

    def stages(self) -> Iterator[Layout]:
        """Execute like `run`, yielding each table's layout after the table is written."""
        target = self._migration.target
        run = target.run(self._name)
        is_stale = False
        for layout in self.chain:
            table = target.table(layout)
            deletion_log = self._record(layout)
            is_stale = is_stale or not run.wrote(table) or self._has_new_roots(layout)
            if is_stale:
                df = self._migration.current(layout)
                marked = self._judge(layout, df)
                if run.wrote(deletion_log):
                    already_deleted = deletion_log.read().join(
                        df, list(layout.key), "left_anti"
                    )
                    marked = marked.unionByName(already_deleted)
                table.replace_except(
                    marked, F.expr(_DELETE_CONDITION), deletion_log, run.note
                )
            yield layout
        self._verify()
        run.finish()

    def deleted(self, layout: Layout) -> DataFrame:
        """Return the full rows that the latest run deleted from a table, with their `cause`."""
        return self._record(layout).read()

    def undo(self) -> list[Layout]:
        """Restore the rows deleted by the latest run, skipping keys that have been written since.

        Parents are restored first, so a crash leaves no new orphans and a retry completes the work.
        Returns the tables processed by that run; the other tables' deletion logs predate it.
        """
        latest_run = self._record(self.chain[0]).note.get("run")
        if latest_run is None:
            raise KeyError(f"the target has no record of a {self._name}")
        processed = [
            t for t in self.chain if self._record(t).note.get("run") == latest_run
        ]
        for layout in processed:
            table = self._migration.loaded(layout)
            table.upsert(
                self.deleted(layout).join(table.read(), list(layout.key), "left_anti")
            )
        return processed

    def balance(self) -> DataFrame:
        """Report each table's initial, deleted and final row counts, and its final orphan count."""
        metrics = []
        for layout in self.chain:
            df = self._migration.current(layout)
            metrics.append(
                (layout.name, count_as(self.deleted(layout), "rows_deleted"))
            )
            metrics.append((layout.name, count_as(df, "rows_after")))
            if parent := self._parents.get(layout):
                fk = get_foreign_key(layout.name, parent.name)
                orphans = find_orphans(df, self._migration.current(parent), fk)
            else:
                orphans = df.filter(F.lit(False))
            metrics.append((layout.name, count_as(orphans, "orphans_after")))
        return build_table_report(*metrics).selectExpr(
            "table_name",
            "rows_deleted + rows_after AS rows_before",
            "* EXCEPT (table_name)",
        )

    def _record(self, layout: Layout) -> Table:
        name = f"{self._name}_deleted_{layout.name}"
        return self._migration.target.table(
            layout.renamed(name).with_columns(cause="bigint")
        )

    def _has_new_roots(self, layout: Layout) -> bool:
        """Check whether a restart marks root rows for deletion that the first attempt did not."""
        return layout is self.chain[0] and not self._survivors(layout).isEmpty()

    def _judge(self, layout: Layout, df: DataFrame) -> DataFrame:
        parent = self._parents.get(layout)
        if parent is None:
            return self._condemn(df)
        fk = get_foreign_key(layout.name, parent.name)
        return lookup_join(
            df, select_parent_keys(self.deleted(parent), fk, "cause"), fk.column, "left"
        )

    def _survivors(self, layout: Layout) -> DataFrame:
        """Find rows that should have been deleted but are still in the table.

        Child rows are matched against the parent's deletion log, because the relevant parent rows
        have already been removed from the parent table.
        """
        df = self._migration.current(layout)
        parent = self._parents.get(layout)
        if parent is None:
            return self._condemn(df).filter(_DELETE_CONDITION)
        fk = get_foreign_key(layout.name, parent.name)
        return find_child_rows(df.select(fk.column), self.deleted(parent), fk)

    def _verify(self) -> None:
        counts = (
            (t.name, count_as(self._survivors(t), "survivors")) for t in self.chain
        )
        if failed := sorted(
            name
            for name, remaining in build_table_report(*counts).collect()
            if remaining
        ):
            raise VerificationError(
                f"{self._name} left rows behind in {', '.join(failed)}"
            )
