"""Load target tables from the source, individually or as a resumable run."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelshift.model import (
    PAYMENT,
    PAYMENT_LEDGER,
    SUMMARY_TABLES,
    UUID_KEYED_TABLES,
    Layout,
)
from reelshift.operators.compare import new_or_changed
from reelshift.plans.migration import extracts
from reelshift.scratch import materialize
from reelshift.session import run_concurrently
from reelshift.sources import SourceLike, Table, TargetLike, open_source, open_target


class Migration:
    """A source and the target it is migrated to.

    With `overwrite`, loads replace entire tables instead of upserting.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        target: TargetLike = None,
        *,
        overwrite: bool = False,
    ):
        self._overwrite = overwrite
        self.spark = spark
        self.source = open_source(spark, source)
        self.target = open_target(spark, target)

    def load(self, layout: Layout) -> Table:
        """Create the table if it does not exist and upsert the source rows.

        Unchanged rows are skipped, and rows that exist only in the target are retained.
        Invalid source rows are saved to `rejected_<name>`.
        """
        self.load_together([layout], workers=1)
        return self.target.table(layout)

    def loaded(self, layout: Layout) -> Table:
        """Return the target table, loading it first if it has never been loaded."""
        table = self.target.table(layout)
        return table if table.is_loaded else self.load(layout)

    def current(self, layout: Layout) -> DataFrame:
        """Read the target table, falling back to the source extract if it has never been loaded.

        This lets jobs that overwrite the entire table skip the initial load.
        """
        table = self.target.table(layout)
        return (
            table.read() if table.is_loaded else extracts.extract(self.source, layout)
        )

    def load_missing(self, layouts: Sequence[Layout]) -> None:
        """Load any of the given tables that have never been loaded."""
        missing = [
            layout for layout in layouts if not self.target.table(layout).is_loaded
        ]
        self.load_together(missing)

    def run(self, layouts: Sequence[Layout], workers: int = 8) -> None:
        """Load all the tables, `workers` at a time and starting in the order given.

        If the previous run was interrupted, this resumes it and skips the completed tables.
        """
        run = self.target.run("overwrite" if self._overwrite else "migration")
        layouts = _with_ledger(layouts)
        pending = [
            layout for layout in layouts if not run.wrote(self.target.table(layout))
        ]
        self.load_together(pending, run.note, workers)
        run.finish()

    def load_together(
        self, layouts: Sequence[Layout], metadata: dict | None = None, workers: int = 8
    ) -> dict[Layout, DataFrame]:
        """Load multiple tables and return the rows written to each.

        All extracts are planned first, so a missing source table or column fails before any write.
        """
        layouts = _with_ledger(layouts)
        extract_tasks = [
            partial(extracts.extract, self.source, layout) for layout in layouts
        ]
        extracted = dict(
            zip(layouts, run_concurrently(self.spark, extract_tasks, workers))
        )
        written = {}

        def write_table(layout: Layout, df: DataFrame) -> None:
            written[layout] = self._write(layout, df, metadata)

        def write_summaries() -> None:
            per_film = materialize(extracts.count_film_rentals(self.source))
            for layout in SUMMARY_TABLES:
                write_table(
                    layout, extracts.build_rental_summary(self.source, layout, per_film)
                )

        write_tasks = []
        if set(SUMMARY_TABLES) <= set(layouts):
            layouts = [layout for layout in layouts if layout not in SUMMARY_TABLES]
            write_tasks.append(write_summaries)
        write_tasks += [
            partial(write_table, layout, extracted[layout]) for layout in layouts
        ]
        run_concurrently(self.spark, write_tasks, workers)
        return written

    def _write(self, layout: Layout, df: DataFrame, metadata: dict | None) -> DataFrame:
        table = self.target.table(layout)
        table.create()
        if layout in UUID_KEYED_TABLES:
            self.target.save(
                f"rejected_{layout.name}",
                extracts.get_rejected_rows(self.source, layout),
            )
        if self._overwrite:
            table.replace(df, metadata)
            return table.read()
        if table.is_loaded:
            df = new_or_changed(df, table.read(), layout.key)
        return table.upsert(df, metadata)


def _with_ledger(layouts: Sequence[Layout]) -> list[Layout]:
    """Deduplicate `layouts`, adding the exact-amount ledger if the payment table is included."""
    return list(
        dict.fromkeys([*layouts, PAYMENT_LEDGER] if PAYMENT in layouts else layouts)
    )
