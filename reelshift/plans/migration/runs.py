"""Multi-table migration jobs that report per-table metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import COPIED_TABLES, TARGET_TABLES, UUID_KEYED_TABLES, Layout
from reelshift.operators.compare import checksum
from reelshift.operators.frames import count_as, prepend_literals, build_table_report
from reelshift.plans.migration.extracts import extract
from reelshift.plans.migration.loader import Migration
from reelshift.sources import SourceLike, TargetLike


def migrate_all(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Load all 15 target tables: 12 copied tables, the customer list and two rental summaries.

    Exact payment amounts are also stored, so every report can run on the target alone. Rows are
    upserted by key. `overwrite` also deletes rows that the source no longer produces, such as the
    rental count for a title that has since changed.

    Returns each table's `row_count`, read from the target, and its number of rejected source rows.
    Rerunning after a failure resumes the migration.
    """
    migration = Migration(spark, source, target, overwrite=overwrite)
    migration.run(TARGET_TABLES)
    output = migration.target
    return build_table_report(
        *(
            (t.name, count_as(output[t.name].read(), "row_count"))
            for t in TARGET_TABLES
        ),
        *(
            (t.name, count_as(output[f"rejected_{t.name}"].read(), "rejected_rows"))
            for t in UUID_KEYED_TABLES
        ),
    )


def copy_tables_in_turn(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Copy the 12 tables sequentially to limit the load on a live source.

    Rerunning after a failure loads incomplete tables and skips completed ones. Returns each table's
    `row_count` and the attempt that completed it (`finished_in_run`).
    """
    migration = Migration(spark, source, target)
    migration.run(COPIED_TABLES, workers=1)

    def get_table_metrics(layout: Layout) -> tuple[str, DataFrame]:
        table = migration.target.table(layout)
        attempt = F.lit(table.note["attempt"]).alias("finished_in_run")
        return layout.name, table.read().agg(attempt, F.count("*").alias("row_count"))

    return build_table_report(*map(get_table_metrics, COPIED_TABLES))


def reload_tables(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    tables: Sequence[Layout] = COPIED_TABLES,
) -> DataFrame:
    """Upsert the source into a target that has drifted, and report the changes per table.

    Deleted rows are reinserted (`rows_restored`), modified rows are overwritten (`rows_reset`), and
    target-only rows are retained (`rows_kept`). `rows_final` is the row count after the reload.
    """
    migration = Migration(spark, source, target)
    before_dfs = {layout: migration.target.table(layout).read() for layout in tables}
    written_dfs = migration.load_together(tables)
    metrics = [
        (layout.name, count_as(df, name))
        for layout in tables
        for name, df in {
            "offered": extract(migration.source, layout),
            "before": before_dfs[layout],
            "written": written_dfs[layout],
            "after": migration.current(layout),
        }.items()
    ]
    return build_table_report(*metrics).selectExpr(
        "table_name",
        "after - before AS rows_restored",
        "written - (after - before) AS rows_reset",
        "offered - written AS rows_unchanged",
        "after - offered AS rows_kept",
        "after AS rows_final",
    )


def verify_migration(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    tables: Sequence[Layout] = TARGET_TABLES,
) -> DataFrame:
    """Report whether each target table `matches` the source by row count and checksum.

    This read-only check identifies tables that need a row-level diff without joining source and
    target. A table that was never loaded has null `target_rows` and does not match.
    """
    migration = Migration(spark, source, target)
    metrics = []
    for layout in tables:
        table = migration.target.table(layout)
        target_stats = prepend_literals(
            checksum(table.read()), is_loaded=int(table.is_loaded)
        )
        source_stats = checksum(extract(migration.source, layout))
        metrics.append((layout.name, source_stats.toDF("source_rows", "source_sum")))
        metrics.append(
            (layout.name, target_stats.toDF("is_loaded", "target_rows", "target_sum"))
        )
    return build_table_report(*metrics).selectExpr(
        "table_name",
        "source_rows",
        "if(is_loaded = 1, target_rows, NULL) AS target_rows",
        "is_loaded = 1 AND source_rows = target_rows AND source_sum = target_sum AS matches",
    )
