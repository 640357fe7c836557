"""Streaming aggregations over payments, rentals and change log events.

When restarted with the same target, each job resumes from the checkpoint stored there. Writes are
idempotent: a replayed micro-batch is either upserted as absolute totals or detected by its batch
ID, so it is never counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.functions.money import total_or_zero
from reelshift.functions.times import truncate_to_hour
from reelshift.model import LIVE_CATEGORY_COUNTS, RENTAL, TOTAL_TYPE, Layout
from reelshift.operators.frames import prepend_literals, filter_not_null
from reelshift.operators.skew import lookup_join
from reelshift.plans import views
from reelshift.scratch import materialized
from reelshift.sources import SourceLike, TargetLike, open_source, open_target
from reelshift.streaming.runner import MicroBatchConfig, merge_batch_totals, run_stream

STAFF_REVENUE = Layout(
    "live_staff_revenue",
    ("staff_id",),
    {"staff_id": "bigint", "payments": "bigint", "revenue": TOTAL_TYPE},
)
CHANGE_VOLUME = Layout(
    "live_change_volume",
    ("hour_start", "table_name", "op"),
    {
        "hour_start": "timestamp_ntz",
        "table_name": "string",
        "op": "string",
        "changes": "bigint",
    },
)
CHANGES_SEEN = Layout(
    "live_changes_seen",
    ("change_id",),
    {"change_id": "bigint", "batch": "bigint"}
    | {column: CHANGE_VOLUME.columns[column] for column in CHANGE_VOLUME.key},
)
RENTALS_WITHOUT_FILM = RENTAL.renamed("rentals_without_film")


def stream_revenue_per_staff(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Maintain each staff member's `payments` count and exact `revenue` from the payment stream."""
    tables = open_source(spark, source)
    output = open_target(spark, target)
    totals_df = (
        tables.stream("payment", pace.files_per_batch)
        .filter("staff_id IS NOT NULL")
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("payments"),
            total_or_zero(F.sum("amount")).alias("revenue"),
        )
    )
    staff_df = tables["staff"].select("staff_id")
    revenue_table = output.table(STAFF_REVENUE)
    if not revenue_table.is_loaded:
        revenue_table.replace(prepend_literals(staff_df, payments=0, revenue=0))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        revenue_table.upsert(batch_df.join(staff_df, "staff_id", "left_semi"))

    run_stream(totals_df, process_batch, output, STAFF_REVENUE.name, pace)
    return revenue_table.read()


def stream_category_counts(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Maintain rental counts per category from the rental stream.

    Each micro-batch is pre-aggregated by `inventory_id` before the join, then merged into the
    stored counts. Rentals with no matching film are upserted into `rentals_without_film`.
    """
    tables = open_source(spark, source)
    output = open_target(spark, target)
    counts_table = output.table(LIVE_CATEGORY_COUNTS)
    unmatched_table = output.table(RENTALS_WITHOUT_FILM)
    inventory_df = tables["inventory"].select("inventory_id", "film_id")
    film_df = tables["film"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rental_counts_df = views.count_rentals_by(batch_df, "inventory_id")
        with materialized(
            rental_counts_df.join(inventory_df, "inventory_id")
        ) as joined_df:
            matched_df = views.with_film(
                joined_df, film_df.select("film_id"), "left_semi"
            )
            unmatched_table.upsert(
                lookup_join(batch_df, matched_df, "inventory_id", "left_anti")
            )
            category_counts_df = views.rentals_per_category(
                views.sum_rental_counts(joined_df, "film_id"), film_df
            )
            merge_batch_totals(
                counts_table,
                filter_not_null(category_counts_df, "category_name"),
                batch_id,
            )

    rentals_df = tables.stream("rental", pace.files_per_batch).select(*RENTAL.columns)
    run_stream(rentals_df, process_batch, output, LIVE_CATEGORY_COUNTS.name, pace)
    return counts_table.read()


def stream_change_volume(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Monitor write load by counting deduplicated `changes` per hour, table and operation.

    The `live_changes_seen` table records the first batch containing each change, and the change is
    counted only in that batch. Duplicates are combined map-side before the shuffle, so a heavily
    redelivered change does not skew one task. Each batch reads only the recorded IDs within its
    own `change_id` range.
    """
    output = open_target(spark, target)
    volume_table = output.table(CHANGE_VOLUME)
    seen_table = output.table(CHANGES_SEEN)
    key_columns = CHANGE_VOLUME.key
    change_log_df = (
        open_source(spark, source)
        .stream("change_log", pace.files_per_batch)
        .withColumn("hour_start", truncate_to_hour("changed_at"))
        .select("change_id", *key_columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df.distinct()) as changes_df:
            id_bounds = changes_df.agg(F.min("change_id"), F.max("change_id")).first()
            in_earlier_batch = F.col("change_id").between(*id_bounds) & (
                F.col("batch") < batch_id
            )
            new_changes_df = changes_df.join(
                seen_table.read().filter(in_earlier_batch), "change_id", "left_anti"
            )
            upserted_df = seen_table.upsert(
                prepend_literals(new_changes_df, batch=batch_id)
            )
        merge_batch_totals(
            volume_table,
            upserted_df.groupBy(*key_columns).agg(F.count("*").alias("changes")),
            batch_id,
        )

    run_stream(change_log_df, process_batch, output, CHANGE_VOLUME.name, pace)
    return volume_table.read()
