"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

A source's documents occupy consecutive intervals, each as long as its expected number of copies.
The intervals are shifted by one random offset, and a document is emitted once per integer in its
interval. Sorting by size stratifies the sample, so that a source's sampled word count differs from
its target by less than the length of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshift.llm.words import count_words
from reelshift.operators.ranking import number_rows, top_k_per_group
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables, materialize

# Sum copies as decimals so that interval boundaries do not depend on partitioning.
_COPIES_TYPE = "decimal(27,12)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` to sample of each row of `docs` (`doc_id`, `source`, `text`).

    `weights` has `source` and `weight` columns; sources without a positive weight are excluded.
    It can also be a sequence of weights, cycled over the sources in code point order, nulls last.
    A budget of `total_share` times the total word count is allocated by weight. Each target is
    capped at `max_epochs` times its source's word count, and the excess is redistributed.

    Returns each row's `doc_id`, `size` in words, its source's `source_size` and `target`, `taken`
    (words sampled from the row), `copies`, `source` and `text_hash`. The plan is deterministic for
    a given `seed`. Null text has size 0, a source without words has target 0, and null is a distinct
    source. Duplicate rows are sampled separately, and ties in size are broken by id.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_key(),
            count_words("text").alias("size"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    totals = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(_join_source_weights(totals, weights))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    targets = _allocate_targets(sources, total_share, max_epochs).withColumn(
        "rate", rate.cast(_COPIES_TYPE)
    )
    with_prefix_sums = _add_prefix_sums(
        lookup_join(doc_sizes, targets, "key"), ["size", "doc_id", "text_hash"]
    )
    drop_scratch_tables(doc_sizes, sources)

    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), 10**9) / 10**9
    end = F.col("prefix_sum") + offset.cast(_COPIES_TYPE)
    copies = (F.floor(end) - F.floor(end - F.col("rate"))).cast("int")
    return with_prefix_sums.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "key.source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan` specifies, preserving all columns.

    Rows are deduplicated by id, source and text, and their planned copies are summed.
    """
    copies_by_key = plan.groupBy(
        F.struct("doc_id", "source", "text_hash").alias("key")
    ).agg(F.sum("copies").cast("int").alias("copies"))
    join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        top_k_per_group(keyed_docs, 1, ["key"], ["key"])
        .join(copies_by_key, "key")
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("key")


def _join_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").alias("weight")
        )
        df, weight = sources.join(source_weights, "key", "left"), F.col("weight")
    else:
        df = number_rows(sources, [F.asc_nulls_last("key.source")])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
    return df.select(
        "key", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, raising words per unit weight until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _add_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `prefix_sum`, the inclusive running total of `rate` within each `key`.

    Large sources are range-partitioned; each partition adds the preceding partitions' totals to its
    local sum. The partitions are materialized because recomputing could change their boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange("key", *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy("key", "range").agg(
        F.sum("rate").cast(_COPIES_TYPE).alias("total")
    )
    running_total = (
        F.sum("total")
        .over(Window.partitionBy("key").orderBy("range"))
        .cast(_COPIES_TYPE)
    )
    offsets = totals.select(
        "key", "range", (running_total - F.col("total")).alias("carry")
    )
    window = Window.partitionBy("key", "range").orderBy(*order_by)
    local_sum = (
        F.sum("rate")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(_COPIES_TYPE)
    )
    return partitioned.join(offsets, ["key", "range"]).withColumn(
        "prefix_sum", local_sum + F.col("carry")
    )
