"""SCD Type 2 inventory history, preserving the past states that upserts overwrite."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import INVENTORY
from reelshift.operators.changes import DELETED, as_patches
from reelshift.operators.frames import prepend_literals, union_by_name
from reelshift.operators.ranking import (
    number_within_groups,
    with_preceding_max,
    with_previous,
)
from reelshift.scratch import drop_scratch_tables, materialize
from reelshift.sources import SourceLike, TargetLike, open_source, open_target
from reelshift.sources.change_log import compact_to_patches, read_change_log

_COLUMNS = ["inventory_id", "version", *INVENTORY.values, "valid_from", "valid_to"]
_STATE_COLUMNS = ["exists", *INVENTORY.values]


def inventory_history(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Write one row per continuous period in which an item existed with the same store and film.

    `version` numbers an item's periods chronologically. `valid_from` is null for a period that
    began in the source snapshot, and `valid_to` is null for the current one. Only the final state
    at each timestamp counts. Items with very many changes are distributed across tasks.
    """
    tables = open_source(spark, source)
    key = [*INVENTORY.key]
    inventory = tables.require("inventory", INVENTORY.columns)
    change_log = read_change_log(tables, INVENTORY.columns)
    ops = ("put", "patch", "delete")
    patches = compact_to_patches(
        change_log, INVENTORY, INVENTORY.values, *ops, per=["changed_at"]
    )
    baseline = as_patches(
        inventory.join(patches.select(key).distinct(), key, "left_semi"), key
    )
    events = materialize(
        union_by_name([patches, baseline]).select(
            *key, "changed_at", *_timestamped_updates()
        )
    )

    states = with_preceding_max(events, key, ["changed_at"], _STATE_COLUMNS)
    before = F.struct(
        *(F.col(f"earlier_{name}.value").alias(name) for name in _STATE_COLUMNS)
    )
    after = F.struct(
        *(
            F.coalesce(name, f"earlier_{name}")["value"].alias(name)
            for name in _STATE_COLUMNS
        )
    )
    changed = states.filter(before != after)
    transitions = materialize(changed.select(*key, "changed_at", after.alias("state")))

    intervals = with_previous(
        transitions, key, [F.desc("changed_at")], ["changed_at"]
    ).filter("state.exists")
    versions = number_within_groups(
        intervals, key, ["changed_at"], skew_of=transitions
    ).select(
        *key,
        "position",
        "state.store_id",
        "state.film_id",
        "changed_at",
        "previous_changed_at",
    )
    unchanged = inventory.join(events.select(key).distinct(), key, "left_anti")
    history = union_by_name(
        [versions.toDF(*_COLUMNS), prepend_literals(unchanged, version=1)]
    )
    stored = open_target(spark, target).save(
        "inventory_history", history, [*key, "version"]
    )
    drop_scratch_tables(events, transitions)
    return stored


def _timestamped_updates() -> list[Column]:
    """Wrap each patched field in a (changed_at, value) struct, so `max` picks the latest update.

    All state fields are null for an item that does not exist, whether it was deleted or never
    created.
    """
    exists = F.struct("changed_at", F.when(~F.col(DELETED), True).alias("value"))
    values = (
        F.when(F.col(name).isNotNull(), F.struct("changed_at", f"{name}.value")).alias(
            name
        )
        for name in INVENTORY.values
    )
    return [exists.alias("exists"), *values]
