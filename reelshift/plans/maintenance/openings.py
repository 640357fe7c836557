"""Add cities and stores from requests that identify their country only by name.

Requests are validated before anything is written. Invalid requests are saved with a rejection
reason to `rejected_<requests>`, and valid ones to `accepted_<requests>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import ADDRESS, CITY, STORE, Layout
from reelshift.operators.changes import as_patches, latest_per_key, apply_patches
from reelshift.operators.keys import resolve_ids
from reelshift.operators.skew import lookup_join
from reelshift.plans.migration.loader import Migration
from reelshift.sources import Source, SourceLike, Target, TargetLike
from reelshift.sources.change_log import CHANGE_ORDER, filter_changes, read_change_log


def with_country_id(requests: DataFrame, source: Source) -> DataFrame:
    """Add the lowest `country_id` whose name matches exactly, or null if there is no match."""
    return resolve_ids(requests, source.country_names(), ["country"], "country_id")


def insert_cities_by_country_name(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Upsert cities from the change log's put events, resolving country names to ids.

    Returns every request with its `outcome`. Rejected requests are `no_key` or `unknown_country`,
    and a request is `superseded` if a later valid one has the same city id. The rest are `replaced`
    if the city exists in the source and `inserted` otherwise, so reruns report the same outcomes.
    """
    migration = Migration(spark, source, target)
    requests = _read_requests(
        migration.source, "city", "put", ["city_id", "city", "country"]
    )
    reason = _first_null_reason(city_id="no_key", country_id="unknown_country")
    accepted, rejected = _validate_requests(
        migration.target, "city_requests", requests, reason
    )

    city_table = migration.loaded(CITY)
    existing = migration.source.require("city", CITY.key).selectExpr(
        "city_id", "true AS existed"
    )
    latest = _latest_requests(
        accepted.withColumn("winner", F.col("change_id")), CITY, "winner"
    )
    city_table.upsert(latest)

    city_status = latest.select("city_id", "winner").join(existing, "city_id", "left")
    outcome = (
        F.when(F.col("winner") != F.col("change_id"), "superseded")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    output_columns = ["change_id", *CITY.columns]
    return (
        lookup_join(accepted, city_status, "city_id")
        .select(*output_columns, outcome.alias("outcome"))
        .unionByName(rejected.selectExpr(*output_columns, "reason AS outcome"))
    )


def open_stores(
    spark: SparkSession, source: SourceLike, target: TargetLike = None
) -> DataFrame:
    """Upsert the stores opened in the change log, along with their cities and addresses.

    Returns all stores after the update, with their address and whether a request `opened` them.
    """
    migration = Migration(spark, source, target)
    columns = [
        "store_id",
        "staff_id",
        "address_id",
        "address",
        "city_id",
        "city",
        "country",
    ]
    requests = _read_requests(migration.source, "store", "open", columns)
    reason = _first_null_reason(
        country_id="unknown_country",
        store_id="no_store_id",
        address_id="no_address_id",
        city_id="no_city_id",
        city="no_city",
    )
    accepted, _ = _validate_requests(
        migration.target, "store_openings", requests, reason
    )
    write_openings(
        migration, accepted.withColumnRenamed("staff_id", "manager_staff_id")
    )

    addresses = migration.current(ADDRESS).drop("district")
    opened_stores = accepted.selectExpr("store_id", "true AS opened").distinct()
    return (
        lookup_join(migration.current(STORE), addresses, "address_id", "left")
        .join(opened_stores, "store_id", "left")
        .select(*STORE.columns, "address", "city_id", "postal_code", "opened")
        .fillna(False, ["opened"])
    )


def write_openings(migration: Migration, requests: DataFrame) -> None:
    """Upsert the city, address and store of each validated request, in that order.

    Writing parents first preserves referential integrity. The address references the lowest city
    id with a matching name and country, so an existing city is not split across two ids. Existing
    addresses keep their district and postal code.
    """
    migration.load_missing([CITY, ADDRESS, STORE])
    city_table, address_table, store_table = map(
        migration.target.table, (CITY, ADDRESS, STORE)
    )

    city_table.upsert(_latest_requests(requests, CITY))
    unresolved = requests.withColumnRenamed("city_id", "requested_city_id")
    resolved = resolve_ids(
        unresolved, city_table.read(), ["city", "country_id"], "city_id"
    ).selectExpr(
        *CHANGE_ORDER,
        "address_id",
        "address",
        "coalesce(city_id, requested_city_id) AS city_id",
    )
    patches = as_patches(
        latest_per_key(resolved, ADDRESS.key, CHANGE_ORDER), ADDRESS.key
    )
    address_table.upsert(apply_patches(address_table.read(), patches, ADDRESS.key))
    store_table.upsert(_latest_requests(requests, STORE))


def _read_requests(
    source: Source, table: str, op: str, columns: list[str]
) -> DataFrame:
    changes = filter_changes(read_change_log(source, columns), table, op)
    return with_country_id(changes.select(*CHANGE_ORDER, *columns).distinct(), source)


def _first_null_reason(**reasons: str) -> Column:
    """Return the rejection reason for the first null column, or null if no column is null."""
    return F.coalesce(
        *(F.when(F.col(column).isNull(), reason) for column, reason in reasons.items())
    )


def _validate_requests(
    target: Target, name: str, requests: DataFrame, reason: Column
) -> tuple[DataFrame, DataFrame]:
    layout = Layout(f"accepted_{name}", ("change_id",), dict(requests.dtypes))
    accepted_table = target.table(layout)
    rejected_table = target.table(
        layout.renamed(f"rejected_{name}").with_columns(reason="string")
    )
    validated = requests.withColumn("reason", reason)
    accepted_table.replace_except(
        validated, F.col("reason").isNotNull(), rejected_table
    )
    return accepted_table.read(), rejected_table.read()


def _latest_requests(
    requests: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    changes = requests.select(*layout.columns, *extra_columns, *CHANGE_ORDER)
    return latest_per_key(changes, layout.key, CHANGE_ORDER)
