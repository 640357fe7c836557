"""Extract and transform source data for each target table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame

from reelshift.functions.ids import has_uuid, id_to_uuid
from reelshift.functions.times import truncate_to_millisecond
from reelshift.model import (
    COUNTRY,
    CUSTOMER,
    CUSTOMER_LIST,
    FILM_ACTOR,
    PAYMENT_LEDGER,
    SUMMARY_TABLES,
    TITLE_COUNTS,
    UUID_KEYED_TABLES,
    Layout,
)
from reelshift.operators.frames import filter_not_null
from reelshift.plans import views
from reelshift.sources import Source

_SOURCE_NAMES = {CUSTOMER: "rental_customer", PAYMENT_LEDGER: "payment"}


def extract(source: Source, layout: Layout) -> DataFrame:
    """Return the rows for a target table, unique by key. Fails fast on a missing source column."""
    if layout is COUNTRY:
        return source.countries()
    if layout is CUSTOMER_LIST:
        return _extract_customer_list(source)
    if layout in SUMMARY_TABLES:
        return build_rental_summary(source, layout, count_film_rentals(source))
    return _extract_table(source, layout)


def get_rejected_rows(source: Source, layout: Layout) -> DataFrame:
    """Return the unmodified source rows whose keys cannot be converted to UUIDs."""
    return _read_source_rows(source, layout).filter(~_has_uuid_key(layout))


def count_film_rentals(source: Source) -> DataFrame:
    """Count rentals per film, the input to both summary tables."""
    return views.rentals_per_film(
        source.require("rental", ["inventory_id"]),
        source.require("inventory", ["inventory_id", "film_id"]),
    )


def build_rental_summary(
    source: Source, layout: Layout, per_film: DataFrame
) -> DataFrame:
    """Aggregate `per_film` by title or category. Null names are invalid keys and are dropped."""
    if layout is TITLE_COUNTS:
        counts = views.rentals_per_title(
            per_film, source.require("film", ["film_id", "title"])
        )
    else:
        film = source.require("film", ["film_id", "categories"])
        counts = views.rentals_per_category(per_film, film)
    return filter_not_null(counts, *layout.key)


def _read_source_rows(source: Source, layout: Layout) -> DataFrame:
    return source.require(_SOURCE_NAMES.get(layout, layout.name), layout.columns)


def _has_uuid_key(layout: Layout) -> Column:
    return reduce(and_, map(has_uuid, layout.key))


def _extract_table(source: Source, layout: Layout) -> DataFrame:
    df = _read_source_rows(source, layout)
    if layout is FILM_ACTOR:
        df = df.distinct()
    if layout in UUID_KEYED_TABLES:
        uuid_columns = {column: id_to_uuid(column) for column in layout.key}
        df = df.filter(_has_uuid_key(layout)).withColumns(uuid_columns)
    for column, dtype in layout.columns.items():
        if dtype == "timestamp_ntz":
            df = df.withColumn(column, truncate_to_millisecond(column))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in layout.columns.items())
    )


def _extract_customer_list(source: Source) -> DataFrame:
    customer_locations = views.join_customer_location(
        _read_source_rows(source, CUSTOMER),
        source.require(
            "address", ["address_id", "address", "postal_code", "phone", "city_id"]
        ),
        source.require("city", ["city_id", "city", "country"]),
    )
    return views.select_customer_list(customer_locations)
