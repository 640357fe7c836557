"""Conversions between integer ids and UUIDs with the same numeric value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The upper 64 bits of the 8-4-4-4-12 format, which are always zero for a bigint id.
_UUID_PREFIX = "00000000-0000-0000-"


def has_uuid(column: str) -> Column:
    """Return whether the id can be converted to a UUID. Negative and null ids cannot."""
    return F.coalesce(F.col(column) >= 0, F.lit(False))


def id_to_uuid(column: str) -> Column:
    """255 becomes `00000000-0000-0000-0000-0000000000ff`; an id without a UUID becomes null.

    The texts sort in the order of the numbers.
    """
    hex_digits = F.lpad(F.translate(F.hex(column), "ABCDEF", "abcdef"), 16, "0")
    lower_half = F.overlay(hex_digits, F.lit("-"), 5, 0)
    return F.when(F.col(column) >= 0, F.concat(F.lit(_UUID_PREFIX), lower_half))


def uuid_to_id(column: str) -> Column:
    """Invert `id_to_uuid`, returning null for a UUID that overflows a bigint."""
    hex_digits = F.replace(F.substring(column, len(_UUID_PREFIX) + 1, 17), F.lit("-"))
    return F.when(
        F.col(column).startswith(_UUID_PREFIX),
        F.conv(hex_digits, 16, 10).try_cast("bigint"),
    )


def exceeds_int32(column: str) -> Column:
    """Return whether the value would overflow a signed 32-bit integer column."""
    return ~F.col(column).between(-(2**31), 2**31 - 1)
