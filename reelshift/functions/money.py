"""Expressions for decimal monetary amounts: totals, formatting and float32 precision loss."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelshift.model import TOTAL_TYPE


def total_or_zero(total: Column | str) -> Column:
    """Cast a monetary total to `TOTAL_TYPE`, replacing null (an empty sum) with 0."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def format_money(total: str) -> Column:
    """Format with two digits after the decimal point, no thousands separator and no exponent."""
    return F.col(total).cast(TOTAL_TYPE).cast("string")


def round_trip_float32(amount: str) -> Column:
    """Cast an amount to float32 and back to decimal, rounding to cents half away from zero.

    A float times 100 is exactly representable as a double, so rounding uses the exact binary
    value. A direct cast to decimal would use only its shortest string representation.
    """
    cents = F.col(amount).cast("float").cast("double") * 100
    rounded_cents = (cents + F.signum(cents) * 0.5).cast("bigint")
    return rounded_cents.cast("decimal(14,0)") * F.lit(Decimal("0.01"))
