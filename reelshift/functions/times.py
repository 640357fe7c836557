"""Truncation and formatting for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `date_format` convert through the session time zone, which shifts any time
that falls in a daylight saving gap. These functions use only the wall-clock fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_millisecond(column: str) -> Column:
    """Truncate a timestamp to millisecond precision, without rounding."""
    remainder_seconds = f"extract(SECOND FROM `{column}`) % 0.001"
    return F.expr(f"`{column}` - make_dt_interval(0, 0, 0, {remainder_seconds})")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = F.col(column).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(column))


def format_month(column: str) -> Column:
    """Format a timestamp as a year-month string, such as `2024-03`."""
    date_str = F.col(column).cast("date").cast("string")
    return F.left(date_str, F.length(date_str) - len("-dd"))
