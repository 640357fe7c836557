"""String expressions for full names, status labels and fixed-width records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name_or_null(first: str = "first_name", last: str = "last_name") -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return F.concat(first, F.lit(" "), last)


def full_name_null_as_empty(
    first: str = "first_name", last: str = "last_name"
) -> Column:
    """Concatenate first and last name, treating null as empty but keeping the separating space."""
    return F.concat_ws("", first, F.lit(" "), last)


def active_flag_label(column: str) -> Column:
    """Map true to `active`, and false or null to an empty string."""
    return F.when(F.col(column), "active").otherwise("")


def active_code_label(column: str) -> Column:
    """Map 1 to `active`, 0 to `inactive` and anything else to null."""
    return F.when(F.col(column) == 1, "active").when(F.col(column) == 0, "inactive")


def fixed_width_record(widths: Mapping[str, int]) -> Column:
    """Concatenate columns into one line, right-padding each to its minimum width in code points.

    Longer values are not truncated, so they shift later fields to the right. Nulls are treated as
    empty strings, and each carriage return or line feed is replaced with a space.
    """
    fields = []
    for column, width in widths.items():
        text = F.coalesce(F.col(column).cast("string"), F.lit(""))
        fields.append(F.rpad(text, F.greatest(F.length(text), F.lit(width)), " "))
    space = F.lit(" ")
    return F.replace(
        F.replace(F.concat(*fields), F.lit("\r"), space), F.lit("\n"), space
    )
