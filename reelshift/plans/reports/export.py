"""Export the customer list as fixed-width text, for printing and systems that require it."""

from pyspark.sql import DataFrame, SparkSession

from reelshift.files import Folder
from reelshift.functions.text import fixed_width_record
from reelshift.model import CUSTOMER_LIST
from reelshift.plans.migration.loader import Migration
from reelshift.scratch import ScratchFolder
from reelshift.sources import SourceLike, TargetLike

# Record layout as (column, heading, minimum width), followed by the header separator line.
FIELDS = (
    ("id", "id", 5),
    ("name", "name", 22),
    ("address", "address", 40),
    ("postal_code", "zip", 6),
    ("phone", "phone", 14),
    ("city", "city", 27),
    ("country", "country", 20),
    ("notes", "notes", 7),
    ("sid", "sid", 2),
)
SEPARATOR_LINE = "-" * 144


def export_customer_list_text(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Write the full customer list as fixed-width UTF-8 text, and return each `id` and `line`.

    `folder` must not already exist. Part files are written in parallel, then `header.txt` is added.
    The header sorts first, so concatenating the files in name order produces the full document.
    """
    folder = str(folder or ScratchFolder(spark, "customer-list").path)
    record = fixed_width_record({column: width for column, _, width in FIELDS})
    customers = Migration(spark, source, target).loaded(CUSTOMER_LIST).read()
    lines = customers.select("id", record.alias("line"))
    lines.select("line").write.text(folder)
    header = "".join(heading.ljust(width) for _, heading, width in FIELDS)
    Folder(spark, folder).create_text("header.txt", f"{header}\n{SEPARATOR_LINE}\n")
    return lines
