r"""Read and write text dumps in the SQL `COPY` format used by relational dump tools.

Each record is one line of tab-separated fields, so Spark can split large files. `\N` is null.
Backslashes, tabs and line breaks inside a value are escaped with a backslash. String arrays are
written as `{"a","b c",NULL}`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.model import Layout

_NULL_MARKER = r"\N"
_ARRAY_TYPE = "array<string>"

# Control characters with a dedicated escape sequence.
_ESCAPES = {
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
    "\b": r"\b",
    "\f": r"\f",
    "\v": r"\v",
}

# A quoted or unquoted array element. Possessive quantifiers avoid a stack overflow on long values.
_ARRAY_ELEMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^",{}\\]++'


def write_dump(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of UTF-8 dump files."""
    fields = [
        F.coalesce(
            _escape(
                _format_array(F.col(name)) if dtype == _ARRAY_TYPE else F.col(name)
            ),
            F.lit(_NULL_MARKER),
        )
        for name, dtype in df.dtypes
    ]
    df.select(F.concat_ws("\t", *fields)).write.text(str(path))


def read_dump(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read dump files whose fields are the columns of `layout`, in that order.

    Each row also includes the raw `record` and a `problem` column, which is null only if the record
    passes validation: it is valid UTF-8, has the expected field count and a non-null key, and every
    field parses as its column's type.
    """
    records = spark.read.text(str(path)).selectExpr(
        "value AS record", r"split(value, '\t') AS raw"
    )
    unescaped_df = records.select(
        "record",
        F.size("raw").alias("field_count"),
        *(
            _unescape_field(F.get("raw", index), dtype).alias(f"_{name}")
            for index, (name, dtype) in enumerate(layout.columns.items())
        ),
    )
    parsed_df = unescaped_df.withColumns(
        {
            name: _parse_field(F.col(f"_{name}"), dtype)
            for name, dtype in layout.columns.items()
        }
    )
    checks = {
        "NOT is_valid_utf8(record)": "not UTF-8",
        f"field_count <> {len(layout.columns)}": "wrong number of fields",
        **{
            f"`_{name}` IS NOT NULL AND `{name}` IS NULL": f"{name} is not of type {dtype}"
            for name, dtype in layout.columns.items()
            if dtype != "string"
        },
        **{f"`{name}` IS NULL": f"{name} is missing" for name in layout.key},
    }
    cases = " ".join(
        f"WHEN {check} THEN '{problem}'" for check, problem in checks.items()
    )
    return parsed_df.select(
        *layout.columns, "record", F.expr(f"CASE {cases} END AS problem")
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(value: Column) -> Column:
    text = value.cast("string")
    escaped = _replace_all(text, {"\\": "\\\\", **_ESCAPES})
    return F.when(text.rlike(r"[\\\p{Cntrl}]"), escaped).otherwise(text)


def _unescape_field(raw: Column, dtype: str) -> Column:
    text = F.nullif(raw, F.lit(_NULL_MARKER))
    if dtype not in ("string", _ARRAY_TYPE):
        return text
    # Use `\/` as a placeholder for `\\`, so that the second backslash cannot start another escape.
    control_chars = {escape: character for character, escape in _ESCAPES.items()}
    unescaped = _replace_all(text, {"\\\\": "\\/", **control_chars, "\\/": "\\"})
    return F.when(raw.contains("\\"), unescaped).otherwise(raw)


def _parse_field(text: Column, dtype: str) -> Column:
    return _parse_array(text) if dtype == _ARRAY_TYPE else text.try_cast(dtype)


def _format_array(elements: Column) -> Column:
    def quote_element(element: Column) -> Column:
        escaped = _replace_all(element, {"\\": "\\\\", '"': '\\"'})
        return F.concat(F.lit('"'), escaped, F.lit('"'))

    return _wrap_in_braces(
        F.array_join(F.transform(elements, quote_element), ",", "NULL")
    )


def _parse_array(text: Column) -> Column:
    """Parse `text` as an array literal, returning null if it is malformed."""

    def parse_element(element: Column) -> Column:
        inner = F.substring(element, 2, F.length(element) - 2)
        unquoted = F.regexp_replace(inner, r"(?s)\\(.)", "$1")
        return F.when(element.startswith('"'), unquoted).when(
            element != "NULL", element
        )

    elements = F.regexp_extract_all(text, F.lit(_ARRAY_ELEMENT_PATTERN), 0)
    return F.when(
        _wrap_in_braces(F.array_join(elements, ",")) == text,
        F.transform(elements, parse_element),
    )


def _wrap_in_braces(text: Column) -> Column:
    return F.concat(F.lit("{"), text, F.lit("}"))
