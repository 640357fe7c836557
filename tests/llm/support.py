"""Test helpers and small corpora. All text defined here is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  two\nthree",
    "no\u00a0break\u2003here ÉCOLE école",
    "\x00 nul\x1cand\x1fother\x85controls \x00",
    "😀 梦 \U0010ffff ▁mark",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """capture component copies host kept key mark n_tokens part position rank report row
    score size strength vector""".split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names the operators also use."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(scale)}/{table_name}.parquet").to_pylist()


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text with a skewed word distribution that compresses about as well as real prose."""
    rng = random.Random(seed)
    syllables = "th er an in on re ed nd ha at en es or nt ea ti st ou ly sh".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "a", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def reference_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return {node: min(members) for node, members in components.items()}
