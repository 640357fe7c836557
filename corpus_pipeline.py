"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input schema. See the underlying operators for
how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.compression import filter_by_compression
from reelshift.llm.jaccard import JaccardJoin
from reelshift.llm.jobs import (
    plan_default_mix,
    load_default_tokenizer,
    load_training_labels,
)
from reelshift.llm.mixing import apply_mix
from reelshift.llm.ranker import rank_documents
from reelshift.llm.staging import read_table, stage
from reelshift.scratch import drop_scratch_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive or incompressible."""
    return filter_by_compression(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a ranker on the labelled subset of `docs` and drop every document it rejects."""
    ranker, _ = rank_documents(docs, load_training_labels(spark, sf_dir))
    return ranker.keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source mix, emitting each document zero, one or two times."""
    return apply_mix(docs, plan_default_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text and return `doc_id`, `source`, token `ids` and `n_tokens`."""
    encoded = docs.select(
        "doc_id", "source", load_default_tokenizer().encode("text").alias("ids")
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs
