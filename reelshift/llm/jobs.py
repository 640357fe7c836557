"""Jobs that run each operator with its production settings on full tables in a `folder`."""

import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.capture_index import index_captures
from reelshift.llm.compression import evaluate_documents
from reelshift.llm.jaccard import JaccardJoin
from reelshift.llm.katz import fit_and_score
from reelshift.llm.mixing import plan_mix
from reelshift.llm.neighbours import VectorIndex
from reelshift.llm.pieces import PieceTokenizer, encode_and_decode
from reelshift.llm.ranker import rank_documents
from reelshift.llm.staging import read_table
from reelshift.llm.templates import extract_main_text
from reelshift.llm.url_filter import evaluate_urls, build_rule_table
from reelshift.llm.warc import read_archives, write_archives
from reelshift.scratch import ScratchFolder

TOKENIZER_FILE = "piece_bpe_32k.model"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` is in `fold`, by CRC-32 of its string form. Nulls are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quality labels, excluding the 25% holdout set."""
    return read_table(spark, folder, "labels").filter(~in_fold(2, 4))


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights 5, 2, 1, for at most two epochs."""
    return plan_mix(docs, (5, 2, 1), total_share=1.5, max_epochs=2)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the 32,000-piece tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return PieceTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def judge_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the word statistics, compression ratio and filter result for each document."""
    return evaluate_documents(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, folder, "documents"))


def archive_pages(
    spark: SparkSession, folder: str, *, archives: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the folder `archives`, read them back and index the captures.

    If `archives` is not set, the files are written to a scratch folder.
    """
    archives = archives or ScratchFolder(spark, "archives").path
    manifest = write_archives(read_table(spark, folder, "pages"), archives)
    return index_captures(read_archives(manifest)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "captured_at", "position", "capture_number", "captures"),
    )


def find_neighbours(
    spark: SparkSession,
    folder: str,
    *,
    k: int = 5,
    query_every: int = 50,
    relaxation: float = 1.25,
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return VectorIndex.build(vectors).search(queries, k, relaxation=relaxation)


def score_language(spark: SparkSession, folder: str, *, order: int = 3) -> DataFrame:
    """Compute each document's log probability under a Katz model trained with a 20% holdout."""
    return fit_and_score(
        read_table(spark, folder, "documents"), ~in_fold(1, 5), order=order
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the default mix takes from each document."""
    return plan_default_mix(read_table(spark, folder, "documents")).drop("text_hash")


def digest_pieces(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of both outputs.

    Token ids are hashed as little-endian unsigned 32-bit integers.
    """

    @F.arrow_udf("binary")
    def serialize_token_ids(token_id_lists: pa.Array) -> pa.Array:
        serialized = [
            ids.values.to_numpy().astype("<u4").tobytes() for ids in token_id_lists
        ]
        return pa.array(serialized, pa.binary())

    docs = read_table(spark, folder, "documents")
    return encode_and_decode(docs, load_default_tokenizer(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(serialize_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a ranker trained without the `held_out` labels."""
    docs = read_table(spark, folder, "documents")
    _, scores = rank_documents(docs, load_training_labels(spark, folder))
    return scores.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def filter_urls(
    spark: SparkSession,
    folder: str,
    *,
    block: Sequence[str] = ("net/", "example.com/de/"),
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
) -> DataFrame:
    """Evaluate each page's URL against the block and allow rules, accounting for its aliases."""
    rules = build_rule_table(spark, block=block, allow=allow)
    return evaluate_urls(read_table(spark, folder, "pages"), rules)


JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        filter_urls,
        extract_articles,
        judge_compression,
        classify_quality,
        score_language,
        group_near_duplicates,
        find_neighbours,
        mix_sources,
        digest_pieces,
    )
}
