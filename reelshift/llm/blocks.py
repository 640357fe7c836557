"""A corpus tokenized into words once and stored in blocks that each fit in one task's memory."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.llm.exchange import Exchange, pack, per_part, unpack
from reelshift.llm.staging import stage
from reelshift.llm.words import Words, sanitise_text

BLOCK_BYTES = 8 << 20

BLOCK_SCHEMA = (
    "part long, doc_ids array<long>, documents binary, codes binary, vocabulary binary"
)


@dataclass(frozen=True)
class Block:
    """A partition of documents: their ids, boolean flags, word counts and concatenated words.

    Words are dictionary-encoded as `codes` into the block-local `vocabulary`, whose first field
    identifies the word.
    """

    part: int
    doc_ids: pa.Array
    marks: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.Table) -> "Block":
        documents, codes, vocabulary = (
            unpack(rows[name][0].as_py())
            for name in ("documents", "codes", "vocabulary")
        )
        (marks, sizes), vocabulary = np.array(documents, np.int64), np.array(
            vocabulary, np.int64
        )
        part = rows["part"][0].as_py()
        doc_ids = rows["doc_ids"][0].values
        return cls(part, doc_ids, marks.astype(bool), sizes, codes[0], vocabulary)

    def to_row(self) -> pa.Table:
        return pa.table(
            {
                "part": [self.part],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "documents": [pack([self.marks, self.sizes])],
                "codes": [pack([self.codes])],
                "vocabulary": [pack(self.vocabulary)],
            }
        )


@dataclass(frozen=True)
class Corpus:
    """A scratch table with one row per `Block`, and the `exchange` that shuffles data to blocks."""

    blocks: DataFrame
    exchange: Exchange

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        mark: Column | None = None,
        *,
        block_bytes: int = BLOCK_BYTES
    ) -> "Corpus":
        """Tokenize the full `text` of each row into words, lowercasing ASCII letters only.

        Words are identified by their 64-bit hash. `mark` is a boolean flag stored with each
        document; it defaults to true, and null is treated as false. Documents are hash-partitioned
        by both id and text, so duplicate texts are distributed across blocks.
        """
        input_df = docs.select(
            F.col("doc_id").cast("long"),
            sanitise_text("text").alias("text"),
            (F.lit(True) if mark is None else mark.eqNullSafe(True)).alias("mark"),
        )
        total_bytes = input_df.select(F.sum(F.octet_length("text") + 16)).first()[0]
        num_partitions = math.ceil((total_bytes or 1) / block_bytes)
        partitioned_df = input_df.withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "text"), num_partitions)
        )
        return cls(
            stage(
                per_part(_tokenize_block, partitioned_df, schema=BLOCK_SCHEMA),
                large_rows=True,
            ),
            Exchange(num_partitions),
        )


def _tokenize_block(part: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    words = Words.of(rows["text"].combine_chunks(), lower=True)
    # Assign the smallest codes to the most frequent words, so they pack into fewer bytes.
    by_frequency = np.argsort(-np.bincount(words.codes), kind="stable")
    codes = np.argsort(by_frequency)[words.codes]
    vocabulary = words.vocabulary_hashes()[None, by_frequency]
    doc_ids = rows["doc_id"].combine_chunks()
    marks = rows["mark"].to_numpy()
    return Block(part, doc_ids, marks, words.sizes, codes, vocabulary).to_row()
