"""Encoding and decoding match the reference `sentencepiece` implementation."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelshift.llm.jobs import TOKENIZER_FILE, digest_pieces, load_default_tokenizer
from reelshift.llm.pieces import encode_and_decode
from reelshift.llm.prefix_table import PrefixTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_prose,
    read_sample_rows,
)
from tests.support import assert_rows, sample_data_dir


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def package():
    model_path = Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return sentencepiece.SentencePieceProcessor(
        model_file=str(model_path), add_bos=True, add_eos=True
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("  ▁\n=-*.aeht梦", max_size=80)))
def test_encoding_matches_sentencepiece_for_arbitrary_text(tokenizer, package, texts):
    encoded = tokenizer.encode_texts(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [package.encode(text) for text in texts]


def test_encoding_matches_sentencepiece_for_joined_pieces_and_repeated_chars(
    tokenizer, package
):
    rng = random.Random(0)
    pieces = package.id_to_piece(list(range(len(package))))
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(10_000)]
    texts += [
        char * count + suffix
        for char in " -=a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == package.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("ab", max_size=30),
)
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores(scores, text):
    vocab = ["a", "b", *scores]
    table = PrefixTable(
        {piece: (n, scores.get(piece, 0)) for n, piece in enumerate(vocab)}, []
    )
    parts = list(text)
    while merges := [
        n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in scores
    ]:
        best = max(merges, key=lambda n: scores[parts[n] + parts[n + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    assert [vocab[n] for n in table.encode(text)] == parts


def test_edge_case_rows_round_trip(spark, tokenizer, package):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        generate_prose(0, 400_000),
        "a" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    expected = [
        (n, ids := package.encode(text or ""), package.decode(ids)) for n, text in rows
    ]
    assert_rows(encode_and_decode(make_documents_df(spark, rows), tokenizer), expected)
    assert encode_and_decode(make_documents_df(spark, []), tokenizer).collect() == []


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, tokenizer, package):
    rng = random.Random(0)
    sequences = [
        [1, *rng.choices([0, *range(3, 400)], k=rng.randrange(6)), 2]
        for _ in range(500)
    ]
    rows = [(ids, package.decode(ids)) for ids in sequences] + [
        (None, ""),
        ([None, -1, 10**6], ""),
    ]
    df = make_df(spark, "ids array<int>, text string", rows)
    assert_rows(df.select("ids", tokenizer.decode("ids")), rows)


def test_sample_digests_match_sentencepiece(spark, package):
    expected = []
    for row in read_sample_rows("documents", "sf0.001"):
        ids = package.encode(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), package.decode(ids).encode()
        expected.append(
            (row["doc_id"], len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert_rows(digest_pieces(spark, sample_data_dir("sf0.001")), expected)
