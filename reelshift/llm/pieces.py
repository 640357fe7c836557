"""Shuffle-free column expressions that encode full texts to SentencePiece ids and decode them."""

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshift.llm.arrays import sizes_to_offsets, segmented_sum
from reelshift.llm.prefix_table import PrefixTable
from reelshift.llm.words import map_texts, slice_by_bytes, text_bytes

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Sample text for detecting input normalisation and unsupported model types.
_PROBE_TEXT = " The \ufb01rst  unencodable\u00a0\uff21\tline,\r\ne\u0301 1234 \U0010ffff reprocessed. "

_MAX_CACHED_SPANS = 400_000


class PieceTokenizer:
    """A tokenizer for SentencePiece BPE models with byte fallback and no input normalisation.

    The `sentencepiece` package is used only to load and check the model, in the session's process.
    Other model types raise `ValueError`.
    """

    def __init__(self, model_file: str | Path):
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        self._begin = model.bos_id()
        self._end = model.eos_id()
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(len(model)):
            text = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                pieces[text] = piece_id, model.get_score(piece_id)
                surfaces.append(text.encode())
        if len(byte_ids) != 256 or not set("".join(pieces)) <= pieces.keys():
            raise ValueError(
                f"{model_file} lacks byte fallback, or characters of its own pieces"
            )

        self._table = PrefixTable(pieces, [byte_ids[byte] for byte in range(256)])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [piece_id for text, (piece_id, _) in pieces.items() if text[0] == " "]
        ] = True
        self._can_cut = _build_byte_split_table([text.encode() for text in pieces])
        self._remembered: dict[str, bytes] = {}
        expected = model.encode(_PROBE_TEXT, add_bos=True, add_eos=True)
        if self.encode_texts(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                f"{model_file} normalises its input, or is not a merge-type model"
            )

    def encode(self, text: str | Column) -> Column:
        """Encode a full text to token ids, adding BOS and EOS. Null is treated as empty."""
        return map_texts(self.encode_texts, text, "array<int>")

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of token ids to text.

        A null array is treated as empty. Null and out-of-vocabulary ids are skipped, and each
        invalid UTF-8 byte is replaced with U+FFFD.
        """
        tables = self._surfaces, self._is_visible, self._opens_word

        def apply(id_lists: pa.Array) -> pa.Array:
            sizes = id_lists.value_lengths().to_numpy()
            return pa.concat_arrays(
                [
                    _decode(chunk, *tables)
                    for chunk in slice_by_bytes(id_lists, 4 * sizes)
                ]
            )

        return F.arrow_udf(apply, "string")(
            F.coalesce(ids, F.array().cast("array<int>"))
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can cross, and encode each distinct span once."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        data, sizes = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[sizes_to_offsets(sizes)] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(self._encode_stretches(distinct_spans), pa.large_binary())
        id_bytes, id_sizes = text_bytes(encoded.take(spans.indices))
        token_offsets = sizes_to_offsets(id_sizes // 4)[
            np.searchsorted(span_offsets, sizes_to_offsets(sizes))
        ]
        special_ids = np.tile([self._begin, self._end], len(sizes))
        ids = np.insert(
            id_bytes.view(np.int32), np.repeat(token_offsets, 2)[1:-1], special_ids
        )
        return pa.ListArray.from_arrays(
            token_offsets + 2 * np.arange(len(token_offsets)), ids
        )

    def _encode_stretches(self, spans: np.ndarray) -> list[bytes]:
        cache = self._remembered
        if len(cache) > _MAX_CACHED_SPANS:
            cache.clear()
        return [
            cache.get(text)
            or cache.setdefault(text, array("i", self._table.encode(text)).tobytes())
            for text in spans
        ]


def encode_and_decode(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Return each row's `doc_id`, the token `ids` of its full `text`, and the `decoded` text.

    Null text is treated as empty and encodes to just BOS and EOS. Rows are processed independently,
    so null and duplicate ids pass through. Other columns are ignored.
    """
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.withColumn("decoded", tokenizer.decode("ids"))


def _build_byte_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that are never adjacent within a piece or a character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        can_split[pair] = False
    return can_split.ravel()


def _decode(
    id_lists: pa.Array,
    surfaces: pa.Array,
    is_visible: np.ndarray,
    is_word_start: np.ndarray,
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    visible_mask = (
        (ids >= 0) & (ids < len(is_visible)) & is_visible.take(ids, mode="clip")
    )
    ids = ids[visible_mask]
    sizes = segmented_sum(visible_mask, id_lists.value_lengths().to_numpy())
    data, byte_lengths = text_bytes(surfaces.take(ids))
    token_offsets = sizes_to_offsets(sizes)
    byte_offsets = sizes_to_offsets(byte_lengths)[token_offsets]
    # Strip the leading space added during encoding.
    starts = (
        byte_offsets[:-1] + np.append(is_word_start[ids], False)[token_offsets[:-1]]
    )
    texts = [
        _decode_utf8_lossy(data[start:end].tobytes())
        for start, end in zip(starts, byte_offsets[1:])
    ]
    return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escapes = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
        return data.decode(errors="surrogateescape").translate(escapes)
