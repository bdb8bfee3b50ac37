"""SentencePiece encoding and decoding, with token ids that match the ``sentencepiece`` library.

The model is compiled once and broadcast. Texts are encoded within their partition, without a shuffle, and each
worker caches a word's segmentation after its first lattice search. When two paths of a unigram model have the
same weight, the library's tie-break depends on its rounding, so this implementation may choose the other path.
"""

import itertools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm import batches as arrays
from triloom.llm.piece_model import PieceType, PieceModel
from triloom.llm.piece_normaliser import Normaliser
from triloom.llm.piece_transducer import PieceTransducer
from triloom.llm.staging import cache_per_worker
from triloom.llm.wordwise import WordCachingEncoder

# Segmenting a word is cheap, so a small cache and small batches are sufficient.
CACHE_BYTES = 12 * 2**20
BATCH_BYTES = 2 * 2**20

_SURROGATE_ESCAPES = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """A compiled model that encodes and decodes Arrow arrays. Nulls are preserved in both directions."""

    def __init__(self, model: PieceModel):
        piece_to_id = model.ids_of(PieceType.NORMAL) | model.ids_of(
            PieceType.USER_DEFINED
        )
        # Text can safely be split between two bytes that are never adjacent within a piece.
        byte_pairs = {
            pair for piece in piece_to_id for pair in itertools.pairwise(piece.encode())
        }
        split_rules = {
            bytes([byte]): bytes(
                left for left in range(256) if (left, byte) not in byte_pairs
            )
            for byte in b" \n.,"
        }
        self._normalise = Normaliser(model)
        self._segment = WordCachingEncoder(
            PieceTransducer(model), split_rules, CACHE_BYTES
        )
        self._unknown = model.kinds.index(PieceType.UNKNOWN)

        surfaces = {piece_id: piece.encode() for piece, piece_id in piece_to_id.items()}
        surfaces |= {
            piece_id: bytes.fromhex(piece[3:5])
            for piece, piece_id in model.ids_of(PieceType.BYTE).items()
        }
        surfaces[self._unknown] = model.unknown_surface
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(model.pieces))]
        )
        self._opens_word = np.zeros(len(model.pieces), bool)
        self._collapse_spaces = model.collapse_spaces
        if model.dummy_prefix or model.collapse_spaces:
            self._opens_word[
                [piece_id for piece, piece_id in piece_to_id.items() if piece[0] == " "]
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunks = [
            self._encode(texts[chunk])
            for chunk in arrays.slice_by_weight(sizes, BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids decode as the unknown piece."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            self._decode(ids[chunk])
            for chunk in arrays.slice_by_weight(sizes, BATCH_BYTES // 4)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._segment(self._normalise(texts))
        unknown_idx = np.flatnonzero(ids == self._unknown)
        # Without byte fallback, consecutive unknown characters collapse into one piece.
        repeat_idx = np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], offsets)
        offsets = pa.array(offsets - np.searchsorted(repeat_idx, offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, repeat_idx), mask=texts.is_null()
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        data, piece_offsets = arrays.to_ragged_bytes(self._surfaces.take(ids))
        space_offsets = piece_offsets[self._leading_words(ids, offsets, piece_offsets)]
        offsets = piece_offsets[offsets]
        raw = arrays.to_binary_array(
            np.delete(data, space_offsets),
            offsets - np.searchsorted(space_offsets, offsets),
        )
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [
                    _SURROGATE_ESCAPES.sub(
                        "\ufffd", value.decode(errors="surrogateescape")
                    )
                    for value in raw.tolist()
                ]
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _leading_words(
        self, ids: np.ndarray, offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pieces whose leading space is stripped.

        This applies to each text's first piece or, if the model collapses spaces, to every piece up to and
        including the first that produces output.
        """
        output_offsets = (
            piece_offsets - arrays.lengths_to_offsets(self._opens_word[ids])
            if self._collapse_spaces
            else piece_offsets
        )
        ends = np.minimum(
            np.searchsorted(output_offsets, output_offsets[offsets[:-1]], "right"),
            offsets[1:],
        )
        leading_idx = arrays.concat_ranges(offsets[:-1], ends - offsets[:-1])
        return leading_idx[self._opens_word[ids[leading_idx]]]


class SentencePieceTokenizer:
    """Column functions for a SentencePiece model. The model file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        codec = PieceCodec(PieceModel.parse(Path(path).read_bytes()))
        self._codec = cache_per_worker(spark, lambda: codec)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Empty text gives an empty array, and null gives null."""
        get_codec = self._codec

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return F.arrow_udf(encode_pieces, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""
        get_codec = self._codec

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return F.arrow_udf(decode_pieces, "string")(ids)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text) per row.

        Null text gives null ids, zero tokens and a true ``round_trip``. Duplicate rows and null document ids are
        preserved; other columns are ignored. The round trip fails on text the model normalises, e.g. a literal U+2581.
        """
        get_codec = self._codec

        def encode_and_verify(batches):
            for batch in arrays.rebatch_by_bytes(batches, BATCH_BYTES):
                ids = get_codec().encode(batch["text"])
                n_tokens = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
                round_trip = pc.equal(get_codec().decode(ids), batch["text"]).fill_null(
                    True
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "n_tokens": n_tokens,
                        "round_trip": round_trip,
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            encode_and_verify,
            "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
        )
