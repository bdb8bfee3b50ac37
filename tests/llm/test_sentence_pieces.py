import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, read_table_rows
from triloom.llm import queries
from triloom.llm.piece_model import PieceType, PieceModel
from triloom.llm.sentence_pieces import PieceCodec, SentencePieceTokenizer
from triloom.llm.wordwise import tokenizer_path

UNIGRAM, BPE = 1, 2


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_synthetic_model(pieces, algorithm, piece_type=PieceType.NORMAL, symbols=()):
    entries = [
        ("<unk>", 0, PieceType.UNKNOWN),
        *((piece, score, piece_type) for piece, score in pieces.items()),
    ]
    entries += [(symbol, 0, PieceType.USER_DEFINED) for symbol in symbols]
    serialized_entries = (
        encode_proto_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in entries
    )
    return b"".join(
        encode_proto_field(1, entry) for entry in serialized_entries
    ) + encode_proto_field(2, bytes([0x18, algorithm]))


def load_codec_and_reference(model_proto):
    return PieceCodec(
        PieceModel.parse(model_proto)
    ), sentencepiece.SentencePieceProcessor(model_proto=model_proto)


def assert_codec_matches_reference(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


@pytest.fixture(scope="module")
def public():
    return load_codec_and_reference(
        Path(tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    )


@given(
    st.lists(
        st.text(max_size=30) | st.text(" \n.,thein\u2581=\u00e9", max_size=40),
        max_size=8,
    )
)
@settings(deadline=None)
def test_encoding_arbitrary_text_matches_reference(public, texts):
    assert_codec_matches_reference(*public, texts)


def test_long_runs_and_tied_merges_match_reference(public):
    patterns = " ", "a", "-=", "acgt", "\u65e5\u672c", "\U00013000"
    runs = [pattern * count for pattern in patterns for count in (2, 3, 17, 33, 1500)]
    assert_codec_matches_reference(*public, [*runs, "<s> <unk> <0x41>"])


@given(st.lists(st.integers(3, 300) | st.integers(0, 31_999), min_size=1, max_size=8))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_reference(public, ids):
    codec, reference = public
    assert codec.decode(pa.array([ids])).to_pylist() == [reference.decode(ids)]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(8))
def test_random_models_with_tied_scores_match_reference(algorithm, seed):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(piece)
        for size in (2, 3, 4)
        for piece in itertools.product("ab\u2581", repeat=size)
    ]
    pieces = {
        piece: -rng.randrange(1, 9)
        for piece in [*"ab\u2581", *rng.sample(multi_char_pieces, 60)]
    }
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(20))) for _ in range(300)]
    assert_codec_matches_reference(
        *load_codec_and_reference(build_synthetic_model(pieces, algorithm)), texts
    )


def test_character_map_normalization_matches_reference():
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = build_synthetic_model(
        dict.fromkeys([*"abefi12\u00e9\u2581", "fi", "\u2581a"], -1), UNIGRAM
    )
    texts = [
        "\uff21B \ufb01\te\u0301 \u00bd\u3000 ",
        "\u200b",
        "e",
        "\u0301\x00a\x01b",
        "",
    ]
    assert_codec_matches_reference(
        *load_codec_and_reference(model + normalizer.serialized_model_proto()), texts
    )


@pytest.mark.parametrize(
    "algorithm, symbols",
    [
        (UNIGRAM, ["<A>", "<A>b", "\u2581<b>"]),
        (BPE, ["<A>", "<A>b", "\u2581<b>"]),
        (BPE, ["<<", "<a", "a<", ">", "A.b", "A\u2581A"]),
    ],
)
@pytest.mark.parametrize("rule_name", ["identity", "nmt_nfkc_cf"])
def test_user_defined_pieces_are_not_split_and_match_reference(
    algorithm, symbols, rule_name
):
    rng = random.Random(rule_name)
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    pieces = {
        piece: -1 - 8 * rng.random()
        for piece in [*"ab<\u2581", "ab", "ba", "aab", "\u2581a", "b<", "<b"]
    }
    model = (
        build_synthetic_model(pieces, algorithm, symbols=symbols)
        + normalizer.serialized_model_proto()
    )
    fragments = [*"aabbA<>. ", *symbols]
    assert_codec_matches_reference(
        *load_codec_and_reference(model),
        ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(500)],
    )


def test_rejects_model_with_unsupported_piece_type():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(build_synthetic_model({"ab": 0}, UNIGRAM, PieceType.UNUSED))


def test_edge_case_rows_round_trip(spark, public):
    tokenizer = SentencePieceTokenizer(spark, tokenizer_path(queries.PIECE_MODEL))
    reference = public[1]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (doc_id, None if text is None else reference.encode(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(tokenizer.encode_documents(docs_df)) == to_multiset(
        (doc_id, ids, len(ids or []), True) for doc_id, ids in expected
    )
    assert to_multiset(
        docs_df.select("doc_id", tokenizer.decode(tokenizer.encode("text")))
    ) == to_multiset(EDGE_CASE_ROWS)
    assert tokenizer.encode_documents(documents(spark, [])).collect() == []
    assert (
        public[0].decode(pa.array([[None], [-1], [32_000]])).to_pylist()
        == [reference.decode([0])] * 3
    )


def test_job_matches_reference(spark, data_root, public):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (doc_id, public[1].encode(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert to_multiset(queries.sentence_piece_ids(spark, data_dir)) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
