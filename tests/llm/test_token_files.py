import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_table_rows,
)
from triloom.llm import queries, token_files
from triloom.llm.batches import to_ragged_bytes
from triloom.llm.context_mixture import ContextMixture
from triloom.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from triloom.llm.token_files import read_token_files, write_token_files
from triloom.llm.wordwise import WordCachingEncoder, load_encoder, tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,'s~aB1\u03a3\u00e9\u0301\u00a0\u2003\x85\x1c\x00",
    "<|endoftext|>",
    "the",
    "!",
    "\u0130",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    reference = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: np.array(
        [*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def ragged_to_lists(ids, offsets):
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@given(
    st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    assert isinstance(encoder, WordCachingEncoder)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ragged_to_lists(*encoder(pa.array(texts, pa.string()))) == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert ragged_to_lists(
        *load_encoder(reference.to_str())(pa.array(["a\nb, c"]))
    ) == [reference.encode("a\nb, c").ids]


def test_full_cache_does_not_affect_encoding():
    def encode_as_byte_ids(words):
        data, offsets = to_ragged_bytes(words)
        return data.astype(np.int32), offsets

    encoder = WordCachingEncoder(
        encode_as_byte_ids, {b" ": bytes(range(256))}, cache_bytes=500
    )
    for text in (prose(seed, 40, vocabulary=90) for seed in range(20)):
        assert ragged_to_lists(*encoder(pa.array([text]))) == [list(text.encode())]


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=40))
@settings(deadline=None, max_examples=40)
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


@pytest.mark.parametrize(
    "count, distinct", [(1023, 1), (1025, 9), (70_001, 2**32), (BLOCK_IDS, 2)]
)
def test_range_coder_round_trips_multi_lane_blocks(count, distinct):
    ids = np.random.default_rng(count).integers(0, distinct, count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_model_learns_each_context_order():
    rng = np.random.default_rng(0)
    order0_ids = np.minimum(rng.geometric(0.5, 200_000), 63)
    order1_ids = np.resize(rng.permutation(67), 200_000)
    # One ID alone does not predict the next, but the previous two determine it.
    order2_ids = [0, 1]
    while len(order2_ids) < 200_000:
        order2_ids.append((order2_ids[-1] + 59 * order2_ids[-2]) % 61)
    bits_per_token = [
        8 * len(encode_block(np.array(ids))) / len(ids)
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert bits_per_token[0] < 2.5 and bits_per_token[1] < 0.5 and bits_per_token[2] < 1


def test_model_learns_from_all_previously_encoded_ids(monkeypatch):
    original_predict = ContextMixture.predict
    original_learn = ContextMixture.learn
    pending_ids, update_matches = [], []

    def spy_predict(model, prev_ids, pairs):
        pending_ids.extend(prev_ids.tolist())
        return original_predict(model, prev_ids, pairs)

    def spy_learn(model, prev_ids, *args):
        update_matches.append(prev_ids.tolist() == pending_ids)
        pending_ids.clear()
        original_learn(model, prev_ids, *args)

    monkeypatch.setattr(ContextMixture, "predict", spy_predict)
    monkeypatch.setattr(ContextMixture, "learn", spy_learn)
    encode_block(np.random.default_rng(0).integers(0, 50, 5000))
    assert update_matches and all(update_matches)


def test_decoding_corrupt_block_raises():
    ids = np.arange(60) % 7 * 1000
    rng = random.Random(0)
    block = encode_block(ids)
    for offset in range(len(block) - 8):
        # Deliberately corrupt the block by flipping one bit.
        flipped = (
            block[:offset]
            + bytes([block[offset] ^ 1 << rng.randrange(8)])
            + block[offset + 1 :]
        )
        for corrupted in (flipped, block[:offset]):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50_000)
    rows = [(i * 7 % 101, f'"{prose(i, i)}"x') for i in range(101)] + EDGE_CASE_ROWS
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "ids"),
        tokenizer_path(queries.WORD_TOKENIZER),
        1,
        1500,
    )
    actual_rows = (
        read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    )
    assert to_multiset((row.doc_id, row.ids) for row in actual_rows) == to_multiset(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual_rows] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual_rows[:-1]),
    ]

    shard = next((tmp_path / "ids").glob("part-*"))
    content = shard.read_bytes()
    # Deliberately corrupt the shard by truncating it or modifying its index.
    for corrupted in (content[:-1], content[:41] + b"\x7f" + content[42:]):
        with pytest.raises(CorruptBlockError):
            token_files._decode_shard(corrupted)
    shard.write_bytes(b"")
    with pytest.raises(FileNotFoundError, match=shard.name):
        read_token_files(spark, str(tmp_path / "ids"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "ids"),
        tokenizer_path(queries.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_job_matches_reference(spark, data_root, ids_of):
    data_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        id_bytes = ids_of(text)
        expected.append((doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes)))
        start += len(id_bytes) // 4
    assert to_multiset(queries.coded_token_files(spark, data_dir)) == to_multiset(
        expected
    )
