"""Tokenization with a per-word cache, for tokenizers whose tokens never span whitespace-separated words."""

import os
import string
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from triloom.llm import batches as arrays
from triloom.llm.staging import cache_per_worker

CACHE_BYTES = 48 * 2**20
BATCH_BYTES = 4 * 2**20

# Maps texts to a ragged array of 32-bit token ids.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_ID_BYTES = 4
_NEW_BYTES_PER_STEP = 2**17
# The final UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LAST_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
# Latin and Cyrillic letters that can be normalised one character at a time, which excludes the dotted capital I.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130), *range(0x400, 0x460)])
    )
)
_PROBE_TEXT = " It's 12 345,  two\tWords.\nNext:\n\n  (x)\r\n\u00e9\u00a0 \u2003\u03a3\u0391\u03a3 e \u0301 a!b?c;d#e "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCachingEncoder:
    """An `Encode` that splits texts into words and calls ``encode`` only on cache misses.

    ``split_rules`` has up to eight entries, each mapping the bytes that can start a word to the bytes that must
    precede them. When the cache is full, the newest words are evicted, as the oldest tend to be the most frequent.
    """

    def __init__(
        self,
        encode: Encode,
        split_rules: Mapping[bytes, bytes],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._rule_bits = [
            bytes(
                sum(
                    1 << rule
                    for rule, byte_set in enumerate(byte_sets)
                    if byte in byte_set
                )
                for byte in range(256)
            )
            for byte_sets in (split_rules.keys(), split_rules.values())
        ]
        self._words = self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._entry_by_hash = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.to_ragged_bytes(texts)
        raw = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        start_bits, end_bits = (
            np.frombuffer(raw.translate(bits), np.uint8) for bits in self._rule_bits
        )
        is_boundary[1:-1] = start_bits[1:] & end_bits[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        ids, id_offsets = arrays.to_ragged_bytes(
            self._ids.take(entries).take(dict_encoded.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // _ID_BYTES,
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any that are missing."""
        self._make_room()
        hashes = arrays.hash_words(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries = np.full(len(words), -1, np.int32)
        if len(self._words):
            entries[order] = self._entry_by_hash.take(positions, mode="clip")
            entries[
                pc.not_equal(self._words.take(entries), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        is_miss = entries[order] < 0
        new_words = words.take(order[is_miss])
        entries[order[is_miss]] = new_entries = len(self._words) + np.arange(
            len(new_words)
        )

        chunks = arrays.slice_by_weight(
            pc.binary_length(new_words).to_numpy(), _NEW_BYTES_PER_STEP
        )
        encoded = (self._encode(new_words[chunk]) for chunk in chunks)
        packed = [
            arrays.to_binary_array(ids.view(np.uint8), _ID_BYTES * offsets)
            for ids, offsets in encoded
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *packed])
        self._hashes = np.insert(
            self._hashes, positions[is_miss], hashes[order[is_miss]]
        )
        self._entry_by_hash = np.insert(
            self._entry_by_hash, positions[is_miss], new_entries
        )
        return entries

    def _make_room(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            n_retained = len(self._words) // 2
            is_retained = self._entry_by_hash < n_retained
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._hashes, self._entry_by_hash = (
                self._hashes[is_retained],
                self._entry_by_hash[is_retained],
            )


def make_encoder_factory(
    spark: SparkSession, path: str, special_as_text: bool = False
) -> Callable[[], Encode]:
    """Return a per-worker `Encode` factory for a ``tokenizers`` file, which only needs to exist on the driver."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return cache_per_worker(
        spark, lambda: load_encoder(tokenizer_json, special_as_text)
    )


def load_encoder(tokenizer_json: str, special_as_text: bool = False) -> Encode:
    """Load a full-text encoder that adds no special tokens, with word caching if a probe text encodes identically."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encode_text(text), np.int32)
            for text in texts.cast(pa.string()).fill_null("").to_pylist()
        ]
        return np.concatenate([np.empty(0, np.int32), *ids]), arrays.lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    drops_whitespace = not encode_text(" \n\u00a0")
    plain_word_pattern = (
        "^[ \n]*" if drops_whitespace else "^ ?"
    ) + f"[{_PLAIN_LETTERS}]+$"
    char_mapping = _get_char_mapping(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words. A plain-letter word is one pre-token, so it goes directly to the model, which is 3x as fast."""
        texts = words.cast(pa.string())
        ids = []
        offsets = [0]
        plain_mask = pc.match_substring_regex(texts, plain_word_pattern)
        for text, is_plain in zip(
            *(np.asarray(column).tolist() for column in (texts, plain_mask)),
            strict=True,
        ):
            ids += (
                [token.id for token in tokenize(text.translate(char_mapping))]
                if is_plain
                else encode_text(text)
            )
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    word_end_bytes = bytes(range(256)).translate(
        None,
        arrays.WHITE_SPACE + (b"" if drops_whitespace else _UNICODE_SPACE_LAST_BYTES),
    )
    split_rules = {
        arrays.WHITE_SPACE: word_end_bytes,
        b".,;:!?#$%&*": string.ascii_letters.encode(),
    }
    caching_encoder = WordCachingEncoder(encode_words, split_rules)
    added_token_probes = [
        f"a {token.content} b"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([_PROBE_TEXT, _PLAIN_LETTERS, *added_token_probes])
    return (
        caching_encoder
        if np.array_equal(caching_encoder(probe)[0], encode(probe)[0])
        else encode
    )


def _get_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map plain letters, space and newline to their normalised, pre-tokenized forms."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return "".join(pre_token for pre_token, _ in pre_tokens)

    return {
        ord(character): preprocess(character) for character in f" \n{_PLAIN_LETTERS}"
    }
