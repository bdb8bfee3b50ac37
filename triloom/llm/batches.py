"""Vectorized helpers used within Spark tasks: size-based batching, word splitting, hashing and integer encoding.

A *ragged* array is stored as a flat array plus ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

WHITE_SPACE = b" \t\n\v\f\r"

# Per-row overhead, so that rows with empty text still count towards the batch size limit.
_ROW_BYTES = 64
# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``bounds`` holds the offsets of each text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, emitting each batch once its text and row overhead reach or exceed ``limit`` bytes."""
    buffered, remaining_bytes = [], limit
    for batch in batches:
        _release_unused_memory()
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + np.int64(_ROW_BYTES)
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], limit
    if buffered:
        yield pa.concat_batches(buffered)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow and malloc memory, which Spark's reused Python workers would otherwise hold across jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element of a ragged array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is less than ``limit``."""
    boundaries = [*run_starts(lengths_to_offsets(weights)[:-1] // limit), len(weights)]
    return map(slice, boundaries, boundaries[1:])


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat bytes and offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged numeric array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def isin_bytes(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in members for value in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII separators and dictionary-encode the resulting words."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
    in_word = ~isin_bytes(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to produce an (n + 1)-gram hash."""
    mixed = prefix_hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO_64
    mixed += word_hashes
    return mixed


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints, returning flat bytes and offsets.

    Each byte holds seven bits, least significant group first. The high bit is the continuation flag.
    """
    lengths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the integers encoded by `encode_varints`."""
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each list in a ragged array as its first value and deltas. Lists must be non-empty and ascending."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the lists encoded by `delta_encode`."""
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length 64-bit integer columns by byte plane, omitting all-zero high-order planes."""
    widths = [
        -(-int(column.view(np.uint64).max(initial=0)).bit_length() // 8) or 1
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    parts = [bytes([len(columns), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T[:width]
        ):
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_columns` into a matrix with one row per original column."""
    widths = packed[1 : 1 + packed[0]]
    planes = np.frombuffer(
        zstandard.decompress(packed[1 + packed[0] :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    plane_indices = [
        (column, byte_index)
        for column, width in enumerate(widths)
        for byte_index in range(width)
    ]
    for (column, byte_index), plane in zip(plane_indices, planes, strict=True):
        columns[column, :, byte_index] = plane
    return columns.view(np.int64)[:, :, 0]
