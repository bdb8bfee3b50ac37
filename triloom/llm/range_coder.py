"""Range coding of token ids in checksummed blocks, each starting from an empty `ContextMixture`.

Arithmetic coding is sequential, so a block is split into *lanes* of consecutive ids. Each lane has its own coder
state; all lanes advance in lockstep in one vectorized operation and share the block's model.

Block layout, using 32-bit little-endian words: a header with the id count, the ids' CRC-32 and the table size; a
varint table with each lane's word count and the delta-encoded distinct ids; and each lane's code words.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from triloom.llm.batches import lengths_to_offsets, decode_varints, encode_varints
from triloom.llm.context_mixture import (
    MIN_RESIDUAL_MASS,
    PROBABILITY_BITS,
    ContextMixture,
)

BLOCK_IDS = MIN_RESIDUAL_MASS // 2
IDS_PER_LANE = 512

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Renormalisation keeps a coder's range between 2**30 and 2**62 by shifting one word at a time.
_WORD_BITS = 32
_KEPT_BITS = 30
_MAX_UPDATE_INTERVAL = 64


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original ids."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode between 1 and `BLOCK_IDS` ids, each less than 2**32."""
    ids = ids.astype("<u4")
    n_steps, n_lanes = _block_shape(len(ids))
    alphabet, ranks = _rank(ids)
    # Two rows of zeros provide each lane's initial context; the last lane is also zero-padded.
    symbols = np.zeros((2 + n_steps, n_lanes), np.int64)
    symbols[2:] = (
        np.pad(ranks, (0, n_steps * n_lanes - len(ids))).reshape(n_lanes, n_steps).T
    )

    model = ContextMixture(len(alphabet))
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, 1 << _KEPT_BITS + _WORD_BITS)
    words = np.zeros(n_lanes * (n_steps + 2), np.int64)
    cursors = np.arange(n_lanes)
    for step, prediction in _iter_predictions(model, symbols):
        start, width = model.interval(prediction, symbols[step])
        range_size >>= PROBABILITY_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _KEPT_BITS)
        write_pos = cursors[renorm_lanes]
        value = low[renorm_lanes]
        words[write_pos], cursors[renorm_lanes] = (
            value >> _KEPT_BITS,
            write_pos + n_lanes,
        )
        low[renorm_lanes] = (value & 2**_KEPT_BITS - 1) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    words[cursors], words[cursors + n_lanes] = (
        low >> _KEPT_BITS,
        (low & 2**_KEPT_BITS - 1) << _WORD_BITS - _KEPT_BITS,
    )

    lane_sizes = cursors // n_lanes + 2
    words = words.reshape(-1, n_lanes)[: lane_sizes.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    payload = words.astype("<u4").T[np.arange(len(words)) < lane_sizes[:, None]]
    table, _ = encode_varints(
        np.concatenate([lane_sizes, np.diff(alphabet.astype(np.int64), prepend=0)])
    )
    return b"".join(
        [struct.pack(_HEADER, len(ids), zlib.crc32(ids), len(table)), table, payload]
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's ids. Raises `CorruptBlockError` if they don't match its checksum."""
    n_ids, checksum, lane_sizes, alphabet, payload = _parse_block(block)
    n_steps, n_lanes = _block_shape(n_ids)
    cursors = lengths_to_offsets(lane_sizes)[:-1]
    spare_bits = _WORD_BITS - _KEPT_BITS
    offset = payload[cursors] << _KEPT_BITS | payload[cursors + 1] >> spare_bits
    range_size = np.full(n_lanes, 1 << _KEPT_BITS + _WORD_BITS)
    input_words = np.append(
        payload[1:-1] << _KEPT_BITS & 2**_WORD_BITS - 1 | payload[2:] >> spare_bits, 0
    )

    model = ContextMixture(len(alphabet))
    symbols = np.zeros((2 + n_steps, n_lanes), np.int64)
    for step, prediction in _iter_predictions(model, symbols):
        range_size >>= PROBABILITY_BITS
        symbols[step] = model.symbols_at(prediction, offset // range_size)
        start, width = model.interval(prediction, symbols[step])
        offset -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _KEPT_BITS)
        read_pos = cursors[renorm_lanes]
        offset[renorm_lanes], cursors[renorm_lanes] = (
            offset[renorm_lanes] << _WORD_BITS
            | input_words.take(read_pos, mode="clip"),
            read_pos + 1,
        )
        range_size[renorm_lanes] <<= _WORD_BITS

    ids = alphabet.take(symbols[2:]).T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("A block's ids don't match its checksum")
    return ids


def _rank(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index among them. Realistic vocabulary sizes avoid a sort."""
    if ids.max() >= BLOCK_IDS:
        return np.unique(ids, return_inverse=True)
    present = np.zeros(ids.max() + 1, bool)
    present[ids] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[ids]


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the step and lane counts. The lane count is odd, as a power of two thrashes the cache on transpose."""
    n_lanes = n_ids // IDS_PER_LANE | 1
    return -(-n_ids // n_lanes), n_lanes


def _iter_predictions(model: ContextMixture, symbols: np.ndarray) -> Iterator[tuple]:
    """Yield each step with its prediction. The caller must fill ``symbols[step]`` before advancing the iterator.

    The model is updated after every step at first, then at increasing intervals as it converges.
    """
    start = 2
    while start < len(symbols):
        end = min(start + min(start // 2, _MAX_UPDATE_INTERVAL), len(symbols))
        pair_contexts, mixing_contexts = [], []
        for step in range(start, end):
            pair_contexts.append(
                model.pair_contexts(symbols[step - 2], symbols[step - 1])
            )
            prediction = model.predict(symbols[step - 1], pair_contexts[-1])
            mixing_contexts.append(prediction.situation)
            yield step, prediction
        if end < len(symbols):
            contexts = (
                symbols[start - 1 : end - 1].ravel(),
                np.concatenate(pair_contexts),
                np.concatenate(mixing_contexts),
            )
            model.learn(*contexts, symbols[start:end].ravel())
        start = end


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    n_ids, checksum, table_size = struct.unpack_from(
        _HEADER, block.ljust(_HEADER_BYTES, b"\0")
    )
    table = block[_HEADER_BYTES : _HEADER_BYTES + table_size]
    payload = block[_HEADER_BYTES + table_size :]
    lane_sizes, id_deltas = np.split(
        decode_varints(np.frombuffer(table, np.uint8)), [_block_shape(n_ids)[1]]
    )
    if (
        not 0 < len(id_deltas) <= n_ids <= BLOCK_IDS
        or lane_sizes.min() < 2
        or 4 * lane_sizes.sum() != len(payload)
    ):
        raise CorruptBlockError("A block's header doesn't fit its content")
    return (
        n_ids,
        checksum,
        lane_sizes,
        np.cumsum(id_deltas).astype("<u4"),
        np.frombuffer(payload, "<u4").astype(np.int64),
    )
