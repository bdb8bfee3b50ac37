"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash").

Classical MinHash needs one permutation per coordinate. C-MinHash uses an initial permutation to remove structure
from the sets, then derives all coordinates from circular shifts of a second permutation. All values for a shingle
are therefore adjacent in one table, so computing a signature takes one contiguous read per shingle.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from triloom.llm.batches import extend_hashes, hash_words, split_words

# Bit width of the shingle hash space. Collisions can produce false candidate pairs, but never false matches.
UNIVERSE_BITS = 22

_SHINGLES_PER_STEP = 1024


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``words_per_shingle`` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes]
    ngram_hashes = [hashes]
    for length in range(1, words_per_shingle):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], hashes[length:]))

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        extra_words = min(end - start, words_per_shingle) - 1
        if extra_words < 0:
            return hashes[:0]
        shingles = np.sort(ngram_hashes[extra_words][start : end - extra_words])
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    offsets = words.bounds.tolist()
    return list(map(get_distinct_shingles, offsets, offsets[1:]))


class CirculantMinHash:
    """Generator of fixed-length C-MinHash signatures. Both permutations are deterministic for a given seed."""

    def __init__(self, length: int, seed: int = 0, universe_bits: int = UNIVERSE_BITS):
        rng = np.random.RandomState(seed)
        self.length = length
        self.initial = rng.permutation(2**universe_bits).astype(np.uint32)
        self.shifted = np.resize(
            rng.permutation(2**universe_bits).astype(np.uint32),
            2**universe_bits + length,
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set; coordinate ``k`` is the minimum of ``shifted[initial[shingle] + k]``."""
        shifts = sliding_window_view(self.shifted, self.length)
        position_mask = np.int64(len(self.initial) - 1)
        rows = np.full((len(sets), self.length), len(self.initial), np.uint32)
        for row, shingles in zip(rows, sets, strict=True):
            positions = self.initial[shingles.view(np.int64) & position_mask]
            for start in range(0, len(positions), _SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=row,
                )
        return rows


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band. Signatures that match on an entire band share its key."""
    coordinates = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) + np.zeros(
        (len(signatures), 1), np.uint64
    )
    for row in range(coordinates.shape[2]):
        keys = extend_hashes(keys, coordinates[:, :, row])
    return keys.view(np.int64)
