"""Arc weights for the piece transducer, in the tropical semiring: the best path has the minimum total weight.

A unigram model's weight is a piece's negative log probability. A BPE model's scores are merge priorities, so the
path with the best total score is not its segmentation. Instead, a sequence of pieces is the BPE segmentation if and
only if every adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE tokenization"). For BPE the state is therefore the previous piece, and an arc costs 1 after a
compatible piece and infinity otherwise.
"""

import numpy as np
import pandas as pd

from triloom.llm.batches import GOLDEN_RATIO_64
from triloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_UNKNOWN_PENALTY = 10.0
# Score bonus per byte, excluding the first, for user-defined pieces in a unigram model.
_SYMBOL_BONUS = 0.1
_CACHE_BITS = 21


class UnigramWeights:
    """Unigram arc weights, which depend only on the current piece."""

    def __init__(self, model: PieceModel):
        self.usable = model.ids_of(PieceType.NORMAL)
        self._costs = -np.array(model.scores)
        self._costs[model.kinds.index(PieceType.UNKNOWN)] = (
            self._costs[list(self.usable.values())].max() + _UNKNOWN_PENALTY
        )
        for piece, piece_id in model.ids_of(PieceType.USER_DEFINED).items():
            self._costs[piece_id] = -_SYMBOL_BONUS * (
                len(piece.replace(" ", SPACE_MARK).encode()) - 1
            )

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._costs[pieces]


class MergeWeights:
    """BPE arc weights, computed lazily and cached because a vocabulary has around a billion piece pairs."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        if not set("".join(ids)) <= set(ids):
            raise ValueError("Every character of a BPE piece must be a piece itself")
        self._count = len(model.pieces)
        self._memory = None
        merges = {
            ids[piece[:split]] * self._count
            + ids[piece[split:]]: model.scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf])

        # Merge history of each piece: the next merge's score and the first and last symbols at every step.
        max_steps = max(map(len, ids))
        self._next_score = np.full((self._count, max_steps), -np.inf, np.float32)
        self._first, self._last = np.tile(
            np.arange(self._count, dtype=np.int32)[:, None], (2, 1, max_steps)
        )
        self.usable = {}
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            history = _merge_history(piece, scores)
            if len(history) == len(piece) - 1:
                self.usable[piece] = piece_id
                for step, (score, first, last) in enumerate(history):
                    self._next_score[piece_id, step] = score
                    self._first[piece_id, step], self._last[piece_id, step] = (
                        ids[first],
                        ids[last],
                    )

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._memory is None:
            self._memory = np.full(2**_CACHE_BITS, -1, np.int64)
        pairs = previous * np.int64(self._count) + pieces
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memory[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, unique_pairs = pd.factorize(pairs[misses])
            self._memory[slots[misses]] = entries[misses] = (
                unique_pairs << 1 | self._stay_apart(unique_pairs)
            )[codes]
        return np.array([np.inf, 1.0])[entries & 1]

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible pairs, for which BPE never merges across the piece boundary.

        Replays both pieces' merges in score order, leftmost on ties, and checks if a boundary merge takes priority.
        """
        is_compatible = np.ones(len(pairs), bool)
        indices = np.arange(len(pairs))
        left, right = (
            pieces * self._next_score.shape[1]
            for pieces in np.divmod(pairs, self._count)
        )
        while len(indices):
            boundary_pairs = self._last.take(left) * np.int64(
                self._count
            ) + self._first.take(right)
            boundary_scores = self._merge_scores[
                self._merges.get_indexer(boundary_pairs)
            ]
            left_scores = self._next_score.take(left)
            right_scores = self._next_score.take(right)
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[indices[is_merged]] = False
            active = ~is_merged & np.isfinite(np.maximum(left_scores, right_scores))
            advance_left = left_scores >= right_scores
            indices = indices[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_compatible


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[float, str, str]]:
    symbols, history = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols[:-1], symbols[1:], strict=True)
        ]
        if (best_score := max(pair_scores)) == -np.inf:
            break
        history.append((best_score, symbols[0], symbols[-1]))
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return history
