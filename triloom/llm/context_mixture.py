"""Adaptive model for the range coder that mixes order-0, order-1 and order-2 predictions of the next token id.

Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict a single next symbol from the previous
one or two symbols. The mixture is the order-0 distribution plus a point mass (spike) on each predicted symbol. Spike
weights are learned per mixer state (``situation``), which encodes each predictor's hit rate in its context and
whether the two predictions agree.

The model starts untrained and learns only from symbols already coded, so the decoder can reconstruct it exactly. As in
quasi-static coders, updates are batched over multiple steps, which allows vectorized prediction and learning.
"""

from typing import NamedTuple

import numpy as np

from triloom.llm.batches import lengths_to_offsets

PROBABILITY_BITS = 28
# Probability mass reserved for order 0. A block's alphabet size plus its token count must not exceed this value.
MIN_RESIDUAL_MASS = 2**22

_MAX_SPIKE_MASS = 2**PROBABILITY_BITS - MIN_RESIDUAL_MASS
_PAIR_CONTEXTS = 2**16
_LEVELS = 16
_STATE_BITS = 9


class Prediction(NamedTuple):
    """Parameters of the next-symbol distributions.

    ``situation`` is the mixer state. ``first`` and ``second`` are the cumulative order-0 counts of the symbols
    predicted by orders 1 and 2, the spikes are their added masses, and ``unit`` is the mass per order-0 count.
    """

    situation: np.ndarray
    first: np.ndarray
    second: np.ndarray
    first_spike: np.ndarray
    second_spike: np.ndarray
    unit: np.ndarray


class _ContextPredictor:
    """Tracks one predicted symbol per context, with exponentially decaying hit and trial counts."""

    def __init__(self, num_contexts: int):
        self.symbols, self._hits, self._trials = np.zeros((3, num_contexts), np.int32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Replace each prediction with its context's latest successor if that symbol performed better.

        Return a mask of the symbols that were predicted correctly before the update.
        """
        candidates = self.symbols.copy()
        candidates[contexts] = symbols
        is_hit = self.symbols.take(contexts) == symbols
        trials, hits, candidate_hits = (
            np.bincount(subset, minlength=len(candidates)).astype(np.int32)
            for subset in (
                contexts,
                contexts.compress(is_hit),
                contexts.compress(candidates.take(contexts) == symbols),
            )
        )
        self._hits += hits - (self._hits >> 2)
        self._trials += trials - (self._trials >> 2)
        to_replace = np.flatnonzero(2 * candidate_hits > self._hits + hits)
        self.symbols[to_replace] = candidates[to_replace]
        self._hits[to_replace], self._trials[to_replace] = (
            candidate_hits[to_replace],
            trials[to_replace],
        )
        return is_hit

    def levels(self) -> np.ndarray:
        return (self._hits * _LEVELS / (self._trials + 2)).astype(np.int64)


class ContextMixture:
    """Context-mixing model for a single block, whose symbols are numbered from 0."""

    def __init__(self, symbols: int):
        self._counts = np.ones(symbols, np.int64)
        self._orders = _ContextPredictor(symbols), _ContextPredictor(_PAIR_CONTEXTS)
        # Outcome counts per mixer state: neither prediction correct, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([6, 1, 1, 0], (2**_STATE_BITS, 1))
        self._rebuild()

    @staticmethod
    def pair_contexts(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash the previous two symbols into order-2 contexts."""
        return second_last * 40503 + last & _PAIR_CONTEXTS - 1

    def predict(self, order1_ctx: np.ndarray, order2_ctx: np.ndarray) -> Prediction:
        """Predict next-symbol distributions from the previous symbols (order 1) and `pair_contexts` (order 2)."""
        first = self._entries[0].take(order1_ctx)
        second = self._entries[1].take(order2_ctx)
        state = first + second & 2**_STATE_BITS - 1
        first >>= _STATE_BITS
        second >>= _STATE_BITS
        state += first == second
        return Prediction(
            state, first, second, *(weights.take(state) for weights in self._weights)
        )

    def interval(
        self, prediction: Prediction, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's coding interval in its predicted distribution."""
        _, first, second, first_spike, second_spike, unit = prediction
        offset = self._places.take(symbols)
        start = (
            unit * offset
            + first_spike * (first < offset)
            + second_spike * (second < offset)
        )
        width = (
            unit * self._counts.take(symbols)
            + first_spike * (first == offset)
            + second_spike * (second == offset)
        )
        return start, width

    def symbols_at(self, prediction: Prediction, points: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval contains each point. Subtracting the spikes leaves one order-0 lookup."""
        if self._by_place is None:
            num_symbols = len(self._counts)
            self._by_place = np.repeat(
                np.arange(num_symbols, dtype=np.min_scalar_type(num_symbols)),
                self._counts,
            )
        _, first, second, first_spike, second_spike, unit = prediction
        first_spike_offset = points - unit * first - second_spike * (second < first)
        second_spike_offset = points - unit * second - first_spike * (first <= second)
        residual = points - np.minimum(np.maximum(first_spike_offset, 0), first_spike)
        residual -= np.minimum(np.maximum(second_spike_offset, 0), second_spike)
        return self._by_place.take((residual / unit).astype(np.int64), mode="clip")

    def learn(
        self,
        order1_ctx: np.ndarray,
        order2_ctx: np.ndarray,
        states: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Update all three orders and their mixture weights with the symbols coded since the last call."""
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        symbols_i32 = symbols.astype(np.int32)
        hits1 = self._orders[0].learn(order1_ctx, symbols_i32)
        hits2 = self._orders[1].learn(order2_ctx, symbols_i32)
        outcomes = states * 4 + (hits2.view(np.uint8) * 2 + hits1)
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        ) - (self._outcomes >> 2)
        self._rebuild()

    def _rebuild(self) -> None:
        self._places, self._by_place = lengths_to_offsets(self._counts), None
        self._entries = [
            self._places.take(predictor.symbols) << _STATE_BITS
            | predictor.levels() * scale
            for predictor, scale in zip(self._orders, (2 * _LEVELS, 2), strict=True)
        ]
        _, only_first, only_second, both = self._outcomes.T
        spikes = (
            np.stack([only_first, only_second + both])
            * _MAX_SPIKE_MASS
            // self._outcomes.sum(axis=1)
        )
        self._weights = (
            *spikes,
            (2**PROBABILITY_BITS - spikes.sum(axis=0)) // self._places[-1],
        )
