"""A weighted finite-state transducer from normalised text to piece ids, vectorised over a batch of words.

The pieces' bytes form a trie whose accepting states emit a piece and return to the root. An extra arc consumes any
out-of-vocabulary character. Composing this with an input gives a lattice whose states are byte offsets. Its shortest
path is the segmentation, and byte fallback then replaces the unknown characters on that path.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from triloom.llm.batches import lengths_to_offsets, to_ragged_bytes, concat_ranges
from triloom.llm.piece_model import PieceType, PieceModel
from triloom.llm.piece_symbols import SymbolMatcher
from triloom.llm.piece_weights import MergeWeights, UnigramWeights

# Too few lattice segments exceed this length for further vectorised steps to be worthwhile.
_ARRAY_STEPS = 255
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(np.int32)


class _Lattice(NamedTuple):
    """Arcs ordered by increasing length, plus cut points: offsets that no arc crosses, where a search can restart."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    cuts: np.ndarray


class PieceTransducer:
    """A transducer compiled from a model's vocabulary and byte fallback table."""

    def __init__(self, model: PieceModel):
        self._weights = MergeWeights(model) if model.is_bpe else UnigramWeights(model)
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        symbols = model.ids_of(PieceType.USER_DEFINED)
        # BPE treats a user-defined piece as a single character that never merges; unigram only boosts its score.
        self._frozen = SymbolMatcher(symbols if model.is_bpe else [])
        byte_ids = model.ids_of(PieceType.BYTE)
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256 * model.byte_fallback)],
            np.int32,
        )

        # A state's id is the index of its incoming transition; the root is -1.
        transitions, outputs = {}, {}
        for piece, piece_id in (self._weights.usable | symbols).items():
            state = -1
            for byte in piece.encode():
                state = transitions.setdefault(state * 256 + byte, len(transitions))
            outputs[state] = piece_id
        self._transitions = pd.Index(list(transitions), np.int64)
        self._emits = np.array(
            [outputs.get(state, -1) for state in range(len(transitions))], np.int32
        )

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised inputs as a ragged array of piece ids."""
        data, offsets = to_ragged_bytes(words)
        ends, pieces = self._shortest_path(self._compose(data, offsets))
        unknown = np.flatnonzero(pieces == self._unknown)
        if not len(unknown) or not len(self._byte_ids):
            return pieces, np.searchsorted(ends, offsets, "right")
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] = widths = np.diff(ends, prepend=0)[unknown]
        ids = np.repeat(pieces, counts)
        id_offsets = lengths_to_offsets(counts)
        ids[concat_ranges(id_offsets[unknown], widths)] = self._byte_ids[
            data[concat_ranges(ends[unknown] - widths, widths)]
        ]
        return ids, id_offsets[np.searchsorted(ends, offsets, "right")]

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Build the lattice by traversing the trie from every character position at once."""
        can_extend = np.ones(len(data) + 1, bool)
        can_extend[offsets] = False
        widths = _CHARACTER_BYTES.take(data)
        is_piece = widths == 0
        for first, end in self._frozen.spans(data, offsets):
            widths[first + 1 : end], is_piece[first:end], can_extend[[first, end]] = (
                0,
                True,
                False,
            )
        start = np.flatnonzero(widths)
        max_ends = np.arange(len(data)) + widths
        state = np.full(len(start), -1)
        length = 0
        arcs = []
        while len(start):
            state = self._transitions.get_indexer(state * 256 + data[length:][start])
            matched = np.flatnonzero(state >= 0)
            start = start[matched]
            state = state[matched]
            length = length + 1
            pieces = self._emits[state]
            accepted = np.flatnonzero(pieces >= 0)
            arc_starts = start[accepted]
            max_ends[arc_starts] = arc_starts + length
            if length <= 4:
                is_piece[arc_starts] |= widths[arc_starts] == length
            arcs.append((arc_starts, arc_starts + length, pieces[accepted]))
            active = np.flatnonzero(can_extend[length:][start])
            start, state = start[active], state[active]
        unknown = np.flatnonzero(~is_piece)
        arcs.insert(
            0,
            (
                unknown,
                unknown + widths[unknown],
                np.full(len(unknown), self._unknown, np.int32),
            ),
        )
        cuts = np.flatnonzero(
            np.maximum.accumulate(np.append(0, max_ends)) == np.arange(len(data) + 1)
        )
        return _Lattice(*map(np.concatenate, zip(*arcs, strict=True)), cuts)

    def _shortest_path(self, lattice: _Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and piece ids of the arcs on the best path, using Viterbi search.

        Segments between cut points are searched in parallel, one offset per step. Only the best arc into each
        offset is needed: unigram weights ignore the previous piece, and BPE allows only one.
        """
        size, cuts = lattice.cuts[-1], lattice.cuts
        depth = np.minimum(
            np.arange(1, size + 1) - np.repeat(cuts[:-1], np.diff(cuts)), _ARRAY_STEPS
        ).astype(np.uint8)
        steps = depth[lattice.ends - 1]
        *arcs_by_step, tail_arcs = np.split(
            np.argsort(steps, kind="stable"),
            np.cumsum(np.bincount(steps, minlength=256))[:-1],
        )

        # The arrays are indexed by an arc's last byte, with an extra sentinel slot for the start of a segment.
        source = np.arange(-1, size)
        source[cuts] = size
        cost = np.full(size + 1, np.inf)
        best_piece = np.full(size + 1, self._unknown, np.int32)
        backpointer = source.copy()
        cost[size] = 0
        for arcs in filter(len, arcs_by_step):
            previous = source[lattice.starts[arcs]]
            last_byte = lattice.ends[arcs] - 1
            pieces = lattice.pieces[arcs]
            path_costs = cost[previous] + self._weights(best_piece[previous], pieces)
            np.minimum.at(cost, last_byte, path_costs)
            best = np.flatnonzero(path_costs == cost[last_byte])
            best_piece[last_byte[best]], backpointer[last_byte[best]] = (
                pieces[best],
                previous[best],
            )

        weight_cache = {}
        for arcs in np.array_split(
            tail_arcs[np.argsort(lattice.ends[tail_arcs], kind="stable")],
            1 + len(tail_arcs) // 2**16,
        ):
            columns = (
                source[lattice.starts[arcs]],
                lattice.ends[arcs] - 1,
                lattice.pieces[arcs],
            )
            for previous, last_byte, piece_id in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                pair = best_piece.item(previous), piece_id
                if pair not in weight_cache:
                    weight_cache[pair] = self._weights(*np.array(pair)[:, None]).item()
                if (path_cost := cost.item(previous) + weight_cache[pair]) <= cost.item(
                    last_byte
                ):
                    cost[last_byte], best_piece[last_byte], backpointer[last_byte] = (
                        path_cost,
                        piece_id,
                        previous,
                    )

        on_path = np.zeros(size, bool)
        last_byte = cuts[1:] - 1
        while len(last_byte):
            on_path[last_byte] = True
            last_byte = backpointer[last_byte]
            last_byte = last_byte[last_byte < size]
        path_indices = np.flatnonzero(on_path)
        return path_indices + 1, best_piece[path_indices]
