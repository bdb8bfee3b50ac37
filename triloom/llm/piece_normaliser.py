"""The first stage of the SentencePiece transducer: character and whitespace normalisation using the model's rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triloom.llm.batches import parent_indices, to_ragged_bytes
from triloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from triloom.llm.piece_symbols import SymbolMatcher

_UNCHANGED = -1


class Normaliser:
    """A deterministic, unweighted transducer, so composing it with a text is equivalent to running it.

    Rules come from the model's character map: a double-array trie followed by the replacement strings.
    User-defined pieces take precedence over all rules and pass through unchanged.
    """

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._collapse_spaces = model.collapse_spaces
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_size], "<u4"
        ).astype(np.int64)
        self._replacements = model.character_map[4 + trie_size :]
        self._symbols = SymbolMatcher(
            piece.replace(" ", SPACE_MARK)
            for piece in model.ids_of(PieceType.USER_DEFINED)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to the form used by the vocabulary. Nulls become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        non_empty = pc.not_equal(texts, "")
        if len(self._units):
            texts = self._rewrite(texts)
        if self._collapse_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._collapse_spaces:
            texts = pc.ascii_rtrim(texts, " ")
            non_empty = pc.not_equal(texts, "")
        return (
            pc.binary_join_element_wise(pc.if_else(non_empty, " ", ""), texts, "")
            if self._dummy_prefix
            else texts
        )

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(texts)
        match_ends, replacement_offsets = self._longest_rules(
            data, offsets[1:][parent_indices(offsets)]
        )
        for start, end in self._symbols.spans(data, offsets, overlapping=True):
            match_ends[start], replacement_offsets[start] = end, _UNCHANGED
        rewritten = []
        for cursor, text_end in zip(offsets[:-1], offsets[1:], strict=True):
            parts = []
            for pos in np.flatnonzero(match_ends[cursor:text_end]) + cursor:
                if pos >= cursor:
                    parts += [
                        data[cursor:pos],
                        self._output(
                            replacement_offsets[pos], data[pos : match_ends[pos]]
                        ),
                    ]
                    cursor = match_ends[pos]
            rewritten.append(b"".join([*parts, data[cursor:text_end]]))
        return pa.array(rewritten, pa.string())

    def _output(self, offset: int, matched: np.ndarray) -> bytes | np.ndarray:
        return (
            matched
            if offset == _UNCHANGED
            else self._replacements[offset : self._replacements.index(0, offset)]
        )

    def _longest_rules(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end (0 if none) and replacement offset of the longest rule match starting at each byte."""

        def decode_offset(unit: np.ndarray) -> np.ndarray:
            return unit >> 10 << (unit >> 6 & 8)

        match_ends, replacement_offsets = np.zeros((2, len(data)), np.int64)
        start = np.arange(len(data))
        state = np.full(len(data), decode_offset(self._units[0]))
        length = 0
        while len(start):
            byte = data[start + length]
            unit = self._units[state ^ byte]
            matched = np.flatnonzero((unit & 0x800000FF == byte) & (byte > 0))
            start = start[matched]
            state = (state ^ byte ^ decode_offset(unit))[matched]
            length = length + 1
            is_accepting = unit[matched] >> 8 & 1 == 1
            match_ends[start[is_accepting]] = start[is_accepting] + length
            replacement_offsets[start[is_accepting]] = (
                self._units[state[is_accepting]] & 0x7FFFFFFF
            )
            in_bounds = start + length < text_ends[start]
            start, state = start[in_bounds], state[in_bounds]
        return match_ends, replacement_offsets
