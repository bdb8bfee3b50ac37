"""Match a SentencePiece model's user-defined pieces, such as ``<mask>``, which are neither normalised nor merged."""

import re
from collections.abc import Iterable, Iterator

import numpy as np


class SymbolMatcher:
    """Finds the given symbols in a ragged byte array."""

    def __init__(self, symbols: Iterable[str]):
        longest_first = sorted(
            (symbol.encode() for symbol in symbols), key=len, reverse=True
        )
        self._pattern = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def spans(
        self, data: np.ndarray, offsets: np.ndarray, overlapping: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield the span of the longest match at each position, left to right. Matches never cross text boundaries."""
        if not self._pattern:
            return
        raw, pos = data.tobytes(), 0
        while candidate := self._pattern.search(raw, pos):
            pos = candidate.start() + 1
            if match := self._pattern.match(
                raw, candidate.start(), offsets[np.searchsorted(offsets, pos)]
            ):
                yield match.span()
                pos = pos if overlapping else match.end()
