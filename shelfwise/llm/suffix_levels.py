"""A family of suffix arrays that grows by batches, to tell which long byte strings occur twice."""

from __future__ import annotations

from bisect import bisect_left
from operator import eq

import numpy as np

BATCH_PIECES = 64


class SuffixLevels:
    """Suffix arrays of geometrically growing size.

    Each batch gets a suffix array of its own, which is scanned against all levels for matches of
    ``length`` bytes. Levels no larger than the new one are then merged into it, so that a suffix
    is merged only a logarithmic number of times.
    """

    def __init__(self, length: int):
        self.length = length
        self.data = b""
        self.repeated = bytearray()
        self.levels: list[list[int]] = []

    def _start(self, at: int) -> bytes:
        return self.data[at:at + self.length]

    def add(self, pieces: list[bytes]) -> None:
        suffixes: list[int] = []
        begin = len(self.data)
        for piece in pieces:
            suffixes += range(begin, begin + len(piece) - self.length + 1)
            begin += len(piece)
        self.data += b"".join(pieces)
        self.repeated += bytes(len(self.data) - len(self.repeated))
        new = self._sorted(suffixes)
        for level in self.levels:
            self._scan(new, level)
        while self.levels and len(self.levels[-1]) <= len(new):
            new = sorted(self.levels.pop() + new, key=self._start)  # two sorted runs: a linear merge
        self.levels.append(new)

    def _sorted(self, suffixes: list[int]) -> list[int]:
        """The suffix array of a batch; neighbours that agree on ``length`` bytes are repeats."""
        suffixes.sort(key=self._start)
        starts = list(map(self._start, suffixes))
        for i, same in enumerate(map(eq, starts, starts[1:])):
            if same:
                self.repeated[suffixes[i]] = self.repeated[suffixes[i + 1]] = 1
        return suffixes

    def _scan(self, new: list[int], level: list[int]) -> None:
        """Mark what a batch and a level share, moving through both in order."""
        at = 0
        for here in new:
            start = self._start(here)
            at = bisect_left(level, start, at, key=self._start)
            if at == len(level):
                return
            if self._start(level[at]) == start:
                self.repeated[level[at]] = self.repeated[here] = 1


def repeated_bytes(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each piece the strings of ``length`` bytes start that occur at another place in the pieces too."""
    index = SuffixLevels(length)
    for at in range(0, len(pieces), BATCH_PIECES):
        index.add(pieces[at:at + BATCH_PIECES])
    found = np.frombuffer(index.repeated, np.uint8)
    return [np.flatnonzero(part) for part in np.split(found, np.cumsum([len(p) for p in pieces])[:-1])]
