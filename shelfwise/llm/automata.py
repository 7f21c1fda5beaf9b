"""Suffix automata over short pieces of text, to tell which of their runs occur more than once."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np


class SuffixAutomaton:
    """The smallest automaton of all runs of symbols in what was added, with their number of places."""

    def __init__(self):
        self.edges: list[dict[Hashable, int]] = [{}]
        self.link, self.size, self.places = [-1], [0], [0]
        self.last = 0

    def _state(self, edges: dict, link: int, size: int, places: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.size.append(size)
        self.places.append(places)
        return len(self.size) - 1

    def add(self, symbol: Hashable) -> int:
        """Append a symbol; returns the state of everything added so far."""
        edges, link, size = self.edges, self.link, self.size
        new, at = self._state({}, 0, size[self.last] + 1, 1), self.last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = edges[at][symbol]
            if size[old] == size[at] + 1:
                link[new] = old
            else:
                copy = self._state(dict(edges[old]), link[old], size[at] + 1, 0)
                link[old] = link[new] = copy
                while at >= 0 and edges[at].get(symbol) == old:
                    edges[at][symbol] = copy
                    at = link[at]
        self.last = new
        return new

    def repeated_lengths(self) -> list[int]:
        """For each state, the length of its longest suffix that occurs at two places or more."""
        order = np.argsort(self.size, kind="stable").tolist()[1:]
        places, held = self.places.copy(), [0] * len(self.size)
        for state in reversed(order):
            places[self.link[state]] += places[state]
        for state in order:
            held[state] = self.size[state] if places[state] > 1 else held[self.link[state]]
        return held


def repeated_words(pieces: Iterable[bytes], length: int) -> list[np.ndarray]:
    """Where in each piece the runs of ``length`` words start that occur at another place in the pieces too."""
    automaton, ends = SuffixAutomaton(), []
    for number, piece in enumerate(pieces):
        ends.append([automaton.add(word) for word in piece.split()])
        automaton.add(number)  # equals no word and no other number, so no run goes past it twice
    held = automaton.repeated_lengths()
    return [np.flatnonzero([held[state] >= length for state in states[length - 1:]]) for states in ends]
