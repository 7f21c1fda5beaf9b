"""Suffix automata and suffix arrays against counts of all runs, on random strings of two letters."""

import random
from collections import Counter

import pytest
from shelfwise.llm.automata import repeated_words
from shelfwise.llm.suffix_levels import repeated_bytes


def _words(pieces, length):
    return repeated_words([" ".join(p.decode()).encode() for p in pieces], length)


@pytest.mark.parametrize("repeated", [_words, repeated_bytes])
def test_equals_counts_of_all_runs(repeated):
    rng = random.Random(1)
    for copies in [1] * 80 + [40] * 5:  # many copies fill several batches and levels
        length = rng.randint(2, 6)
        pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 9))] * copies
        seen = Counter(p[i:i + length] for p in pieces for i in range(len(p) - length + 1))
        expected = [[i for i in range(len(p) - length + 1) if seen[p[i:i + length]] > 1] for p in pieces]
        assert [found.tolist() for found in repeated(pieces, length)] == expected
