"""Places in documents that share word n-grams with a small set of reference passages.

The passages (license notices, benchmark items) fix a vocabulary. Document
words outside it can't take part in a match, so a text becomes an array of
small numbers in which n-grams are compared as integers.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wordloom.llm import text as texts


@dataclass
class Passages:
    """Numbered words of reference passages; 0 stands for every other word."""

    numbers: dict[bytes, int]
    words: list[np.ndarray]
    size: int  # words per n-gram

    @classmethod
    def of(cls, passages: Iterable[str | None], size: int) -> Passages:
        split = [texts.ascii_words(p and p.lower()) for p in passages]
        numbers = {w: i for i, w in enumerate(sorted({w for p in split for w in p}), 1)}
        return cls(numbers, [np.array([numbers[w] for w in p], np.int64) for p in split], size)

    def grams(self, words: np.ndarray) -> np.ndarray:
        """A number for each n-gram, or 0 where one of its words is unknown."""
        count = len(words) - self.size + 1
        if count < 1:
            return np.zeros(0, np.int64)
        # Exact while the vocabulary to the power of the n-gram size fits 63 bits.
        out, known = words[:count].copy(), words[:count] > 0
        for i in range(1, self.size):
            part = words[i : i + count]
            out = out * (len(self.numbers) + 1) + part
            known &= part > 0
        return out * known

    def known(self) -> np.ndarray:
        """All n-grams of the passages, sorted."""
        return np.unique(np.concatenate([np.zeros(0, np.int64), *map(self.grams, self.words)]))

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def regions(hits: np.ndarray, length: int, reach: int, most: int) -> list[tuple[int, int]]:
    """Word ranges around hits, ``reach`` words wide on each side.

    A range above ``most`` words is cut into ranges that overlap by twice the
    reach, so any match of up to that length lies whole in one of them.
    """
    if not len(hits):
        return []
    cuts = np.flatnonzero(np.diff(hits) > 2 * reach) + 1
    out = []
    for run in np.split(hits, cuts):
        start, stop = max(0, int(run[0]) - reach), min(length, int(run[-1]) + reach)
        while stop - start > most:
            out.append((start, start + most))
            start += most - 2 * reach
        out.append((start, stop))
    return out
