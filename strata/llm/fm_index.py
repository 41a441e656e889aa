"""An FM-index over a sequence of numbers, with vectorised search and location."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; ``text`` ends with its unique smallest number."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        changes = np.empty(len(rank), np.int64)
        changes[0], changes[1:] = 0, key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(changes)
        width *= 2
        if rank[order[-1]] == len(rank) - 1 or width >= len(rank):
            return order


class WaveletTree:
    """Counts of a number before a position, by the number's bits from the highest.

    Each level is one bit vector: numbers with bit 0 move stably before those
    with bit 1, and prefix counts of the zeros lead to the next level.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            ones = values >> bit & 1 == 1
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before position ``at``."""
        low = np.zeros_like(at)
        for bit, zeros_before in self.levels:
            one = value >> bit & 1 == 1
            low, at = (np.where(one, zeros_before[-1] + x - zeros_before[x], zeros_before[x]) for x in (low, at))
        return at - low


class FMIndex:
    """Backward search over ``text``, whose numbers are 0 or larger."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = WaveletTree(self.last)
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples_before = np.cumsum(self.sampled) - self.sampled
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (one per row)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for column in phrases.T[::-1] + 1:
            here = np.minimum(column, len(self.before) - 2)
            low = self.before[here] + self.tree.rank(here, low)
            high = np.where(here == column, self.before[here] + self.tree.rank(here, high), low)
            high = np.maximum(low, high)
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (row of the phrase, position in the text)."""
        counts = high - low
        which = np.repeat(np.arange(len(low)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        at, steps, left = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            done = self.sampled[row]
            at[left[done]] = self.samples[self.samples_before[row[done]]] + steps
            left, row = left[~done], row[~done]
            value = self.last[row]
            row = self.before[value] + self.tree.rank(value, row)
            steps += 1
        return which, at
