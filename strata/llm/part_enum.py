"""PartEnum signatures of shingle sets.

Two sets whose Jaccard similarity reaches ``NUMERATOR / DENOMINATOR`` differ in
few elements for their size. The feature domain is divided into more parts than
that, so some part holds the same elements of both. Sets are enumerated by size
bands; within a band all use the same parts, and a set near the upper end also
gets signatures for the next band, so every similar pair meets in one.

A signature is the content of one part. Of its filled parts a set needs only
one more than it may differ in, provided all sets choose in the same order. Any
order will do; contents that many documents share, such as those of a common
passage, come last, and fuller parts before others.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Two sets are linked when DENOMINATOR * |intersection| >= NUMERATOR * |union|.
NUMERATOR, DENOMINATOR = 75, 100
MIX = np.uint64(0x9E3779B97F4A7C15)
# 48 bits suffice: a chance match costs one comparison, and short rows shuffle faster.
SIGNATURE_MASK = np.uint64(2**48 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * MIX
    return x ^ x >> np.uint64(29)


class WordHashes:
    """64-bit hashes of all words of a text at once.

    A word's hash is the sum of a random number per byte times a power of
    ``MIX``, counted from the word's start. White space counts as 0.
    """

    def __init__(self):
        self.of_byte = np.random.default_rng(17).integers(1, 2**64 - 1, 256, np.uint64)
        self.of_byte[[9, 10, 11, 12, 13, 32]] = 0
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode().lower(), np.uint8)
        if len(data) > len(self.powers):
            size = 1 << len(data).bit_length()
            self.powers, self.inverses = (np.multiply.accumulate(np.where(np.arange(size) == 0, np.uint64(1), base))
                                          for base in (MIX, np.uint64(pow(int(MIX), -1, 2**64))))
        values = self.of_byte[data]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            return np.empty(0, np.uint64)
        return _mixed(np.add.reduceat(values * self.powers[:len(data)], starts) * self.inverses[starts])


def shingle_set(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, no words give none."""
    each = hashes(text)
    if not len(each):
        return each
    width = min(SHINGLE_WORDS, len(each))
    joined = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * MIX + each[i:len(each) - width + 1 + i]
    joined = _mixed(joined)
    joined.sort()
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def most_differences(size: int, largest: int) -> int:
    """Elements in which a set of ``size`` can differ from a similar one of at most ``largest``."""
    partner = min(largest, size * DENOMINATOR // NUMERATOR)
    return (size + partner) * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)


def part_contents(elements: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each band of a sorted set: its number, hashes of its filled parts, their sizes, and how many are needed."""
    size = len(elements)
    if not size:
        return []
    band = (size - 1).bit_length()
    bands = [band] + [band + 1] * (size * DENOMINATOR // NUMERATOR > 1 << band)
    return [_of_band(elements, size, b) for b in bands]


def _of_band(elements: np.ndarray, size: int, band: int) -> tuple[int, np.ndarray, np.ndarray, int]:
    largest = 1 << band
    parts = np.uint64(2 * largest if band < 6 else largest * 4 // 5)
    part = _mixed(elements + np.uint64(band)) % parts
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    content = np.add.reduceat(_mixed(elements[order] ^ MIX), starts)
    found = _mixed(content + part[starts] * np.uint64(64) + np.uint64(band)) & SIGNATURE_MASK
    return band, found, np.diff(np.append(starts, size)), most_differences(size, largest) + 1


class Commonness:
    """How common a part's content is, for the order in which sets choose."""

    def __init__(self, contents: np.ndarray, counts: np.ndarray):
        order = np.argsort(contents)
        self.contents = np.append(contents[order].astype(np.uint64), SIGNATURE_MASK)
        self.levels = np.append(np.log2(counts[order]), 0).astype(np.uint8)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.contents[:-1], found)
        return np.where(self.contents[at] == found, self.levels[at], 0)


def signatures(elements: np.ndarray, commonness: Commonness) -> np.ndarray:
    """Signatures of a sorted set: every set similar to it has at least one of them, too."""
    chosen = [np.empty(0, np.uint64)]
    for band, found, sizes, needed in part_contents(elements):
        if len(found) < needed:  # too few filled parts to be sure of a common one: such sets also meet each other
            found = np.append(found, np.uint64(band))
        elif len(found) > needed:
            found = found[np.lexsort((found, -sizes, commonness(found)))[:needed]]
        chosen.append(found)
    return np.concatenate(chosen)
