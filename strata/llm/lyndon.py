"""Runs of a sequence from the groups of a suffix sorter's first phase.

Baier's suffix sorter first gathers all suffixes whose longest Lyndon prefix is
the same. That phase alone gives, for every position, the length of the longest
Lyndon word that starts there and a group number that equal words share. Every
run repeats such a word, its root, under the plain or the reversed order of the
letters, so chains of equal adjacent roots, extended to both sides, are the runs.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position: length of the longest Lyndon word that starts there, and that word's group.

    Groups are taken from the highest down. Each member hands its word to the
    nearest position before it that is in a lower group; positions that
    received equally many words and shared a group form a new one above it.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    cuts = np.flatnonzero(np.diff(letters[order])) + 1
    members = [[]] + [part.tolist() for part in np.split(order, cuts)]
    group = np.empty(n, np.int64)
    group[order] = np.repeat(np.arange(1, len(members)), [len(m) for m in members[1:]])
    group, length = group.tolist(), [1] * n
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), 0]
    # Positions not yet taken, linked both ways; the last entry stands for both ends.
    before, after = [*range(-1, n), n - 1], [*range(1, n + 1), 0]
    before[0] = n
    top = len(members) - 1
    while top > 0:
        received: dict[int, int] = {}
        size = 0
        for i in members[top]:
            if group[i] == top:
                size = length[i]
                left, right = before[i], after[i]
                after[left], before[right] = right, left
                if left != n:
                    received[left] = received.get(left, 0) + 1
        members[top] = []
        fresh: dict[tuple[int, int], list[int]] = {}
        for i, count in received.items():
            length[i] += count * size
            fresh.setdefault((count, group[i]), []).append(i)
        for count, old in sorted(fresh, reverse=True):
            new, higher = len(members), above[old]
            for i in fresh[count, old]:
                group[i] = new
            members.append(fresh[count, old])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
        top = below[top]
    return np.array(length), np.array(group)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first letters two equally long pieces share."""
    different = a != b
    return int(different.argmax()) if different.any() else len(a)


def runs_of(letters: np.ndarray, min_length: int, min_repeats: int) -> set[tuple[int, int, int]]:
    """(start, length, smallest period) of the maximal periodic stretches of at least ``min_length``
    letters and ``min_repeats`` periods. From 3 periods on, a run holds its root twice in a row; fewer are refused."""
    if min_repeats < 3:
        raise ValueError("runs need at least 3 periods")
    found = set()
    for ordered in (letters, -letters):
        length, group = lyndon_groups(ordered)
        following = np.arange(len(letters)) + length
        again = np.append(group, 0)[np.minimum(following, len(letters))] == group
        later = np.zeros(len(letters), bool)
        later[following[again]] = True
        for start in np.flatnonzero(again & ~later).tolist():
            period, end = int(length[start]), start
            while again[end]:
                end += period
            end += period
            # A whole further root on either side would have been part of the chain.
            tail = letters[end:end + period]
            end += common_length(tail, letters[end - period:end][:len(tail)])
            head = letters[max(0, start - period):start][::-1]
            begin = start - common_length(head, letters[start:start + period][::-1][:len(head)])
            if end - begin >= max(min_length, min_repeats * period):
                found.add((begin, end - begin, period))
    return found
