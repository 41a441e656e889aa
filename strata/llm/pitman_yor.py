"""Seating in the restaurants of a hierarchical Pitman-Yor process.

Each context has a restaurant whose customers are the tokens that followed it,
one kind per word; all share one parent restaurant, which gets a customer for
every table of theirs. Gibbs sweeps seat the customers of one kind in one
restaurant anew, given all other tables; after ``BURN_IN`` sweeps the seating is
averaged.
"""

from __future__ import annotations

import numpy as np

DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS, BURN_IN = 8, 3
SEED = 5


# Arrivals that are drawn one after the other; later ones, which rarely open a table, are skipped over.
ONE_BY_ONE = 64


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8 on."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + i) for i in range(8))


class BatchDraws:
    """Random numbers for rows of several batches that are seated together.

    Each batch has a generator of its own, seeded by its ``keys``, so its
    seating doesn't depend on the batches beside it.
    """

    def __init__(self, keys: np.ndarray, sizes: list[int], sweep: int):
        self.starts = np.cumsum([0, *sizes])
        self.rngs = [np.random.default_rng([SEED, sweep, int(part.sum() & 0xFFFFFFFF)])
                     for part in np.split(keys, self.starts[1:-1])]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """One number for each of the sorted row numbers ``rows``."""
        counts = np.diff(np.searchsorted(rows, self.starts))
        return np.concatenate([np.empty(0), *(self.rngs[i].random(counts[i]) for i in np.flatnonzero(counts))])


def next_opening(room: np.ndarray, weight: np.ndarray, most: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Which of the coming arrivals is the first to open a table; more than ``most`` if none of these is.

    The chance that k arrivals in a row join old tables is a product of
    (room + i) / (room + i + weight), hence a ratio of gamma functions. It falls
    with k, so the arrival is found by bisection against the random number ``drawn``.
    """
    least = np.log(1 - drawn)
    start = log_gamma(room + weight) - log_gamma(room)
    low, high = np.zeros(len(room)), most + 1.0
    while (high - low > 1).any():
        k = np.floor((low + high) / 2)
        joined = start + log_gamma(room + k) - log_gamma(room + k + weight) > least
        low, high = np.where(joined, k, low), np.where(joined | (high - low <= 1), high, k)
    return high


def seat(customers: np.ndarray, opening: np.ndarray | float, rng: np.random.Generator | BatchDraws) -> np.ndarray:
    """Tables after the ``customers`` of each kind have come one by one.

    With t tables, the next of n seated customers opens a table with weight
    ``opening`` against n - DISCOUNT * t.
    """
    draw = rng if isinstance(rng, BatchDraws) else lambda rows: rng.random(len(rows))
    tables = np.minimum(customers, 1).astype(np.float64)
    weights = np.broadcast_to(opening, customers.shape)
    active = np.flatnonzero(customers > 1)
    for seated in range(1, ONE_BY_ONE):
        weight = weights[active]
        tables[active] += draw(active) * (weight + seated - DISCOUNT * tables[active]) < weight
        active = active[customers[active] > seated + 1]
    at = np.full(len(active), float(ONE_BY_ONE))
    while len(active):
        left = customers[active] - at
        step = next_opening(at - DISCOUNT * tables[active], weights[active], left, draw(active))
        opened = step <= left
        active, at = active[opened], (at + step)[opened]
        tables[active] += 1
    return tables
