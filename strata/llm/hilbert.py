"""Order of points along a Hilbert curve through a space of any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Sortable bytes per row of ``cells`` (numbers of ``bits`` bits): its place along the curve.

    Going from the highest bit down, each dimension whose bit is set turns the
    lower bits of the first one around, and one whose bit is clear swaps them
    with it; the Gray code of what is left, bit plane by bit plane, is the place.
    """
    x = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for row in x:
            turned = row >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swap)
            row ^= swap
    planes = np.concatenate([x >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(planes), axis=0).T.copy()
