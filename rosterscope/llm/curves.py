"""Hilbert order of points in a few dimensions, for whole arrays of points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``.

    ``cells`` holds one integer coordinate in ``[0, 2**bits)`` per column, and
    ``bits`` times the number of columns must stay below 64.  Coordinates become the
    curve's transposed form by undoing, from the coarsest bit down, the exchange or
    inversion that each level of the curve applies; their bits then interleave.
    """
    x = np.array(cells, dtype=np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key
