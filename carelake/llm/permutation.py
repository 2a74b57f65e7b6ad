"""Keyed pseudorandom permutations that any task can evaluate at any index without a lookup table or a sort."""

from __future__ import annotations

import numpy as np

from carelake.llm.arrays import mix64

FEISTEL_ROUNDS = 6


def permute(
    indexes: np.ndarray, size: int | np.ndarray, key: int | np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of range(size) selected by `key`. Size and key may vary by index.

    A Feistel network permutes a domain rounded up to the next power of four, and is reapplied until the value is in
    range. This cycle-walking takes fewer than four passes on average (Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains", 2002).
    """
    values, size, key = (
        array.astype(np.uint64) for array in np.broadcast_arrays(indexes, size, key)
    )
    if (values >= size).any():
        raise ValueError("An index lies outside the range that is permuted")
    half_bits = ((np.frexp(size - 1)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _feistel(values[pending], half_bits[pending], key[pending])
        pending = pending[values[pending] >= size[pending]]
    return values.astype(np.int64)


def _feistel(values: np.ndarray, half_bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for _ in range(FEISTEL_ROUNDS):
        key = mix64(key)
        left, right = right, left ^ (mix64(right ^ key) & mask)
    return left << half_bits | right
