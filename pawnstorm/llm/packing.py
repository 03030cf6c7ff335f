"""Arrays of numbers: as bytes that compress well in a shuffle, and without repeats."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each value, first all lowest ones, so that equal high ones stand together."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    """Inverse of :func:`pack`, as unsigned 64-bit integers."""
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct integers in ascending order, by sorting; ``np.unique`` hashes them, which takes far longer if most differ."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
