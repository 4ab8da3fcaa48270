"""Vectors of floats as exact whole numbers, and exact products of them."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, column: str) -> int:
    """The most frequent length of the vectors, the smaller of equals; 0 if there are none."""
    return vectors.agg(F.mode(F.size(column), True)).first()[0] or 0


def whole_vectors(vectors: pa.Array, scale: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold usable vectors, and the matrix of ``floor(scale * x)`` of their components.

    A null vector, one with a null, NaN or infinite component, one of another
    length than ``size`` and one too long for its squares to fit into 64 bits
    aren't usable.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    scaled = np.floor(values.to_numpy(zero_copy_only=False).reshape(len(rows), size) * scale)
    usable = (np.abs(scaled) <= isqrt((1 << 62) // max(size, 1)) // 2).all(1)  # false for NaN as well
    return rows[usable], scaled[usable].astype(np.int64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All dot products of the rows of two int64 matrices, exactly, at the speed of float64.

    Numbers are split into limbs of so few bits that each product of two limb
    matrices stays below 2^53; the products are put together again in int64.
    """
    bits = (53 - max(a.shape[1], 1).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, low in enumerate(_limbs(a, bits)):
        for j, high in enumerate(right):
            out += (low @ high.T).astype(np.int64) << (bits * (i + j))
    return out


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of float64 with ``x = sum(limb[k] * 2^(bits * k))``; only the last holds negative numbers."""
    limbs = []
    while x.size and max(int(x.max()), -int(x.min())) >> bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]
