"""Helpers for validating embedding columns and converting them to matrices and sign sketches."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall

SKETCH_BITS = 128


def is_valid_vector(vector: Column) -> Column:
    """Check whether a vector is non-zero and has only finite components. The result is never null."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return (all_finite & exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return array.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def compute_sign_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the signs of each vector's `SKETCH_BITS` random projections (SimHash), packed into two int64 rows."""
    hyperplanes = np.random.default_rng(unit_vectors.shape[1]).normal(
        size=(unit_vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64).T.copy()


def sketch_hamming_distance(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return sum(
        np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
        for half in sketches
    )


def max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the Hamming distance that two vectors with this cosine exceed with probability at most `miss_rate`.

    A random hyperplane separates two vectors with probability proportional to their angle.
    """
    p_flip = math.acos(cosine) / math.pi
    n_bits = SKETCH_BITS
    pmf = (
        math.comb(n_bits, k) * p_flip**k * (1 - p_flip) ** (n_bits - k)
        for k in range(n_bits)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))
