"""Shared vector utilities for embedding jobs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_matrix


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension and any magnitude into a float64 matrix."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
