"""Shared helpers for embedding operators."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """True unless the vector is null, empty or zero, or has a null or non-finite component."""
    # Spark sorts NaN above infinity, so min and max are enough to detect non-finite or zero vectors.
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    return (
        ~F.exists(vector, F.isnull)
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(-1, dimensions)
