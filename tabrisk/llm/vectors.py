"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and that all of its components are non-null and finite."""
    return coalesce(
        forall(vector_col, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, preserving the dtype and zero-padding shorter vectors."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding intermediate overflow and underflow."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
