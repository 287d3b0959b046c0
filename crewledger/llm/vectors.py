"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit


def is_valid_embedding() -> Column:
    """Return whether a row has a ``vec_id`` and a finite, non-zero ``embedding`` vector. Never null."""
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    any_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("vec_id").isNotNull() & all_finite & any_nonzero, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a float64 matrix, zero-padding shorter rows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Scaling by the largest component first keeps the squares from overflowing."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )
