"""Shared helpers for the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from quoteloom.llm.tasks import get_list_offsets


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether all elements of a vector are finite and at least one is nonzero. Never null."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def stack_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's indices and its vectors as rows of a float64 matrix."""
    dims = np.diff(get_list_offsets(vectors))
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, vectors.take(indices).flatten().to_numpy().astype(
            np.float64
        ).reshape(-1, dim)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest absolute value to avoid overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
