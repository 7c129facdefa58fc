"""What jobs over embedding vectors share."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str, limit: float = math.inf) -> Column:
    """Whether a vector exists and all its components are numbers below ``limit`` in size."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < limit)), F.lit(False))


def is_sound(vector: str) -> Column:
    """Whether a vector is finite and has a direction."""
    return is_finite(vector) & F.exists(vector, lambda c: c != 0)


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), np.float64).reshape(-1, size)
