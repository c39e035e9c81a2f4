"""Numpy views of Arrow columns that hold lists of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def width(frame: DataFrame, column: str) -> int:
    """The length of the longest vector."""
    return frame.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """All vectors as rows of doubles, zeros after a shorter one's end; and which are whole.

    A vector is not whole if it is null or holds a null or non-finite number.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(sizes), dims))
    found[rows, places] = values
    whole = np.isfinite(found).all(1) & column.is_valid().to_numpy(zero_copy_only=False)
    return found, whole
