"""Vectors in Spark tables: checks, and packing into NumPy matrices of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(odd, F.lit(True))


def matrix(vectors: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """One matrix row per list; all lists have the same length."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    n = len(flat)
    return np.asarray(flat.flatten(), dtype=dtype).reshape(n, -1) if n else np.empty((0, 0), dtype=dtype)


def blocks_of(n_rows: int, size: int) -> int:
    """How many hash blocks keep about ``size`` rows each."""
    return max(1, -(-n_rows // size))


def block(key: Column, blocks: Column | int, salt: str = "") -> Column:
    """Hash block of a row, 0 to ``blocks`` - 1."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")


def with_dimension(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose ``vector`` is usable, with its length in ``dim``: only equal lengths are comparable."""
    return rows.where(finite(F.col(vector))).withColumn("dim", F.size(vector))
