"""Embedding columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and values, in double precision, of the vectors of each length; null components are NaN."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        yield rows, values.reshape(len(rows), int(n))


def unpack(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The matrix of equally long vectors stored as bytes of doubles."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def sample_vectors(df: DataFrame, column: str, n: int) -> list[np.ndarray]:
    """At most ``n`` packed vectors, chosen by hash, as one matrix per length."""
    rows = df.select(column).orderBy(F.xxhash64(column)).limit(n).collect()
    by_length: dict[int, list[bytes]] = {}
    for (value,) in rows:
        by_length.setdefault(len(value), []).append(bytes(value))
    return [np.frombuffer(b"".join(v), np.float64).reshape(len(v), -1) for v in by_length.values()]
