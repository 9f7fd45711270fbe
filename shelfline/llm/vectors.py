"""Helpers for tasks that work on embedding vectors as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Equally long, usable vectors as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Pieces of batches in which all rows have the same keys, with those keys; rows must be sorted by them."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        differs = [pc.not_equal(column[1:], column[:-1]) for column in map(batch.column, keys)]
        changes = np.flatnonzero(np.any([column.to_numpy(zero_copy_only=False) for column in differs], axis=0)) + 1
        edges = [0, *changes.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            yield tuple(batch.column(key)[start].as_py() for key in keys), batch.slice(start, end - start)
