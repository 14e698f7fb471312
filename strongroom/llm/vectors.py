"""Validate and convert embedding columns for the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.llm.tasks import Batches

_ROWS_PER_BATCH = 1024


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and finite in every component."""
    is_finite = F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )


def rebatch_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by ``vector`` dimension and yield each chunk with its vector matrix."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths()
        for dimension in dimensions.unique():
            group = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, len(group), _ROWS_PER_BATCH):
                chunk = group.slice(start, _ROWS_PER_BATCH)
                yield chunk, as_matrix(chunk["vector"])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
