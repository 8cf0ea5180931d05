"""Validate (`vec_id`, `embedding`) tables and convert between Arrow arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.operators.columns import aggregate_by

SLICE_ROWS = 1_024


def _most_common_length(embeddings: DataFrame) -> int:
    length_counts = aggregate_by(
        embeddings.where("embedding IS NOT NULL"),
        ["size(embedding) AS length"],
        n="count(*)",
    )
    return length_counts.selectExpr(
        "coalesce(max_by(length, struct(n, length)), 0)"
    ).first()[0]


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Keep finite, non-zero vectors of the given `dimension` that contain no nulls.

    `dimension` defaults to the most common vector length; the longest wins ties.
    """
    dimension = dimension or _most_common_length(embeddings)
    return embeddings.select("vec_id", "embedding").where(
        f"""size(embedding) = {dimension}
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < float('inf'))
        AND exists(embedding, x -> x != 0)"""
    )


def to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(embeddings), "float64").reshape(
        len(embeddings), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_normalized_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (slice, normalized matrix) pairs small enough to multiply by thousands of vectors."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            batch_slice = batch.slice(start, SLICE_ROWS)
            yield batch_slice, to_normalized_matrix(batch_slice["embedding"])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype="int32") * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
