"""Helpers for dense vector columns and their conversion to and from NumPy on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: str | None = "float64"
) -> np.ndarray:
    """Stack equal-length Arrow lists as matrix rows. ``dtype=None`` keeps the element type."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=dtype)
    return values.reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows as binary values, which Spark copies in bulk instead of per element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize the output of ``pack_vectors`` into a matrix."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    byte_width = len(packed[0].as_py())
    rows = packed.cast(pa.binary(byte_width))
    data = rows.buffers()[1].slice(rows.offset * byte_width, len(rows) * byte_width)
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has at least one nonzero element."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm in double precision. Zero vectors stay zero."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def scale(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return from_matrix(matrix / np.where(norms > 0, norms, 1))

    return scale(vector)
