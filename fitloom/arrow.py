"""Conversions between Arrow columns and NumPy arrays inside tasks."""

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy_vector(values: ArrowColumn, dtype=np.float64) -> np.ndarray:
    """Convert a numeric column to a vector, mapping nulls to NaN."""
    return np.asarray(values.to_numpy(zero_copy_only=False), dtype=dtype)


def to_numpy_matrix(values: ArrowColumn, dtype=np.float64) -> np.ndarray:
    """Convert a non-empty column of numbers or equal-length lists to a matrix, a row per value."""
    flat = pc.list_flatten(values) if pa.types.is_list(values.type) else values
    return to_numpy_vector(flat, dtype).reshape(len(values), -1)


def stack_columns(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given numeric and list columns horizontally into one matrix."""
    return np.hstack([to_numpy_matrix(table[name]) for name in columns])


def to_list_array(rows: np.ndarray | Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a matrix or a non-empty sequence of vectors to a list array, one list per row."""
    if isinstance(rows, np.ndarray):
        offsets = np.arange(len(rows) + 1) * rows.shape[1]
        flat = rows.ravel()
    else:
        offsets = np.cumsum([0, *map(len, rows)])
        flat = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, which Spark moves far faster than a row per element."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes | pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by `serialize_arrays`."""
    raw_bytes = payload.as_py() if isinstance(payload, pa.Scalar) else payload
    buffer, arrays = io.BytesIO(raw_bytes), []
    while buffer.tell() < len(raw_bytes):
        arrays.append(np.load(buffer))
    return arrays


def build_binary_record_batch(data: bytes, **keys: int) -> pa.RecordBatch:
    """Build a single-row batch with an int column per key and the binary column `data`."""
    columns = {name: pa.array([key], pa.int32()) for name, key in keys.items()}
    return pa.record_batch({**columns, "data": pa.array([data], pa.binary())})


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash rows and return an index per distinct row, in first-seen order, and each row's code."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    encoded = pa.Array.from_buffers(row_type, len(matrix), buffers).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes
