"""Vectorized conversion of array columns between Arrow and numpy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector. Null vectors become rows of zeros."""
    valid_mask = to_numpy(pc.is_valid(vectors))
    values = to_numpy(pc.list_flatten(vectors)).reshape(valid_mask.sum(), width)
    if valid_mask.all():
        return values
    matrix = np.zeros((len(vectors), width))
    matrix[valid_mask] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    return to_numpy(pc.list_flatten(lists)), to_numpy(
        pc.list_value_length(lists).fill_null(0)
    )


def vector_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the entries stored in sparse or dense MLlib vectors."""
    values, lengths = from_lists(vectors.field("values"))
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    col_indices = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
    col_indices[to_numpy(vectors.field("indices").is_valid())[row_indices]] = (
        from_lists(vectors.field("indices"))[0]
    )
    return row_indices, col_indices, values


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a numpy array. Nulls in numeric columns become NaN."""
    return column.to_numpy(zero_copy_only=False)
