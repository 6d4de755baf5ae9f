"""Conversions between Arrow list arrays and flat NumPy arrays, for vectorized operations over a whole batch."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

MAX_SLICE_ELEMENTS = 100_000


def batch_function(
    function: Callable[..., pa.Array], result_type: DataType
) -> Callable[..., Column]:
    """Wrap a batch function as an Arrow UDF that evaluates each row only once.

    Marking it nondeterministic stops the optimizer from duplicating the call into filters on its result.
    """
    return arrow_udf(function, result_type).asNondeterministic()


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each row's array, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def apply_in_slices(
    function: Callable[..., pa.Array],
    size_fn: Callable[[pa.Array], np.ndarray] = lengths,
) -> Callable[..., pa.Array]:
    """Wrap a batch function to process slices of rows, so that its memory use does not grow with the batch size.

    ``size_fn`` computes each row's element count from the first column. A slice exceeds ``MAX_SLICE_ELEMENTS`` by at
    most one row.
    """

    def sliced(first_col: pa.Array, *other_cols: pa.Array) -> pa.Array:
        slice_ids = row_offsets(size_fn(first_col))[:-1] // MAX_SLICE_ELEMENTS
        bounds = pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(first_col)]
        )
        return pa.concat_arrays(
            [
                function(*(column[start:end] for column in (first_col, *other_cols)))
                for start, end in bounds
            ]
        )

    return sliced


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes)))


def parent_row_indexes(sizes: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flat(lists: pa.ListArray) -> np.ndarray:
    """Flatten all rows into a single NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def flat_indexes(indexes: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Convert row-local indexes to flat array indexes, given the row lengths in ``sizes``."""
    return flat(indexes) + np.repeat(row_offsets(sizes)[:-1], lengths(indexes))


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array back into one list per row."""
    return pa.ListArray.from_arrays(pa.array(row_offsets(sizes), pa.int32()), values)


def sum_by(group_ids: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    """Sum ``values`` by zero-based group id, returning at least ``size`` groups."""
    return np.bincount(group_ids, values, size).astype(np.float64, copy=False)


def safe_divide(numerator: np.ndarray | float, denominator: np.ndarray) -> np.ndarray:
    """Return ``numerator / denominator``, or 0 where the denominator is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros(len(denominator)), where=denominator > 0
    )


class IndexGroups:
    """An inverted index from each group id to its positions in a flat array."""

    def __init__(self, group_ids: np.ndarray, size: int = 0):
        self._positions = np.argsort(group_ids, kind="stable")
        self._sizes = np.bincount(group_ids, minlength=size)
        self._ends = np.cumsum(self._sizes)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated positions of the given groups and the size of each group."""
        sizes = self._sizes[group_ids]
        offsets = np.repeat(self._ends[group_ids] - np.cumsum(sizes), sizes)
        return self._positions[offsets + np.arange(len(offsets))], sizes
