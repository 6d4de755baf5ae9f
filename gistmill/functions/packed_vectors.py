"""Lossless compression of TF-IDF vectors to about two bytes per term, for shuffle-heavy searches.

Term ids are assigned by descending document frequency, so deltas between a vector's ids are small and a term's IDF
can be looked up from its id. A packed row has ``gaps`` (the id deltas), ``repeats`` (the counts of terms that occur
more than once) and ``norm``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gistmill.functions.batches import (
    IndexGroups,
    flat,
    lengths,
    row_offsets,
    parent_row_indexes,
    sum_by,
)

# Terms in more than 1 / _DENSE_SHARE of the vectors use dense multiplication; rarer terms are multiplied pairwise.
_DENSE_SHARE = 48
_DENSE_COLUMNS = 1024
_CELLS_AT_ONCE = 20_000


class SparseVectors(NamedTuple):
    """Concatenated sparse vectors: each vector's term count (never 0) and the flattened term ids and weights."""

    sizes: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def dot_products(self) -> np.ndarray:
        """Return the matrix of pairwise dot products, with the diagonal set to 0."""
        n_vectors = len(self.sizes)
        row_ids = parent_row_indexes(self.sizes)
        _, term_ids, doc_freq = np.unique(
            self.term, return_inverse=True, return_counts=True
        )
        is_dense = doc_freq > max(1, n_vectors // _DENSE_SHARE)
        products = np.zeros((n_vectors, n_vectors))

        dense_cells = np.flatnonzero(is_dense[term_ids])
        block_ids, block_columns = np.divmod(
            np.cumsum(is_dense)[term_ids[dense_cells]] - 1, _DENSE_COLUMNS
        )
        for block_id in range(block_ids.max(initial=-1) + 1):
            cells = dense_cells[block_ids == block_id]
            columns = block_columns[block_ids == block_id]
            matrix = np.zeros((n_vectors, columns.max() + 1))
            matrix[row_ids[cells], columns] = self.weight[cells]
            products += matrix @ matrix.T

        sparse_cells = np.flatnonzero((~is_dense & (doc_freq > 1))[term_ids])
        row_ids = row_ids[sparse_cells]
        term_ids = term_ids[sparse_cells]
        weights = self.weight[sparse_cells]
        inverted_index = IndexGroups(term_ids)
        for start in range(0, len(term_ids), _CELLS_AT_ONCE):
            cells = slice(start, start + _CELLS_AT_ONCE)
            postings, counts = inverted_index.members(term_ids[cells])
            output_indexes = (
                np.repeat(row_ids[cells] * n_vectors, counts) + row_ids[postings]
            )
            np.add.at(
                products.ravel(),
                output_indexes,
                np.repeat(weights[cells], counts) * weights[postings],
            )
        np.fill_diagonal(products, 0.0)
        return products


class IdfRuns(NamedTuple):
    """A run-length encoded IDF table: each run's ``first`` term id, in ascending order, and its ``idf``."""

    first: np.ndarray
    idf: np.ndarray


def pack(terms: pa.Array, counts: pa.Array) -> pa.Array:
    """Encode rows of ascending term ids and counts as ``gaps, repeats``. A gap's lowest bit flags a repeated term."""
    sizes = lengths(terms)
    term_ids = flat(terms)
    term_freq = flat(counts)
    row_ids = parent_row_indexes(sizes)
    starts = row_offsets(sizes)[:-1]
    is_repeated = term_freq > 1
    gaps = np.diff(term_ids, prepend=0)
    gaps[starts] = term_ids[starts]
    flagged_gaps = _encode(2 * gaps + is_repeated, row_ids, len(sizes))
    repeats = _encode(term_freq[is_repeated], row_ids[is_repeated], len(sizes))
    return pa.StructArray.from_arrays([flagged_gaps, repeats], ["gaps", "repeats"])


def unpack(rows: pa.Table | pa.RecordBatch, idf_runs: IdfRuns) -> SparseVectors:
    """Decode packed rows into TF-IDF vectors, each divided by its ``norm``."""
    (flagged_gaps, sizes), (repeats, _) = _decode(rows["gaps"]), _decode(
        rows["repeats"]
    )
    prefix_sums = row_offsets(flagged_gaps >> 1)
    term_ids = prefix_sums[1:] - np.repeat(prefix_sums[row_offsets(sizes)[:-1]], sizes)
    term_freq = np.ones(len(term_ids))
    term_freq[flagged_gaps & 1 == 1] = repeats
    idf = idf_runs.idf[np.searchsorted(idf_runs.first, term_ids, side="right") - 1]
    return SparseVectors(
        sizes, term_ids, term_freq * idf / np.repeat(rows["norm"].to_numpy(), sizes)
    )


def _encode(values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> pa.BinaryArray:
    """Encode each row's values as varints: seven data bits per byte, with the high bit as the continuation flag."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")
    value_indexes = parent_row_indexes(widths)
    byte_indexes = np.arange(len(value_indexes)) - row_offsets(widths)[value_indexes]
    data = (
        (values[value_indexes] >> 7 * byte_indexes & 127)
        + 128 * (byte_indexes < widths[value_indexes] - 1)
    ).astype(np.uint8)
    offsets = row_offsets(sum_by(row_ids, widths, n_rows)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of varints, returning the flattened values and the value count of each row."""
    rows = column.to_pylist()
    data = np.frombuffer(b"".join(rows), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 127
    return values, np.diff(
        np.searchsorted(ends, row_offsets([len(row) for row in rows]))
    )
