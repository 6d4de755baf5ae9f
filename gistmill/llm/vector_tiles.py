"""Task-local cosine similarity. A tile is an Arrow table of distinct vectors with ``key, id, copies, vector``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gistmill.functions.batches import flat, lengths
from gistmill.operators.components import find_min_roots

MATCH_SCHEMA = "key struct<high: long, low: long>, src long, dst long, links long"


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix of L2-normalized rows, prescaling them to avoid overflow."""
    matrix = flat(vectors).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct vector dimension."""
    dimensions = lengths(vectors)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_rows(vectors.take(indices))


def find_similar_pairs(
    tile: pa.Table, is_left: np.ndarray, is_right: np.ndarray, min_cosine: float
):
    """Return the left and right row index arrays of all pairs with a cosine similarity of at least ``min_cosine``."""
    unit_vectors = normalize_rows(tile["vector"].combine_chunks())
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    rows, columns = np.divmod(
        np.flatnonzero(unit_vectors[left] @ unit_vectors[right].T >= min_cosine),
        max(len(right), 1),
    )
    return left[rows], right[columns]


def build_match_rows(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Build one row per matched vector, with its match count (``links``) and an edge to its component's root."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[find_min_roots(src, dst, len(ids))]
    return pa.table(
        {
            "key": tile["key"],
            "src": ids,
            "dst": roots,
            "links": link_counts.astype(np.int64),
        }
    ).filter(link_counts > 0)
