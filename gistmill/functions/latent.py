"""Latent semantic analysis (LSA) sentence scores (Steinberger and Ježek, 2004) over the ``graph`` column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import IntegerType, StructType

from gistmill.functions.batches import batch_function, sum_by
from gistmill.functions.sentence_graph import SENTENCE_SCORES_TYPE

# Larger weight matrices stay sparse, and only their leading singular vectors are computed.
MAX_DENSE_CELLS = 250_000


def lsa_scores(graph: Column | str, min_singular_ratio: float) -> Column:
    """Return a struct of ``n_themes`` and ``scores``, the norm of each sentence's projection onto the main topics.

    The main topics are the singular vectors whose singular value is at least ``min_singular_ratio`` times the largest.
    """

    def latent_scores(graphs: pa.Array) -> pa.Array:
        topic_counts, scores = [], []
        for n_sentences, *coo_arrays in zip(*graphs.flatten()):
            positions, terms, weights = (arr.values.to_numpy() for arr in coo_arrays)
            n_topics, squared_norms = _compute_projections(
                n_sentences.as_py(), positions, terms, weights, min_singular_ratio**2
            )
            topic_counts.append(n_topics)
            scores.append(np.sqrt(squared_norms))
        fields = [
            pa.array(topic_counts, pa.int32()),
            pa.array(scores, pa.list_(pa.float64()), from_pandas=True),
        ]
        return pa.StructArray.from_arrays(fields, ["n_themes", "scores"])

    return batch_function(
        latent_scores,
        StructType().add("n_themes", IntegerType()).add("scores", SENTENCE_SCORES_TYPE),
    )(graph)


def _compute_projections(
    n_sentences: int,
    positions: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    min_ratio: float,
) -> tuple[int, np.ndarray]:
    """Return a document's main topic count and each sentence's squared projection norm (NaN if it has no terms).

    Sentences that differ only in terms exclusive to each, with equal norm over those terms, are collapsed into one
    matrix row. Examples are duplicates and templated lines. The within-group topics have a closed form: a group of
    k sentences has k - 1 of them, each with an eigenvalue equal to the squared norm of one sentence's exclusive terms.
    """
    nodes, rows = np.unique(positions, return_inverse=True)
    is_shared = np.bincount(terms)[terms] > 1
    exclusive_sq_norms = sum_by(rows, weights * weights * ~is_shared)
    random_weights = (
        np.random.default_rng(0).random((2, terms.max() + 1))[:, terms]
        * weights
        * is_shared
    )
    signature = (
        exclusive_sq_norms
        + sum_by(rows, random_weights[0])
        + 1j * sum_by(rows, random_weights[1])
    )
    _, first_rows, group_ids, group_sizes = np.unique(
        signature, return_index=True, return_inverse=True, return_counts=True
    )

    is_representative = first_rows[group_ids[rows]] == rows
    scaled_weights = weights * np.where(
        is_shared, np.sqrt(group_sizes)[group_ids[rows]], 1.0
    )
    eigvals, eigvecs = leading_eigenpairs(
        group_ids[rows[is_representative]],
        terms[is_representative],
        scaled_weights[is_representative],
        min_ratio,
    )
    n_group_topics = (group_sizes - 1) * (
        exclusive_sq_norms[first_rows] >= min_ratio * eigvals[-1]
    )
    squared_norms = np.full(n_sentences, np.nan)
    squared_norms[nodes] = (
        (eigvecs**2 @ eigvals + n_group_topics * exclusive_sq_norms[first_rows])
        / group_sizes
    )[group_ids]
    return len(eigvals) + n_group_topics.sum(), squared_norms


def leading_eigenpairs(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """For a sparse X, return the eigenpairs of X·Xᵀ with eigenvalue at least ``min_ratio`` times the largest."""
    n_rows = int(rows.max()) + 1
    n_cols = int(columns.max()) + 1

    def multiply_by_gram(block: np.ndarray) -> np.ndarray:
        term_totals = (
            sum_by(columns, weights * vector[rows])
            for vector in np.ascontiguousarray(block.T)
        )
        return np.column_stack(
            [sum_by(rows, weights * totals[columns]) for totals in term_totals]
        )

    def solve_dense(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        eigvals, eigvecs = np.linalg.eigh(gram)
        is_leading = eigvals >= min_ratio * eigvals[-1]
        return eigvals[is_leading], eigvecs[:, is_leading]

    if n_rows * max(n_rows, n_cols) <= MAX_DENSE_CELLS:
        matrix = np.zeros((n_rows, n_cols))
        matrix[rows, columns] = weights
        return solve_dense(matrix @ matrix.T)

    # Subspace iteration. Grow the block until its smallest eigenvalue is well below the cutoff, for fast convergence.
    rng = np.random.default_rng(0)
    block = rng.standard_normal((n_rows, 16))
    while block.shape[1] < n_rows / 8:
        basis = np.linalg.qr(block).Q
        block = multiply_by_gram(basis)
        eigvals, rotation = np.linalg.eigh(basis.T @ block)
        cutoff = min_ratio * eigvals[-1]
        is_leading, must_converge = eigvals >= cutoff, eigvals >= 0.8 * cutoff
        residuals = (block @ rotation[:, must_converge]) - (
            basis @ rotation[:, must_converge]
        ) * eigvals[must_converge]
        if eigvals[0] > cutoff / 2:
            block = np.hstack([block, rng.standard_normal(block.shape)])
        elif np.abs(residuals).max() <= 1e-11 * eigvals[-1]:
            return eigvals[is_leading], basis @ rotation[:, is_leading]
    return solve_dense(multiply_by_gram(np.eye(n_rows)))
