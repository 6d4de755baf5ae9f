"""Expressions over the ``graph`` column: a document's term weights, packed by ``operators.textrank.with_graphs``.

If the rows of X are the L2-normalized sentence vectors, the similarity matrix is X·Xᵀ with a zero diagonal.
That matrix is never materialized. Multiplying by it takes one sum per term and one per sentence, so each iteration
is linear in the document size, regardless of how many sentences are similar.

Results are arrays with one entry per sentence, null for sentences with no terms.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType

from gistmill.functions.batches import (
    IndexGroups,
    batch_function,
    flat,
    flat_indexes,
    apply_in_slices,
    lengths,
    to_list_array,
    parent_row_indexes,
    safe_divide,
    sum_by,
)
from gistmill.functions.ranking import round_score_values
from gistmill.settings import DEFAULT_SETTINGS, RankSettings

SENTENCE_SCORES_TYPE = ArrayType(DoubleType())


class GraphBatch:
    """The disjoint union of the graphs in an Arrow batch, with batch-wide sentence and term indexes."""

    def __init__(self, graphs: pa.StructArray):
        n_sentences, positions, local_term_ids, weights = graphs.flatten()
        self.sizes = n_sentences.fill_null(0).to_numpy()
        self.document = parent_row_indexes(self.sizes)
        sentence_ids = flat_indexes(positions, self.sizes)
        term_ids = flat_indexes(local_term_ids, lengths(local_term_ids))
        flat_weights = flat(weights)
        norm = np.sqrt(
            sum_by(sentence_ids, flat_weights * flat_weights, len(self.document))
        )
        self.norm, self.is_node = norm, norm > 0
        is_shared = np.bincount(term_ids)[term_ids] > 1
        self.sentence = sentence_ids[is_shared]
        self.term = term_ids[is_shared]
        self.weight = (flat_weights / norm[sentence_ids])[is_shared]

    def weighted_sums(self, values: np.ndarray) -> np.ndarray:
        """For each sentence, return the similarity-weighted sum of ``values`` over its document's other sentences."""
        contribs = self.weight * values[self.sentence]
        return sum_by(
            self.sentence,
            self.weight * (sum_by(self.term, contribs)[self.term] - contribs),
            len(values),
        )

    def close_to(self, sentence_id: int, min_similarity: float) -> np.ndarray:
        """Return the sentences whose similarity to ``sentence_id`` is at least ``min_similarity``.

        The threshold must be positive. The result may contain duplicates.
        """
        query_cells, _ = self._cells_by_sentence.members(np.array([sentence_id]))
        # The norm of the sentence's shared-term weights is an upper bound on its similarities.
        if (
            round_score_values(np.linalg.norm(self.weight[query_cells]))
            < min_similarity
        ):
            return query_cells[:0]
        postings, counts = self._cells_by_term.members(self.term[query_cells])
        candidates = self.sentence[postings]
        local_ids = candidates - candidates.min()
        similarities = sum_by(
            local_ids,
            self.weight[postings] * np.repeat(self.weight[query_cells], counts),
        )
        return candidates[round_score_values(similarities[local_ids]) >= min_similarity]

    @cached_property
    def _cells_by_sentence(self) -> IndexGroups:
        return IndexGroups(self.sentence, len(self.document))

    @cached_property
    def _cells_by_term(self) -> IndexGroups:
        return IndexGroups(self.term)

    def document_totals(self, values: np.ndarray) -> np.ndarray:
        return sum_by(self.document, values)[self.document]

    def rank_sequence(
        self, settings: RankSettings, personalization: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the initial ranks, then the ranks after each iteration."""
        n_nodes = self.document_totals(self.is_node)
        reset_weight = 1.0
        if personalization is not None:
            total = self.document_totals(personalization)
            reset_weight = np.where(
                total > 0, safe_divide(n_nodes * personalization, total), 1.0
            )
        inverse_degree = safe_divide(1.0, self.weighted_sums(self.is_node))
        ranks = safe_divide(1.0, n_nodes)
        while True:
            yield ranks
            ranks = settings.updated_rank(
                self.weighted_sums(ranks * inverse_degree), reset_weight
            )

    def per_sentence(self, values: np.ndarray) -> pa.ListArray:
        return to_list_array(pa.array(values, mask=~self.is_node), self.sizes)


class ExtendedGraphBatch(GraphBatch):
    """A ``GraphBatch`` whose sentence vectors are extended with ``n_dims`` dense dimensions.

    Each of the ``dense_columns`` lists ``(sent_pos, vector)`` structs per document. A sentence's vectors are summed.
    """

    def __init__(
        self, graphs: pa.StructArray, dense_columns: Sequence[pa.ListArray], n_dims: int
    ):
        super().__init__(graphs)
        self.dense = np.zeros((len(self.document), n_dims))
        for column in dense_columns:
            positions, vectors = column.flatten().flatten()
            sentence_ids = flat_indexes(
                to_list_array(positions, lengths(column)), self.sizes
            )
            self.dense[sentence_ids] += flat(vectors).reshape(-1, n_dims)
        scale = safe_divide(
            1.0, np.hypot(self.norm, np.linalg.norm(self.dense, axis=1))
        )
        self.dense *= scale[:, None]
        self.weight *= (self.norm * scale)[self.sentence]
        _, self._starts, self._owner = np.unique(
            self.document, return_index=True, return_inverse=True
        )

    def weighted_sums(self, values: np.ndarray) -> np.ndarray:
        contribs = self.dense * values[:, None]
        neighbor_sums = np.add.reduceat(contribs, self._starts)[self._owner]
        neighbor_sums -= contribs
        return super().weighted_sums(values) + np.einsum(
            "ij,ij->i", self.dense, neighbor_sums
        )


def ranks(
    graph: Column | str,
    settings: RankSettings = DEFAULT_SETTINGS,
    personalization: Column | None = None,
) -> Column:
    """Compute weighted TextRank (Mihalcea and Tarau, 2004) with cosine similarities as edge weights.

    ``personalization`` holds one weight per sentence. The reset probability is distributed in proportion to these
    weights, or uniformly if they are omitted or all 0.
    """

    def sentence_ranks(graphs: pa.Array, *personalization_cols: pa.Array) -> pa.Array:
        batch = GraphBatch(graphs)
        rank_iter = batch.rank_sequence(settings, *map(flat, personalization_cols))
        return batch.per_sentence(next(islice(rank_iter, settings.updates, None)))

    return batch_function(sentence_ranks, SENTENCE_SCORES_TYPE)(
        graph, *([] if personalization is None else [personalization])
    )


def extended_ranks(
    graph: Column | str,
    dense_columns: Sequence[str],
    n_dims: int,
    settings: RankSettings,
) -> Column:
    """Compute ``ranks`` using the cosine similarities of ``ExtendedGraphBatch`` vectors."""

    def sentence_ranks(graphs: pa.Array, *dense_arrays: pa.Array) -> pa.Array:
        batch = ExtendedGraphBatch(graphs, dense_arrays, n_dims)
        return batch.per_sentence(
            next(islice(batch.rank_sequence(settings), settings.updates, None))
        )

    def count_dense_cells(graphs: pa.StructArray) -> np.ndarray:
        return graphs.field("n_sentences").to_numpy().astype(np.int64) * n_dims

    return batch_function(
        apply_in_slices(sentence_ranks, count_dense_cells), SENTENCE_SCORES_TYPE
    )(graph, *dense_columns)


def rank_history(graph: Column | str, settings: RankSettings) -> Column:
    """Return an array of the initial ranks and the ranks after each iteration."""

    def ranks_by_update(graphs: pa.Array) -> pa.Array:
        batch = GraphBatch(graphs)
        n_steps = settings.updates + 1
        ranks_by_step = pa.concat_arrays(
            [
                batch.per_sentence(step_ranks)
                for step_ranks in islice(batch.rank_sequence(settings), n_steps)
            ]
        )
        document_order = np.arange(len(ranks_by_step)).reshape(n_steps, -1).T.ravel()
        return to_list_array(
            ranks_by_step.take(document_order), np.full(len(graphs), n_steps)
        )

    return batch_function(ranks_by_update, ArrayType(SENTENCE_SCORES_TYPE))(graph)


def similarity_to(graph: Column | str, positions: Column | str) -> Column:
    """Return each sentence's total similarity to the sentences at ``positions``, excluding self-similarity."""

    def similarity_sums(graphs: pa.Array, target_positions: pa.Array) -> pa.Array:
        batch = GraphBatch(graphs)
        target_mask = np.zeros(len(batch.document))
        target_mask[flat_indexes(target_positions, batch.sizes)] = 1.0
        return batch.per_sentence(batch.weighted_sums(target_mask))

    return batch_function(similarity_sums, SENTENCE_SCORES_TYPE)(graph, positions)
