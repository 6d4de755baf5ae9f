"""Executor-side views of graphs stored one per row as parallel edge arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from gistmill.functions.batches import (
    flat,
    lengths,
    to_list_array,
    parent_row_indexes,
    safe_divide,
    sum_by,
)


def node_list_type(id_type: DataType, **fields: DataType) -> ArrayType:
    """Return the Spark type of the ``EdgeBatch.per_node`` result."""
    return ArrayType(
        StructType(
            [
                StructField(name, dtype)
                for name, dtype in {"node": id_type, **fields}.items()
            ]
        )
    )


class EdgeBatch:
    """The disjoint union of the graphs in an Arrow batch, with nodes indexed by graph and then by id."""

    def __init__(self, sources: pa.ListArray, targets: pa.ListArray):
        endpoints = pa.concat_arrays(
            [sources.flatten(), targets.flatten()]
        ).dictionary_encode()
        id_order = pc.sort_indices(endpoints.dictionary).to_numpy()
        node_keys = (
            np.tile(parent_row_indexes(lengths(sources)), 2) * len(id_order)
            + np.argsort(id_order)[endpoints.indices.to_numpy()]
        )
        unique_keys, node_indexes = np.unique(node_keys, return_inverse=True)
        self.src, self.dst = np.split(node_indexes, 2)
        self.graph, id_positions = np.divmod(unique_keys, len(id_order))
        self.ids = endpoints.dictionary.take(id_order[id_positions])
        self.sizes = np.bincount(self.graph, minlength=len(sources))

    def per_node(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Return one array of structs per graph, containing each node's id and its values for ``fields``."""
        return to_list_array(
            pa.StructArray.from_arrays([self.ids, *fields.values()], ["node", *fields]),
            self.sizes,
        )


class WeightedEdgeBatch(EdgeBatch):
    """An ``EdgeBatch`` in which each node distributes its rank in proportion to its outgoing edge weights."""

    def __init__(
        self, sources: pa.ListArray, targets: pa.ListArray, weights: pa.ListArray
    ):
        super().__init__(sources, targets)
        self.out_weight = sum_by(self.src, flat(weights), len(self.ids))
        self.share = safe_divide(flat(weights), self.out_weight[self.src])

    def inflow(self, ranks: np.ndarray) -> np.ndarray:
        return sum_by(self.dst, ranks[self.src] * self.share, len(ranks))
