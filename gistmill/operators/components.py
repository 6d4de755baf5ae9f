"""Connected components of the graphs in an edge table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from gistmill.functions.batches import batch_function
from gistmill.functions.edge_graph import EdgeBatch, node_list_type
from gistmill.operators.graphs import add_reverse_edges, pack_edges
from gistmill.operators.skew import HotKeys, join_lookup, with_group_totals
from gistmill.settings import DOC_KEY
from gistmill.workspace import materialize_as_parquet


def find_connected_components(
    edges: DataFrame, min_weight: float, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Find the components connected by edges with a weight of at least ``min_weight``, ignoring direction.

    Returns ``keys, node, group_id, group_size``, where ``group_id`` is the smallest node id in the component.
    """

    def make_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("src"), col(dst).alias("dst"))

    # Replace edges below the threshold with self-loops, so that their endpoints still appear as nodes.
    thresholded_edges = when(
        col("weight") >= min_weight, array(make_edge("src", "dst"))
    )
    thresholded_edges = thresholded_edges.otherwise(
        array(make_edge("src", "src"), make_edge("dst", "dst"))
    )

    def label_small_graphs(small_graphs: DataFrame) -> DataFrame:
        return _find_components_locally(
            small_graphs.select(*keys, inline(thresholded_edges)).distinct(), keys
        )

    def label_large_graphs(large_graphs: DataFrame) -> DataFrame:
        labels = _label_by_contraction(
            large_graphs.select(*keys, inline(thresholded_edges)), keys, depth=0
        )
        components = with_group_totals(
            labels,
            [*keys, "label"],
            ["node"],
            group_id=F.min("node"),
            group_size=count("*"),
        )
        return components.drop("label")

    return HotKeys(edges, keys).route(edges, label_small_graphs, label_large_graphs)


def component_ids(edges: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for one graph's ``src, dst`` edges, using each component's smallest node id."""
    weighted_edges = edges.select(
        lit(0).alias("graph"), "src", "dst", lit(1.0).alias("weight")
    )
    return find_connected_components(weighted_edges, 1.0, ["graph"]).select(
        "node", col("group_id").alias("component_id")
    )


def find_min_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory graph of ``n_nodes`` nodes.

    Vectorized union-find: attach each edge's larger root to the smaller and compress paths until no edge spans two trees.
    """
    roots = np.arange(n_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_components_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    id_type = edges.schema["src"].dataType
    components_udf = batch_function(
        _label_batch_components,
        node_list_type(id_type, group_id=id_type, group_size=LongType()),
    )
    return (
        pack_edges(edges, keys)
        .withColumn("members", components_udf("src", "dst"))
        .select(*keys, inline("members"))
    )


def _label_batch_components(sources: pa.Array, targets: pa.Array) -> pa.Array:
    batch = EdgeBatch(sources, targets)
    roots = find_min_roots(batch.src, batch.dst, len(batch.ids))
    return batch.per_node(
        group_id=batch.ids.take(roots), group_size=np.bincount(roots)[roots]
    )


def _label_by_contraction(
    edges: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Label each node with a representative of its component, using randomized contraction (Bögeholz et al., 2020).

    Each node picks the lowest-hash node among itself and its neighbours as leader, and edges are remapped to the leaders.
    Each round shrinks even a path graph by a constant factor. Rounds repeat until the contracted graph fits in one task.
    """
    min_hash_endpoint = least(
        *[
            struct(xxhash64(endpoint, lit(depth)), col(endpoint).alias("id"))
            for endpoint in ("src", "dst")
        ]
    )
    leaders = materialize_as_parquet(
        add_reverse_edges(edges)
        .groupBy(*keys, col("src").alias("node"))
        .agg(F.min(min_hash_endpoint)["id"].alias("leader"))
    )
    remapped = edges.filter(col("src") != col("dst"))
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        remapped = join_lookup(
            remapped,
            leaders.withColumnRenamed("node", endpoint),
            [*keys, endpoint],
            spread_by=[other_endpoint],
        )
        remapped = remapped.drop(endpoint).withColumnRenamed("leader", endpoint)
    contracted = materialize_as_parquet(
        remapped.filter(col("src") != col("dst"))
        .select(
            *keys, least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
    leader_labels = HotKeys(contracted, keys).route(
        contracted,
        lambda small_graphs: _find_components_locally(small_graphs, keys).select(
            *keys, "node", col("group_id").alias("label")
        ),
        lambda large_graphs: _label_by_contraction(large_graphs, keys, depth + 1),
    )
    labelled = join_lookup(
        leaders,
        leader_labels.withColumnRenamed("node", "leader"),
        [*keys, "leader"],
        ["node"],
        "left",
    )
    return labelled.select(*keys, "node", coalesce("label", "leader").alias("label"))
