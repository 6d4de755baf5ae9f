"""Operators for multiple weighted, directed graphs stored in one ``keys, src, dst, weight`` edge table.

Endpoints are non-null and weights are non-negative. A graph's nodes are the endpoints of its edges, so an isolated
node is represented as a self-loop of weight 0. The weights of duplicate edges are summed.

Graphs within the group row limit are packed into one row each and ranked locally after a single shuffle. Larger
graphs are ranked with distributed joins.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from gistmill.functions.batches import batch_function, flat, apply_in_slices, sum_by
from gistmill.functions.edge_graph import WeightedEdgeBatch, node_list_type
from gistmill.functions.ranking import round_score
from gistmill.operators.propagation import (
    ROUNDING_ERROR,
    EdgeTable,
    propagate_ranks,
    propagate_until_converged,
)
from gistmill.operators.skew import (
    HotKeys,
    repartition_by_keys,
    estimate_task_count,
    with_group_totals,
    with_running_count,
)
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings
from gistmill.workspace import materialize


def clean_edges(edge_lists: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Convert input ``sent_id_1, sent_id_2, similarity`` rows to an edge table.

    Rows with a null endpoint are dropped. Any similarity that is not a finite, positive number is replaced with 0.
    """
    similarity = col("similarity")
    is_valid = (similarity > 0) & (similarity < float("inf"))
    return edge_lists.filter(
        col("sent_id_1").isNotNull() & col("sent_id_2").isNotNull()
    ).select(
        *keys,
        col("sent_id_1").alias("src"),
        col("sent_id_2").alias("dst"),
        when(is_valid, similarity).otherwise(0.0).alias("weight"),
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge along with a copy that has ``src`` and ``dst`` swapped."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(*other_cols, inline(directions)).select(edges.columns)


def out_weights(edges: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Sum the outgoing edge weights of each ``node`` as ``out_weight``, which is 0 if it has no outgoing edges."""
    return _ends(edges, keys).agg(
        coalesce(F.sum("weight"), lit(0.0)).alias("out_weight")
    )


def graph_nodes(edges: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Return ``out_weights`` along with the graph's ``n_nodes`` and each node's ``start_rank``."""
    nodes = with_group_totals(
        out_weights(edges, keys), keys, ["node"], n_nodes=count("*")
    )
    return nodes.withColumn("start_rank", 1 / col("n_nodes"))


def transition_weights(edges: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Merge duplicate edges and normalize each node's outgoing weights to sum to 1, unless they are all 0."""

    def normalize_with_window(non_hub_edges: DataFrame) -> DataFrame:
        pairs = _aggregate_edge_weights(non_hub_edges.repartition(*keys, "src"), keys)
        src_window = Window.partitionBy(*keys, "src")
        totals = {
            "total": F.sum("weight").over(src_window),
            "scaled_total": F.sum("scaled").over(src_window),
        }
        return _normalize_edge_weights(pairs.withColumns(totals), keys)

    hubs = HotKeys(edges, [*keys, "src"])
    return hubs.route(
        edges,
        normalize_with_window,
        lambda hub_edges: _transitions_by_joins(hub_edges, keys),
    )


def rank_graphs(
    edges: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Run PageRank on graphs of any size, returning ``keys, node, n_nodes, out_weight, rank, rank_pos``.

    ``rank_pos`` is the 1-based position by descending rank, then ascending id. ``edges`` is read more than once.

    An optional ``copies`` column gives the number of identical nodes that a row's ``src`` represents. Its rank is
    then the sum of their ranks.
    """

    def rank_small_graphs(small_graphs: DataFrame) -> DataFrame:
        return rank_packed(_repartition_and_pack(small_graphs, keys), settings, keys)

    def rank_large_graphs(large_graphs: DataFrame) -> DataFrame:
        if "copies" not in large_graphs.columns:
            large_graphs = large_graphs.withColumn("copies", lit(1))
        nodes = _ends(large_graphs, keys, "copies").agg(
            F.sum("weight").alias("out_weight"), F.max("copies").alias("copies")
        )
        nodes = with_group_totals(
            nodes.fillna({"out_weight": 0, "copies": 1}),
            keys,
            ["node"],
            total=F.sum("copies"),
        )
        nodes = materialize(nodes.withColumn("value", col("copies") / col("total")))
        transitions = EdgeTable(_transitions_by_joins(large_graphs, keys), keys)
        ranks = propagate_ranks(
            nodes, [transitions], settings, settings.updates, reset_weight=col("copies")
        )
        numbered = with_running_count(
            ranks, keys, [round_score("value").desc(), "node"], "rank_pos", "n_nodes"
        )
        node_weights = nodes.select(*keys, "node", "out_weight")
        return numbered.withColumnRenamed("value", "rank").join(
            node_weights, [*keys, "node"]
        )

    return HotKeys(edges, keys).route(edges, rank_small_graphs, rank_large_graphs)


def converged_ranks(
    edges: DataFrame,
    tolerance: float = 1e-4,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Run PageRank until every node's relative error is within ``tolerance``, returning ``keys, node, rank``.

    The same linear map takes the reset vector to the fixed point and the latest rank changes to the remaining error.
    The error bound therefore holds once no rank changes by more than ``tolerance`` times the reset probability.
    """
    max_change = tolerance * settings.reset_probability
    if max_change <= 0:
        raise ValueError(
            "Ranks only settle with a positive tolerance and reset probability."
        )

    def rank_until_converged(
        sources: pa.Array, targets: pa.Array, weights: pa.Array
    ) -> pa.Array:
        batch = WeightedEdgeBatch(sources, targets, weights)
        ranks = np.ones(len(batch.ids))
        unconverged = np.ones(len(batch.sizes), dtype=bool)
        while unconverged.any():
            prev_ranks = ranks
            ranks = np.where(
                unconverged[batch.graph],
                settings.updated_rank(batch.inflow(ranks)),
                ranks,
            )
            unconverged = (
                sum_by(
                    batch.graph,
                    np.abs(ranks - prev_ranks)
                    > np.maximum(max_change, ranks * ROUNDING_ERROR),
                )
                > 0
            )
        return batch.per_node(rank=ranks)

    def rank_small_graphs(small_graphs: DataFrame) -> DataFrame:
        rank_udf = batch_function(
            apply_in_slices(rank_until_converged),
            node_list_type(small_graphs.schema["src"].dataType, rank=DoubleType()),
        )
        ranked = _repartition_and_pack(small_graphs, keys).withColumn(
            "nodes", rank_udf("src", "dst", "weight")
        )
        return ranked.select(*keys, inline("nodes"))

    def rank_large_graphs(large_graphs: DataFrame) -> DataFrame:
        initial_ranks = materialize(
            out_weights(large_graphs, keys).select(
                *keys, "node", lit(1.0).alias("value")
            )
        )
        transitions = EdgeTable(_transitions_by_joins(large_graphs, keys), keys)
        return propagate_until_converged(
            initial_ranks, transitions, settings, max_change
        ).withColumnRenamed("value", "rank")

    return HotKeys(edges, keys).route(edges, rank_small_graphs, rank_large_graphs)


def pack_edges(edges: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Collect each graph's non-key columns into one row of parallel arrays. Use only for graphs of bounded size."""
    return edges.groupBy(*keys).agg(
        *[collect_list(name).alias(name) for name in edges.columns if name not in keys]
    )


def rank_packed(
    graphs: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Rank graphs packed by ``pack_edges``, with the same output as ``rank_graphs``."""

    def compute_node_ranks(
        sources: pa.Array,
        targets: pa.Array,
        weights: pa.Array,
        *source_copies: pa.Array
    ) -> pa.Array:
        batch = WeightedEdgeBatch(sources, targets, weights)
        copies = np.ones(len(batch.ids))
        if source_copies:
            copies[batch.src] = flat(*source_copies)
        ranks = copies / sum_by(batch.graph, copies)[batch.graph]
        for _ in range(settings.updates):
            ranks = settings.updated_rank(batch.inflow(ranks), copies)
        return batch.per_node(out_weight=batch.out_weight, rank=ranks)

    result_type = node_list_type(
        graphs.schema["src"].dataType.elementType,
        out_weight=DoubleType(),
        rank=DoubleType(),
    )
    array_cols = [
        name for name in ("src", "dst", "weight", "copies") if name in graphs.columns
    ]
    ranked = graphs.withColumn(
        "nodes",
        batch_function(apply_in_slices(compute_node_ranks), result_type)(*array_cols),
    )
    ranked = ranked.withColumn("n_nodes", size("nodes").cast("bigint"))
    sorted_nodes = sort_array(
        transform(
            "nodes",
            lambda node: struct(-round_score(node["rank"]), node.alias("ranked")),
        )
    )
    numbered = ranked.select(
        *keys, "n_nodes", posexplode(sorted_nodes["ranked"]).alias("place", "ranked")
    )
    return numbered.select(
        *keys,
        "n_nodes",
        "ranked.*",
        (col("place") + 1).cast("bigint").alias("rank_pos"),
    )


def _repartition_and_pack(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition based on input file size before ``pack_edges``, since each task sorts all the edges it packs."""
    return pack_edges(
        repartition_by_keys(edges, keys, estimate_task_count(edges)), keys
    )


def _ends(edges: DataFrame, keys: Sequence[str], *columns: str) -> GroupedData:
    """Explode edges into their endpoints and group by ``node``. ``weight`` and ``columns`` are null on target rows."""
    endpoints = edges.select("*", posexplode(array("src", "dst")).alias("side", "node"))
    source_only_cols = {
        name: when(col("side") == 0, col(name)) for name in ("weight", *columns)
    }
    return endpoints.withColumns(source_only_cols).groupBy(*keys, "node")


def _aggregate_edge_weights(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` per node pair, and add a ``scaled`` copy small enough that further sums cannot overflow."""
    scaled = F.sum(col("weight") * 2.0**-64)
    return edges.groupBy(*keys, "src", "dst").agg(
        F.sum("weight").alias("weight"), scaled.alias("scaled")
    )


def _normalize_edge_weights(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    normalized_weight = when(col("total") < float("inf"), try_divide("weight", "total"))
    normalized_weight = normalized_weight.otherwise(
        try_divide("scaled", "scaled_total")
    )
    return pairs.select(
        *keys, "src", "dst", coalesce(normalized_weight, lit(0.0)).alias("weight")
    )


def _transitions_by_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = {"total": F.sum("weight"), "scaled_total": F.sum("scaled")}
    return _normalize_edge_weights(
        with_group_totals(
            _aggregate_edge_weights(edges, keys), [*keys, "src"], ["dst"], **totals
        ),
        keys,
    )
