"""Queries on sentence graphs supplied as edge lists by an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from gistmill.functions.ranking import summary_size
from gistmill.operators import graphs
from gistmill.operators.components import find_connected_components
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources.corpus import Corpus


def edge_list_ranks(
    spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each node's rank after a fixed number of iterations, and its rank position within its graph."""
    ranked_df = graphs.rank_graphs(_load_edges(spark, data_dir), settings)
    return ranked_df.select(
        "doc_id",
        col("node").alias("sent_id"),
        "n_nodes",
        col("rank_pos").cast("int"),
        "rank",
    )


def choose_from_edge_lists(
    spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sentences selected for each graph's summary, with their ranks and rank positions."""
    ranked_df = edge_list_ranks(spark, data_dir, settings)
    return ranked_df.filter(col("rank_pos") <= summary_size(col("n_nodes"))).drop(
        "n_nodes"
    )


def converged_edge_ranks(
    spark: SparkSession, data_dir: str, tolerance: float = 5e-5
) -> DataFrame:
    """Return each node's converged rank, to within a relative error of ``tolerance``."""
    return graphs.converged_ranks(
        _load_edges(spark, data_dir), tolerance
    ).withColumnRenamed("node", "sent_id")


def out_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total outgoing similarity of each node."""
    return graphs.out_weights(_load_edges(spark, data_dir)).withColumnRenamed(
        "node", "sent_id"
    )


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node with its graph's node count, its initial rank and its total outgoing similarity."""
    nodes = graphs.graph_nodes(_load_edges(spark, data_dir))
    return nodes.select(
        "doc_id", col("node").alias("sent_id"), "n_nodes", "start_rank", "out_weight"
    )


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's transition probability: the fraction of its source node's rank that it propagates."""
    transitions = graphs.transition_weights(_load_edges(spark, data_dir))
    return transitions.withColumnsRenamed({"src": "sent_id_1", "dst": "sent_id_2"})


def sentence_groups(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Group each document's sentences into topics: connected components over edges of at least ``min_similarity``."""
    return find_connected_components(
        _load_edges(spark, data_dir), min_similarity
    ).withColumnRenamed("node", "sent_id")


def audit_edge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each graph.

    Counts null endpoints, self-loops, duplicates, invalid similarities and one-way edges, and flags complete graphs.
    """
    source = col("sent_id_1")
    target = col("sent_id_2")
    similarity = col("similarity")
    has_endpoints = source.isNotNull() & target.isNotNull()
    is_valid = coalesce((similarity >= 0) & (similarity < float("inf")), lit(False))
    # Both directions of an edge share a grouping key, as do all of a graph's rows with a null endpoint.
    pairs = (
        Corpus(spark, data_dir)
        .table("sentence_edges")
        .groupBy(
            "doc_id",
            when(has_endpoints, least(source, target)).alias("low"),
            when(has_endpoints, greatest(source, target)).alias("high"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(has_endpoints & ~is_valid).alias("n_invalid"),
            count_if(has_endpoints & is_valid & (similarity > 1)).alias("n_above_one"),
            (
                bool_or(source <= target).cast("int")
                + bool_or(source > target).cast("int")
            ).alias("n_directions"),
        )
    )
    low = col("low")
    high = col("high")
    n_rows = col("n_rows")
    n_directions = col("n_directions")
    edge_counts = pairs.groupBy("doc_id").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(low.isNull(), n_rows)).alias("n_null_ends"),
        F.sum(when(low == high, n_rows)).alias("n_self_pairs"),
        F.sum(n_rows - n_directions).alias("n_repeats"),
        F.sum("n_invalid").alias("n_invalid"),
        F.sum("n_above_one").alias("n_above_one"),
        count_if((low < high) & (n_directions == 1)).alias("n_one_way"),
        count_if(n_directions == 2).alias("n_two_way"),
    )
    node_counts = (
        out_weights(spark, data_dir).groupBy("doc_id").agg(count("*").alias("n_nodes"))
    )
    return (
        edge_counts.join(node_counts, "doc_id", "left")
        .fillna(0)
        .select(
            *(
                "doc_id",
                "n_rows",
                "n_null_ends",
                "n_nodes",
                "n_self_pairs",
                "n_repeats",
            ),
            *("n_invalid", "n_above_one", "n_one_way"),
            (2.0 * col("n_two_way") == col("n_nodes") * (col("n_nodes") - 1.0)).alias(
                "is_complete"
            ),
        )
    )


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.clean_edges(Corpus(spark, data_dir).table("sentence_edges"))
