"""LexRank: sentence ranking on an unweighted, thresholded similarity graph (Erkan and Radev, 2004)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, size, when

from gistmill.functions.text import Analyzer
from gistmill.operators.documents import split_documents
from gistmill.operators.graphs import add_reverse_edges, rank_graphs
from gistmill.operators.similarity import (
    compute_distinct_cosine_pairs,
    deduplicate_sentences,
)
from gistmill.operators.skew import repartition_by_keys, estimate_task_count
from gistmill.operators.textrank import MIN_NODES
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings
from gistmill.workspace import materialize_as_parquet


def threshold_ranks(
    documents: DataFrame,
    analyzer: Analyzer,
    min_similarity: float,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Return ``keys, sent_pos, degree, rank``, linking sentences with a similarity of at least ``min_similarity``.

    Duplicate sentences have the same neighbours, so they are ranked as one node and never compared pairwise.
    """
    distinct_sentences = deduplicate_sentences(
        split_documents(documents.select(*keys, "text"), keys), keys
    )
    # Materialize as Parquet so that the ranking step can estimate its task count from the file size.
    pairs = materialize_as_parquet(
        compute_distinct_cosine_pairs(
            distinct_sentences, analyzer, keys, min_similarity
        ).drop("similarity")
    )
    # Adding reverse edges duplicates each self-loop, so each row counts half of the node's other copies.
    n_neighbours = when(
        col("src") == col("dst"), (col("dst.copies") - 1) / 2
    ).otherwise(col("dst.copies"))
    edges = add_reverse_edges(pairs).select(
        *keys,
        col("src.first").alias("src"),
        col("dst.first").alias("dst"),
        n_neighbours.alias("weight"),
        "src.copies",
    )
    ranked = rank_graphs(edges, settings, keys)
    join_keys = [*keys, "node"]
    n_tasks = estimate_task_count(documents)
    return (
        repartition_by_keys(
            distinct_sentences.withColumn("node", col("node.first")), join_keys, n_tasks
        )
        .join(repartition_by_keys(ranked, join_keys, n_tasks).hint("merge"), join_keys)
        .filter((col("n_nodes") >= MIN_NODES) | (size("positions") >= MIN_NODES))
        .withColumns(
            {
                "degree": col("out_weight").cast("int"),
                "rank": col("rank") / size("positions"),
            }
        )
        .select(*keys, explode("positions").alias("sent_pos"), "degree", "rank")
    )
