"""Cluster documents into topics by their terms and compute each document's similarity to its topic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from gistmill.functions.batches import (
    batch_function,
    flat,
    lengths,
    parent_row_indexes,
    safe_divide,
    sum_by,
)
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import with_sentences
from gistmill.operators.skew import (
    BROADCAST_BYTE_LIMIT,
    get_configured_limit,
    join_lookup,
    repartition_small_input,
    with_group_totals,
)
from gistmill.operators.textrank import MIN_NODES
from gistmill.operators.tfidf import compute_document_weights
from gistmill.workspace import materialize

# Weights are stored as fixed-point integers with this scale, so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1 << 20


def assign_topics(
    documents: DataFrame,
    analyzer: Analyzer,
    n_topics: int,
    seed: int = 0,
    n_buckets: int | None = None,
    tolerance: float = 2e-3,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, topic`` for documents long enough to summarize, using spherical k-means on TF-IDF vectors.

    Initial centroids are chosen by hashing document IDs, and training stops when an iteration improves the objective
    by less than ``tolerance``, so the topics do not depend on partitioning. Terms are hashed into ``n_buckets``
    buckets: by default four times the vocabulary size, capped so that the centroids fit within the broadcast limit.
    Pass ``weights`` to reuse the output of ``compute_document_weights``.
    """
    n_nodes = size(
        F.filter("sentences", lambda sentence: size(analyzer.terms(sentence)) > 0)
    )
    eligible_ids = (
        with_sentences(repartition_small_input(documents))
        .filter(n_nodes >= MIN_NODES)
        .select("doc_id")
    )
    weights = (
        materialize(compute_document_weights(documents, analyzer))
        if weights is None
        else weights
    )
    if n_buckets is None:
        max_buckets = get_configured_limit(
            documents.sparkSession, BROADCAST_BYTE_LIMIT
        ) // (8 * n_topics)
        n_buckets = max(
            1, min(4 * weights.select("word").distinct().count(), max_buckets)
        )
    bucket = pmod(xxhash64("word"), n_buckets)
    weight = ceil(col("weight") * _FIXED_POINT_SCALE)
    entry = struct(bucket.alias("slot"), weight.alias("weight"))
    vectors = weights.groupBy("doc_id").agg(
        sort_array(collect_list(entry)).alias("cells")
    )
    vectors = materialize(vectors.join(eligible_ids, "doc_id"))

    distinct_vectors = vectors.groupBy("cells").agg(
        F.min(xxhash64("doc_id", lit(seed))).alias("draw")
    )
    centroids = np.zeros((n_topics, n_buckets))
    objective = 0.0
    for centroid, seed_row in zip(
        centroids, distinct_vectors.orderBy("draw").take(n_topics)
    ):
        centroid += sum_by(*np.transpose(seed_row.cells), n_buckets)
    while True:
        assignments = vectors.withColumn("topic", _nearest_centroid(centroids))
        sums = (
            assignments.select("topic", inline("cells"))
            .groupBy("topic", "slot")
            .sum("weight")
            .toArrow()
        )
        topics, buckets, totals = (column.to_numpy() for column in sums.columns)
        centroids = np.zeros((n_topics, n_buckets))
        centroids[topics, buckets] = totals
        prev_objective = objective
        objective = np.linalg.norm(centroids, axis=1).sum()
        if objective <= prev_objective * (1 + tolerance):
            return assignments.select("doc_id", "topic")


def compute_topic_similarity(weights: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each document's unit-norm ``weights`` and its topic's summed weights.

    Returns ``doc_id, topic, closeness``.
    """
    term_weights = weights.select("doc_id", "word", "weight").join(topics, "doc_id")
    with_sums = with_group_totals(
        term_weights, ["topic", "word"], ["doc_id"], topic_weight=F.sum("weight")
    )
    dot_product = F.sum(col("weight") * col("topic_weight"))
    dot_products = materialize(
        with_sums.groupBy("doc_id", "topic").agg(dot_product.alias("dot"))
    )
    # The dot products of a topic's documents with their vector sum add up to the squared norm of that sum.
    norms = dot_products.groupBy("topic").agg(sqrt(F.sum("dot")).alias("length"))
    cosine = least(col("dot") / col("length"), lit(1.0))
    return join_lookup(dot_products, norms, ["topic"], ["doc_id"]).select(
        "doc_id", "topic", cosine.alias("closeness")
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    unit_centroids = (
        centroids * safe_divide(1.0, np.linalg.norm(centroids, axis=1))[:, None]
    )

    def find_nearest(buckets: pa.Array, weights: pa.Array) -> pa.Array:
        row_indexes = parent_row_indexes(lengths(buckets))
        bucket_ids = flat(buckets)
        values = flat(weights)
        cosines = [
            sum_by(row_indexes, centroid[bucket_ids] * values, len(buckets))
            for centroid in unit_centroids
        ]
        return pa.array(np.argmax(cosines, axis=0), pa.int32())

    return batch_function(find_nearest, IntegerType())("cells.slot", "cells.weight")
