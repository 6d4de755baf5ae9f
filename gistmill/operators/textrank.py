"""TextRank sentence ranking and summarization for documents stored one per row.

The job needs one scan and one shuffle. Spark counts and weights terms with grouped aggregations, then packs each
document's weights into the same row as its text, where the rank iterations run. Time and memory per document are
linear in the size of its input row. For very large rows see ``summarizers.summarize_any_length``; for documents
that span multiple rows see ``sentence_tables``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    dense_rank,
    inline,
    size,
    struct,
    transform,
)

from gistmill.functions import sentence_graph
from gistmill.functions.boundaries import plain_sentences
from gistmill.functions.ranking import (
    SEPARATOR,
    best_first,
    join_sentences,
    summary_size,
    top_positions,
)
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import Splitter, split_documents
from gistmill.operators.tfidf import compute_sentence_weights
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings

# A node is a sentence with at least one term. A document with fewer nodes than this gets no summary.
MIN_NODES = 2


def pack_weights(weights: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Return one row per document that has terms, with ``keys``, ``n_nodes`` and the sparse weight matrix ``graph``."""
    indexed_df = weights.withColumn(
        "term_no", dense_rank().over(Window.partitionBy(*keys).orderBy("word")) - 1
    )
    # A single aggregation collects all three arrays from the same rows in the same order, so they stay aligned.
    graph = struct(
        F.max("n_sentences").alias("n_sentences"),
        collect_list("sent_pos").alias("sent_pos"),
        collect_list("term_no").alias("term_no"),
        collect_list("tf_idf").alias("weight"),
    )
    graphs = indexed_df.groupBy(*keys).agg(graph.alias("graph"))
    return graphs.withColumn("n_nodes", size(array_distinct("graph.sent_pos")))


def with_graphs(
    documents: DataFrame, weights: DataFrame, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Add ``graph`` and ``n_nodes`` to split documents, and drop those too short to summarize."""
    graphs = pack_weights(weights, keys).filter(col("n_nodes") >= MIN_NODES)
    # Both sides are already partitioned by document, so a broadcast join would only add data transfer.
    return documents.join(graphs.hint("merge"), list(keys))


def build_document_graphs(
    documents: DataFrame,
    analyzer: Analyzer,
    keys: Sequence[str] = DOC_KEY,
    splitter: Splitter = plain_sentences,
) -> DataFrame:
    """Derive ``sentences``, ``graph`` and ``n_nodes`` from ``text`` for every document that can be summarized."""
    split_df = split_documents(documents, keys, splitter)
    return with_graphs(
        split_df, compute_sentence_weights(split_df, analyzer, keys), keys
    )


def with_summaries(
    documents: DataFrame, scores: Column, separator: str = SEPARATOR
) -> DataFrame:
    """Select each document's top sentences by ``scores``, an array aligned with ``sentences``.

    Adds ``ranking`` (all nodes as ``sent_pos, score``, by descending score), ``chosen`` (positions, in text order) and
    ``summary``.
    """
    return (
        documents.withColumn("scores", scores)
        .withColumn("ranking", best_first(col("scores")))
        .withColumn(
            "chosen", top_positions(col("ranking"), summary_size(size("ranking")))
        )
        .withColumn("summary", join_sentences("sentences", "chosen", separator))
    )


def summarize(
    documents: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
    splitter: Splitter = plain_sentences,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Summarize the ``text`` of every document by extracting its most central sentences.

    ``keys`` must uniquely identify a row. The result has all input columns plus those added by
    ``build_document_graphs`` and ``with_summaries``. Documents with fewer than two sentences with terms are dropped.
    """
    graphs = build_document_graphs(documents, analyzer, keys, splitter)
    return with_summaries(graphs, sentence_graph.ranks("graph", settings), separator)


def explode_ranked_sentences(
    summaries: DataFrame, columns: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Return one row per node with ``columns, sent_pos, sentence, rank, rank_pos, chosen``. ``rank_pos`` is 1-based."""
    nodes = transform(
        "ranking",
        lambda node, index: struct(
            node["sent_pos"].alias("sent_pos"),
            col("sentences")[node["sent_pos"]].alias("sentence"),
            node["score"].alias("rank"),
            (index + 1).alias("rank_pos"),
            (index < summary_size(col("n_nodes"))).alias("chosen"),
        ),
    )
    return summaries.select(*columns, inline(nodes))
