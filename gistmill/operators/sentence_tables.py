"""Operators for documents stored with one ``sentence`` per row, such as live reports or a story's combined articles.

These documents are unbounded in size. Those within the group row limit are grouped into a single task and ranked like
any other document; for longer ones, terms and ranks stay distributed across the cluster throughout.
Rows that are delivered more than once are deduplicated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gistmill.functions import sentence_graph
from gistmill.functions.ranking import SEPARATOR, round_score, summary_size
from gistmill.functions.text import Analyzer
from gistmill.operators.propagation import EdgeTable, sum_by_node, propagate_ranks
from gistmill.operators.skew import (
    GROUP_ROW_LIMIT,
    HotKeys,
    colocate,
    get_configured_limit,
    join_lookup,
    with_group_totals,
    with_running_count,
)
from gistmill.operators.textrank import MIN_NODES, pack_weights
from gistmill.operators.tfidf import (
    compute_sentence_weights,
    compute_term_frequencies,
    compute_term_weights,
    with_tfidf,
    with_normalized_weights,
)
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings
from gistmill.workspace import materialize

TEXT_ORDER = ("sent_pos", "sent_id")

_BYTES_PER_TERM = 8


def extract_feed_sentences(feed: DataFrame) -> DataFrame:
    """Return ``doc_id, sent_pos, sent_id, sentence`` for a feed's non-null sentences."""
    return feed.filter(col("sentence").isNotNull()).select(
        "doc_id", *TEXT_ORDER, "sentence"
    )


def find_long_documents(
    df: DataFrame,
    keys: Sequence[str] = DOC_KEY,
    text_col: str = "sentence",
    length: str | None = None,
) -> HotKeys:
    """Find documents too large for one task. ``length`` may name a byte-length column to use instead of the text."""
    n_bytes = col(length) if length else octet_length(text_col)
    return HotKeys(df, keys, size=1 + n_bytes / _BYTES_PER_TERM)


def is_long_document(spark: SparkSession, text_col: str) -> Column:
    """Return whether a single text exceeds the limit used by ``find_long_documents``."""
    estimated_terms = 1 + coalesce(octet_length(text_col), lit(0)) / _BYTES_PER_TERM
    return estimated_terms > get_configured_limit(spark, GROUP_ROW_LIMIT)


def collect_ordered(
    value_col: str, order: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate a column's values into an array sorted by ``order``, optionally filtering rows by ``condition``."""
    entry = struct(*order, col(value_col).alias("value"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]


def assemble_summary(
    condition: Column | None = None, separator: str = SEPARATOR
) -> Column:
    """Aggregate ranked sentences into one string in text order.

    If ``condition`` is given, only matching rows are included, and the result is null if none match.
    """
    summary = array_join(
        collect_ordered("sentence", ["text_pos"], condition), separator
    )
    return summary if condition is None else when(bool_or(condition), summary)


def nest_sentences(sentences: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Return one row per document, with the parallel arrays ``sentences`` and ``sent_ids`` in text order."""
    members = sort_array(collect_set(struct(*TEXT_ORDER, "sentence")))
    nested = sentences.groupBy(*keys).agg(members.alias("members"))
    return nested.select(*keys, "members.sentence", "members.sent_id").toDF(
        *keys, "sentences", "sent_ids"
    )


def compute_tfidf_weights(
    sentences: DataFrame,
    analyzer: Analyzer,
    keys: Sequence[str] = DOC_KEY,
    node: str = "sent_id",
) -> DataFrame:
    """Return ``keys, node, n_sentences, word, tf, df, idf, tf_idf``, where ``node`` names the sentence ID column."""
    return _compute_weights(sentences, analyzer, keys, node, lambda weights: weights)


def compute_normalized_weights(
    sentences: DataFrame,
    analyzer: Analyzer,
    keys: Sequence[str] = DOC_KEY,
    node: str = "sent_id",
) -> DataFrame:
    """Return ``keys, node, n_sentences, word, df, weight``, with the weights L2-normalized per sentence."""
    return _compute_weights(
        sentences,
        analyzer,
        keys,
        node,
        lambda weights: with_normalized_weights(weights, [*keys, node]),
    )


def rank_sentences(
    sentences: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
    order: Sequence[str] = TEXT_ORDER,
    long: HotKeys | None = None,
    text_bytes: int | None = None,
) -> DataFrame:
    """Rank every sentence within its document. ``order`` must uniquely identify each sentence of a document.

    Keeps all rows and columns, and adds ``text_pos`` (0-based), ``n_sentences``, ``n_nodes``, ``rank``,
    ``rank_pos`` (1-based) and ``chosen``. A sentence without terms has a null rank, and nothing is chosen from a
    document with fewer than two ranked sentences.

    ``long`` may be precomputed by ``find_long_documents`` on a cheaper table that contains at least the same text.
    Pass the size of that text as ``text_bytes``, if known, to avoid measuring the input files.
    """
    long = long or find_long_documents(sentences, keys)
    ranked = long.route(
        sentences,
        lambda short_docs: _rank_within_tasks(
            short_docs, analyzer, settings, keys, order, text_bytes
        ),
        lambda long_docs: _rank_by_joins(long_docs, analyzer, settings, keys, order),
    )
    is_chosen = (col("n_nodes") >= MIN_NODES) & (
        col("rank_pos") <= summary_size(col("n_nodes"))
    )
    return ranked.withColumn("chosen", coalesce(is_chosen, lit(False)))


def rank_feed(
    feed: DataFrame, analyzer: Analyzer, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract a feed's sentences and rank them with ``rank_sentences``."""
    return rank_sentences(extract_feed_sentences(feed), analyzer, settings)


def _rank_within_tasks(
    sentences: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings,
    keys: Sequence[str],
    order: Sequence[str],
    text_bytes: int | None,
) -> DataFrame:
    other_cols = [name for name in sentences.columns if name not in (*keys, *order)]
    documents = (
        colocate(sentences, keys, text_bytes)
        .groupBy(*keys, *analyzer.context)
        .agg(sort_array(collect_set(struct(*order, *other_cols))).alias("members"))
        .withColumn("sentences", col("members.sentence"))
    )
    graphs = pack_weights(compute_sentence_weights(documents, analyzer, keys), keys)
    ranked = documents.join(graphs.hint("merge"), list(keys), "left").select(
        *keys,
        "members",
        size("members").alias("n_sentences"),
        coalesce("n_nodes", lit(0)).alias("n_nodes"),
        sentence_graph.ranks("graph", settings).alias("ranks"),
    )

    def build_sort_entry(member: Column, position: Column) -> Column:
        rank = get("ranks", position)
        return struct(
            rank.isNull(),
            -round_score(rank),
            position.alias("text_pos"),
            rank.alias("rank"),
            member.alias("member"),
        )

    entries_by_rank = posexplode(
        sort_array(transform("members", build_sort_entry))
    ).alias("place", "entry")
    return ranked.select(*keys, "n_sentences", "n_nodes", entries_by_rank).select(
        *keys,
        "entry.member.*",
        "entry.text_pos",
        "n_sentences",
        "n_nodes",
        "entry.rank",
        when(col("entry.rank").isNotNull(), col("place") + 1).alias("rank_pos"),
    )


def _compute_weights(
    sentences: DataFrame,
    analyzer: Analyzer,
    keys: Sequence[str],
    node: str,
    postprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute TF-IDF weights, applying ``postprocess`` within each branch so it can reuse that branch's partitioning."""

    def compute_within_tasks(short_docs: DataFrame) -> DataFrame:
        deduplicated = short_docs.repartition(*keys).distinct()
        with_counts = deduplicated.withColumn(
            "n_sentences", count("*").over(Window.partitionBy(*keys))
        )
        return postprocess(
            compute_term_weights(compute_term_frequencies(with_counts, analyzer), keys)
        )

    def compute_by_joins(long_docs: DataFrame) -> DataFrame:
        with_counts = with_group_totals(
            long_docs.distinct(), keys, [node], n_sentences=count("*")
        )
        return postprocess(_compute_weights_by_joins(with_counts, analyzer, keys, node))

    texts = sentences.select(*keys, node, "sentence", *analyzer.context)
    return find_long_documents(texts, keys).route(
        texts, compute_within_tasks, compute_by_joins
    )


def _compute_weights_by_joins(
    sentences: DataFrame, analyzer: Analyzer, keys: Sequence[str], node: str
) -> DataFrame:
    texts = sentences.select(*keys, node, "n_sentences", "sentence", *analyzer.context)
    return with_tfidf(
        with_group_totals(
            compute_term_frequencies(texts, analyzer),
            [*keys, "word"],
            [node],
            df=count("*"),
        )
    )


def _rank_by_joins(
    sentences: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    numbered = materialize(
        with_running_count(sentences.distinct(), keys, order, "node", "n_sentences")
    )
    weights = _compute_weights_by_joins(numbered, analyzer, keys, "node").drop(
        "n_sentences"
    )
    weights = materialize(with_normalized_weights(weights, [*keys, "node"]))
    nodes = weights.select(*keys, "node").distinct()
    node_counts = nodes.groupBy(*keys).agg(count("*").alias("n_nodes"))
    initial_ranks = join_lookup(nodes, node_counts, keys, ["node"]).select(
        *keys, "node", (1 / col("n_nodes")).alias("value")
    )

    ranks = propagate_ranks(
        materialize(initial_ranks),
        _build_bipartite_edges(weights, keys),
        settings,
        settings.updates,
    )
    rank_positions = with_running_count(
        ranks, keys, [round_score("value").desc(), "node"], "rank_pos", "n_nodes"
    )
    return (
        join_lookup(numbered, node_counts, keys, ["node"], "left")
        .join(
            rank_positions.select(
                *keys, "node", col("value").alias("rank"), "rank_pos"
            ),
            [*keys, "node"],
            "left",
        )
        .withColumns(
            {"text_pos": col("node") - 1, "n_nodes": coalesce("n_nodes", lit(0))}
        )
        .drop("node")
    )


def _build_bipartite_edges(weights: DataFrame, keys: Sequence[str]) -> list[EdgeTable]:
    """Build sentence-to-term and term-to-sentence edges that together propagate rank as the similarity graph would.

    This needs one edge per weight instead of one per sentence pair, but introduces self-loops. A synthetic term for
    each sentence, with a negative weight on its return edge, cancels them exactly.
    """
    shared_weights = weights.filter(col("df") > 1)
    corrections = shared_weights.groupBy(*keys, "node").agg(
        (-F.sum(col("weight") ** 2)).alias("back")
    )
    corrections = corrections.withColumns(
        {"word": concat(lit(" "), "node"), "weight": lit(1.0)}
    )
    entries = (
        shared_weights.drop("df")
        .withColumn("back", col("weight"))
        .unionByName(corrections)
    )

    term_to_sentence = EdgeTable(
        entries.drop("weight").withColumnsRenamed(
            {"word": "src", "node": "dst", "back": "weight"}
        ),
        keys,
    )
    term_totals = entries.groupBy(*keys, col("word").alias("node")).agg(
        F.sum("weight").alias("value")
    )
    total_similarity = sum_by_node(term_to_sentence.carry(term_totals), keys)
    normalized = entries.join(total_similarity, [*keys, "node"]).withColumn(
        "weight", col("weight") / col("value")
    )
    return [
        EdgeTable(normalized.withColumnsRenamed({"node": "src", "word": "dst"}), keys),
        term_to_sentence,
    ]
