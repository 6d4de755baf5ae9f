"""Variants of ``textrank.summarize``. Each preserves its input columns unless it lists its output columns."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    lit,
    octet_length,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType

from gistmill.functions import sentence_graph
from gistmill.functions.arrays import let, elements_at
from gistmill.functions.batches import batch_function, row_offsets
from gistmill.functions.boundaries import plain_sentences
from gistmill.functions.ranking import (
    SEPARATOR,
    join_sentences,
    round_score,
    summary_size,
    top_positions,
)
from gistmill.functions.text import Analyzer, tokens
from gistmill.operators.documents import (
    Splitter,
    explode_sentences,
    split_documents,
    with_sentences,
)
from gistmill.operators.sentence_tables import (
    assemble_summary,
    is_long_document,
    find_long_documents,
    rank_sentences,
)
from gistmill.operators.skew import colocate
from gistmill.operators.textrank import (
    MIN_NODES,
    build_document_graphs,
    summarize,
    with_graphs,
    with_summaries,
)
from gistmill.operators.tfidf import (
    compute_corpus_weights,
    build_word_window,
    compute_sentence_term_frequencies,
    compute_sentence_weights,
)
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings
from gistmill.workspace import materialize, materialize_as_parquet


def summarize_any_length(
    documents: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
    splitter: Splitter = plain_sentences,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Compute the same summaries as ``textrank.summarize``, including for documents too large for a single task.

    A length filter finds those documents, at the cost of an extra scan but no shuffle, and their sentences are ranked
    with distributed joins. The scan reads ``drawn_from`` if provided: a cheaper table with at least the same texts.
    Replaces ``text`` with ``n_sentences``, ``n_nodes`` and ``summary``.
    """
    is_long = is_long_document(documents.sparkSession, "text")
    passthrough_cols = documents.drop("text").columns
    short_doc_summaries = summarize(
        documents.filter(~is_long), analyzer, settings, keys, splitter
    )
    short_doc_summaries = short_doc_summaries.select(
        *passthrough_cols, size("sentences").alias("n_sentences"), "n_nodes", "summary"
    )
    if (documents if drawn_from is None else drawn_from).filter(is_long).isEmpty():
        return short_doc_summaries
    long_docs = materialize_as_parquet(documents.filter(is_long))
    sentences = explode_sentences(
        with_sentences(long_docs, splitter), [*keys, *analyzer.context]
    ).drop("n_sentences")
    long_doc_keys = find_long_documents(long_docs, keys, "text")
    ranked = rank_sentences(
        materialize(sentences), analyzer, settings, keys, ["sent_pos"], long_doc_keys
    )
    count_aggs = [
        F.max(name).cast("int").alias(name) for name in ("n_sentences", "n_nodes")
    ]
    long_doc_summaries = (
        ranked.filter("chosen")
        .groupBy(*keys)
        .agg(*count_aggs, assemble_summary().alias("summary"))
    )
    return short_doc_summaries.unionByName(
        long_docs.select(passthrough_cols).join(long_doc_summaries, list(keys))
    )


def summarize_by_subject(
    documents: DataFrame,
    subject_col: str,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Bias the ranking toward sentences that share terms with ``subject_col``. ``focused`` is true if any do."""

    def count_shared_terms(subject_terms: Column) -> Column:
        return transform(
            "sentences",
            lambda sentence: size(
                array_intersect(analyzer.tokens(sentence), subject_terms)
            ),
        )

    graphs = build_document_graphs(documents, analyzer, keys)
    graphs = graphs.withColumn(
        "preference", let(analyzer.distinct_terms(subject_col), count_shared_terms)
    )
    summaries = with_summaries(
        graphs, sentence_graph.ranks("graph", settings, col("preference"))
    )
    return summaries.withColumn("focused", array_max("preference") > 0)


def summarize_with_corpus_idf(
    documents: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Summarize with corpus-level IDF, so terms common across documents contribute little to sentence similarity."""
    split_docs = split_documents(documents, keys)
    weights = compute_corpus_weights(
        compute_sentence_term_frequencies(split_docs, analyzer, keys),
        documents.count(),
        keys,
    )
    return with_summaries(
        with_graphs(split_docs, weights, keys), sentence_graph.ranks("graph", settings)
    )


def summarize_by_centroid(
    documents: DataFrame, analyzer: Analyzer, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Select the top sentences by cosine similarity to the document centroid; ``best_score`` is the maximum."""
    split_docs = split_documents(documents, keys)
    weight = col("tf_idf")
    nodes = (
        compute_sentence_weights(split_docs, analyzer, keys)
        .withColumn("centroid", F.sum(weight).over(build_word_window(keys)))
        .groupBy(*keys, "sent_pos")
        .agg(
            F.sum(weight * col("centroid")).alias("dot"),
            F.sum(weight * weight).alias("squared_length"),
        )
    )
    # The centroid is the sum of the sentence vectors, so its squared norm is the sum of their dot products with it.
    score = col("dot") / sqrt(
        col("squared_length") * F.sum("dot").over(Window.partitionBy(*keys))
    )
    rankings = (
        nodes.withColumn("score", score)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_nodes"),
            F.max("score").alias("best_score"),
            sort_array(collect_list(struct(-round_score("score"), "sent_pos"))).alias(
                "ranking"
            ),
        )
        .filter(col("n_nodes") >= MIN_NODES)
    )
    chosen_positions = top_positions(col("ranking"), summary_size(col("n_nodes")))
    return split_docs.join(rankings.hint("merge"), list(keys)).withColumn(
        "summary", join_sentences("sentences", chosen_positions)
    )


def summarize_recursively(
    documents: DataFrame,
    analyzer: Analyzer,
    max_sentences: int = 3,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Re-summarize each summary until at most ``max_sentences`` remain. Returns ``keys, n_rounds, summary``.

    Each round roughly halves the remaining text, so the total cost is about two passes over the input.
    """
    if max_sentences < 3:
        raise ValueError(
            "A summary of three sentences keeps all three, so it cannot be boiled down further."
        )

    def summarize_once(split_docs: DataFrame) -> DataFrame:
        graphs = with_graphs(
            split_docs, compute_sentence_weights(split_docs, analyzer, keys), keys
        )
        summaries = with_summaries(graphs, sentence_graph.ranks("graph", settings))
        return materialize_as_parquet(
            summaries.select(
                *keys, elements_at(col("sentences"), col("chosen")).alias("sentences")
            )
        )

    is_within_limit = size("sentences") <= max_sentences
    rounds = [summarize_once(split_documents(documents.select(*keys, "text"), keys))]
    max_remaining = rounds[0].agg(F.max(size("sentences"))).first()[0] or 0
    while max_remaining > max_sentences:
        rounds.append(
            summarize_once(colocate(rounds[-1].filter(~is_within_limit), keys))
        )
        max_remaining = math.ceil(max_remaining / 2) + 1
    finished_dfs = [
        df.filter(is_within_limit).withColumn("n_rounds", lit(n_rounds))
        for n_rounds, df in enumerate(rounds, 1)
    ]
    summary = array_join("sentences", SEPARATOR).alias("summary")
    return reduce(DataFrame.union, finished_dfs).select(*keys, "n_rounds", summary)


def compute_story_sizes(articles: DataFrame) -> DataFrame:
    """Return the article count (``n_articles``) and total text size (``n_bytes``) for each ``story_id``."""
    n_bytes = F.sum(octet_length("text"))
    return articles.groupBy("story_id").agg(
        count("*").alias("n_articles"), n_bytes.alias("n_bytes")
    )


def summarize_stories(
    articles: DataFrame,
    analyzer: Analyzer,
    n_sentences: int = 5,
    settings: RankSettings = DEFAULT_SETTINGS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build one multi-document summary per ``story_id``. Returns ``story_id, n_articles, n_nodes, summary``.

    A story's sentences are ordered by ``published_at`` (nulls last), ``doc_id`` and position. Sentences repeated
    across articles are deduplicated, keeping the first occurrence.

    Story sizes are computed in one pass to count articles, find long stories and size the tasks. Provide ``sizes``
    to skip that pass when the ``compute_story_sizes`` result for these articles is available more cheaply.
    """
    story_keys = ["story_id"]
    articles = articles.filter(col("story_id").isNotNull())
    sizes = materialize(compute_story_sizes(articles) if sizes is None else sizes)
    long_story_keys = find_long_documents(sizes, story_keys, length="n_bytes")
    text_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    sort_key = struct(
        col("published_at").isNull().alias("undated"),
        "published_at",
        "doc_id",
        "sent_pos",
    )
    distinct_sentences = (
        explode_sentences(
            with_sentences(articles), ["story_id", "published_at", "doc_id"]
        )
        .groupBy("story_id", "sentence")
        .agg(F.min(sort_key).alias("first_place"))
    )
    ranked = rank_sentences(
        distinct_sentences,
        analyzer,
        settings,
        story_keys,
        ["first_place"],
        long_story_keys,
        text_bytes,
    )
    summaries = (
        ranked.filter((col("n_nodes") >= MIN_NODES) & (col("rank_pos") <= n_sentences))
        .groupBy("story_id")
        .agg(F.max("n_nodes").alias("n_nodes"), assemble_summary().alias("summary"))
    )
    return summaries.join(sizes, story_keys).select(
        "story_id", "n_articles", col("n_nodes").cast("int"), "summary"
    )


def select_within_word_budget(summaries: DataFrame, max_words: int) -> DataFrame:
    """Reselect sentences greedily in rank order, adding each one that keeps the total within ``max_words``.

    Replaces ``chosen`` and ``summary`` (null if no sentence fits), and adds ``n_words``.
    """

    def append_if_within_budget(acc: Column, node: Column) -> Column:
        total_words = acc["n_words"] + node["n_words"]
        updated_acc = struct(
            array_append(acc["chosen"], node["sent_pos"]).alias("chosen"),
            total_words.alias("n_words"),
        )
        return when(total_words <= max_words, updated_acc).otherwise(acc)

    def attach_word_count(position: Column) -> Column:
        return struct(
            position.alias("sent_pos"),
            size(tokens(col("sentences")[position])).alias("n_words"),
        )

    initial_acc = struct(
        array().cast("array<int>").alias("chosen"), lit(0).alias("n_words")
    )
    return (
        summaries.withColumn(
            "taken",
            aggregate(
                transform("ranking.sent_pos", attach_word_count),
                initial_acc,
                append_if_within_budget,
            ),
        )
        .withColumns(
            {"chosen": sort_array("taken.chosen"), "n_words": col("taken.n_words")}
        )
        .withColumn(
            "summary", when(size("chosen") > 0, join_sentences("sentences", "chosen"))
        )
        .drop("taken")
    )


def select_non_redundant(summaries: DataFrame, max_similarity: float) -> DataFrame:
    """Reselect sentences in rank order, skipping any whose similarity to a selected one reaches ``max_similarity``.

    Replaces ``chosen`` and ``summary``, and adds ``n_skipped``. Each selection depends on the previous ones, so this
    runs per document. Similarity is computed only between selected sentences and those that share a term with them.
    """

    def select_novel_positions(
        graphs: pa.Array, rankings: pa.Array, limits: pa.Array
    ) -> pa.Array:
        batch = sentence_graph.GraphBatch(graphs)
        is_redundant = np.zeros(len(batch.document), dtype=bool)
        result = []
        for offset, ranking, limit in zip(
            row_offsets(batch.sizes), rankings.to_pylist(), limits.to_pylist()
        ):
            chosen_positions = []
            for position in ranking:
                if (
                    len(chosen_positions) < limit
                    and not is_redundant[offset + position]
                ):
                    chosen_positions.append(position)
                    is_redundant[batch.close_to(offset + position, max_similarity)] = (
                        True
                    )
            result.append(chosen_positions)
        return pa.array(result, pa.list_(pa.int32()))

    ranking = col("ranking.sent_pos")
    limit = summary_size(col("n_nodes"))
    novel_positions = batch_function(select_novel_positions, ArrayType(IntegerType()))(
        "graph", ranking, limit
    )
    n_considered = when(
        size("novel") == limit, array_position(ranking, element_at("novel", -1))
    )
    return (
        summaries.withColumn("novel", novel_positions)
        .withColumn(
            "n_skipped",
            (n_considered.otherwise(col("n_nodes")) - size("novel")).cast("int"),
        )
        .withColumn("chosen", sort_array("novel"))
        .withColumn("summary", join_sentences("sentences", "chosen"))
        .drop("novel")
    )


def with_greedy_cover(
    summaries: DataFrame, target: str, analyzer: Analyzer
) -> DataFrame:
    """Compute a greedy set cover of the terms in column ``target``, using no more sentences than the summary has.

    Adds ``wanted`` (target terms), ``cover`` (sentence positions in selection order) and ``uncovered`` (terms left).
    """

    def build_candidate(position: Column, terms: Column) -> Column:
        return struct(position.alias("sent_pos"), terms.alias("terms"))

    def build_state(cover: Column, uncovered: Column, candidates: Column) -> Column:
        non_empty = F.filter(candidates, lambda entry: size(entry.terms) > 0)
        return struct(
            cover.alias("cover"),
            uncovered.alias("uncovered"),
            non_empty.alias("offers"),
        )

    def select_best_candidate(acc: Column, _: Column) -> Column:
        def update_state(best: Column) -> Column:
            remaining = transform(
                candidates,
                lambda entry: entry.withField(
                    "terms", array_except(entry.terms, best.terms)
                ),
            )
            uncovered = array_except(acc.uncovered, best.terms)
            return build_state(
                array_append(acc.cover, best.sent_pos), uncovered, remaining
            )

        candidates = acc.offers
        top_ranked = array_min(
            transform(
                candidates,
                lambda entry: struct(-size(entry.terms), entry.alias("offer")),
            )
        )
        return when(
            size(candidates) > 0, let(top_ranked.offer, update_state)
        ).otherwise(acc)

    def compute_cover(target_terms: Column) -> Column:
        candidates = transform(
            "sentences",
            lambda text, i: build_candidate(
                i, array_intersect(target_terms, analyzer.tokens(text))
            ),
        )
        iterations = F.slice("chosen", 1, size(target_terms))
        return aggregate(
            iterations,
            build_state(array().cast("array<int>"), target_terms, candidates),
            select_best_candidate,
        )

    return (
        summaries.withColumn("wanted", analyzer.distinct_terms(target))
        .withColumn("picks", let(col("wanted"), compute_cover))
        .select("*", "picks.cover", "picks.uncovered")
        .drop("picks")
    )
