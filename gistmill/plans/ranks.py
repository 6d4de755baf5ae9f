"""Queries that rank the sentences or terms of each document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from gistmill.functions.arrays import array_sum
from gistmill.functions.latent import lsa_scores
from gistmill.functions.ranking import best_first, summary_size, top_positions
from gistmill.functions.sentence_graph import rank_history
from gistmill.operators import lexrank
from gistmill.operators.documents import with_sentence_ids
from gistmill.operators.keywords import extract_keywords
from gistmill.operators.sentence_tables import collect_ordered, rank_feed
from gistmill.operators.textrank import (
    build_document_graphs,
    explode_ranked_sentences,
    summarize,
)
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources.corpus import Corpus


def sentence_ranks(
    spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the TextRank score, per-article rank position and selection flag of every sentence that has terms."""
    corpus = Corpus(spark, data_dir)
    return explode_ranked_sentences(
        summarize(corpus.articles(), corpus.analyzer, settings)
    )


def top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence position, score and rank position of each article's summary sentences."""
    return (
        sentence_ranks(spark, data_dir)
        .filter("chosen")
        .select("doc_id", "sent_pos", "rank", "rank_pos")
    )


def selected_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences selected for each article's summary, with their corpus-wide IDs."""
    return with_sentence_ids(sentence_ranks(spark, data_dir).filter("chosen")).select(
        "doc_id", "sent_id", "sentence"
    )


def choose_given_sentences(
    spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary sentence IDs of each pre-split report, highest ranked first."""
    corpus = Corpus(spark, data_dir)
    selected = rank_feed(
        corpus.table("live_sentences"), corpus.analyzer, settings
    ).filter("chosen")
    return selected.groupBy("doc_id", col("n_nodes").cast("int").alias("n_nodes")).agg(
        collect_ordered("sent_id", ["rank_pos"]).alias("predicted_sent_ids")
    )


def threshold_ranks(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.1
) -> DataFrame:
    """Compute each sentence's LexRank score and degree on the unweighted graph thresholded at ``min_similarity``."""
    corpus = Corpus(spark, data_dir)
    return lexrank.threshold_ranks(corpus.articles(), corpus.analyzer, min_similarity)


def keyword_ranks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Extract the top ``count`` keywords per article, ranked by centrality in the term co-occurrence graph."""
    corpus = Corpus(spark, data_dir)
    return extract_keywords(corpus.articles(), corpus.analyzer, count)


def latent_sentence_scores(
    spark: SparkSession, data_dir: str, min_strength: float = 0.499999
) -> DataFrame:
    """Score sentences by their weight in the article's top LSA components. Scores below 0.0001 are set to 0."""
    corpus = Corpus(spark, data_dir)
    scores = (
        build_document_graphs(corpus.articles(), corpus.analyzer)
        .withColumn("themes", lsa_scores("graph", min_strength))
        .select(
            "doc_id",
            "themes.n_themes",
            posexplode("themes.scores").alias("sent_pos", "score"),
        )
        .filter(col("score").isNotNull())
    )
    score = when(col("score") < 1e-4, 0.0).otherwise(col("score"))
    return scores.select("doc_id", "sent_pos", "n_themes", score.alias("score"))


def rank_convergence_trace(
    spark: SparkSession, data_dir: str, updates: int = 30
) -> DataFrame:
    """Track convergence by reporting the max and mean rank change and the number of changed summaries per update."""
    corpus = Corpus(spark, data_dir)
    history = col("history")
    selections = col("choices")

    def compute_update_metrics(update_no: Column) -> Column:
        deltas = zip_with(
            history[update_no],
            history[update_no - 1],
            lambda after, before: F.abs(after - before),
        )
        summary_changed = selections[update_no] != selections[update_no - 1]
        return struct(
            update_no.alias("update_no"),
            deltas.alias("changes"),
            summary_changed.alias("changed"),
        )

    def select_summary_positions(ranks: Column) -> Column:
        return top_positions(best_first(ranks), summary_size(col("n_nodes")))

    return (
        build_document_graphs(corpus.articles(), corpus.analyzer)
        .withColumn(
            "history", rank_history("graph", RankSettings(iterations=updates - 1))
        )
        .withColumn("choices", transform(history, select_summary_positions))
        .select(
            "n_nodes",
            inline(transform(sequence(lit(1), lit(updates)), compute_update_metrics)),
        )
        .groupBy("update_no")
        .agg(
            F.max(array_max("changes")).alias("max_change"),
            (F.sum(array_sum(col("changes"))) / F.sum("n_nodes")).alias("mean_change"),
            count_if("changed").alias("n_changed_articles"),
        )
    )
