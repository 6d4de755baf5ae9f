"""Queries that compute per-article quality metrics for the generated summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_if,
    floor,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from gistmill.functions import scores, sentence_graph
from gistmill.functions.ranking import best_first, join_sentences, top_positions
from gistmill.functions.text import tokens
from gistmill.operators.evaluation import (
    aggregate_editor_labels,
    score_against,
    with_recall,
)
from gistmill.operators.sentence_tables import rank_feed
from gistmill.operators.skew import top_n_per_group, join_lookup
from gistmill.operators.summarizers import summarize_any_length, with_greedy_cover
from gistmill.operators.textrank import (
    MIN_NODES,
    build_document_graphs,
    summarize,
    with_summaries,
)
from gistmill.settings import DOC_KEY, RankSettings
from gistmill.sources.corpus import Corpus
from gistmill.workspace import materialize

N_BANDS = 5


def headline_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each summary's token recall against its article's headline."""
    corpus = Corpus(spark, data_dir)
    scored = with_recall(
        summarize_any_length(corpus.articles("headline"), corpus.analyzer)
    )
    return scored.select(
        "doc_id", "n_headline_tokens", "n_shared", "recall", "long_recall"
    )


def score_against_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each summary's mean and maximum similarity to its article's human-written reference summaries."""
    corpus = Corpus(spark, data_dir)
    references = corpus.table("summary_pairs", "doc_id", "true_summary")
    articles_with_references = corpus.articles().join(
        references.select("doc_id").distinct(), "doc_id"
    )
    return score_against(
        summarize(articles_with_references, corpus.analyzer),
        references,
        corpus.analyzer,
    )


def lead_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each summary's headline recall against a lead-N baseline with the same number of sentences."""
    lead_positions = F.slice(sort_array("ranking.sent_pos"), 1, size("chosen"))
    comparison = _score_against_baseline(
        _summarize_articles(Corpus(spark, data_dir)), lead_positions
    )
    recall = col("recall")
    lead_recall = col("rival_recall")
    winner = (
        when(recall > lead_recall, "ranked")
        .when(recall < lead_recall, "lead")
        .when(recall.isNotNull(), "tie")
    )
    return comparison.select(
        "doc_id",
        recall,
        lead_recall.alias("lead_recall"),
        "n_common",
        winner.alias("winner"),
    )


def one_update_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the summary produced by a single rank update with the fully iterated summary."""
    corpus = Corpus(spark, data_dir)
    ranked = build_document_graphs(
        corpus.articles("headline"), corpus.analyzer
    ).withColumns(
        {
            "ranks": sentence_graph.ranks("graph"),
            "quick_ranks": sentence_graph.ranks("graph", RankSettings(0)),
        }
    )
    summaries = with_summaries(ranked, col("ranks"))
    return _score_against_baseline(
        summaries, top_positions(best_first(col("quick_ranks")), size("chosen"))
    ).select(
        "doc_id",
        col("rival_summary").alias("quick_summary"),
        (size("chosen") - col("n_common")).alias("n_swapped"),
        col("rival_recall").alias("quick_recall"),
        "recall",
    )


def greedy_headline_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each summary's headline term coverage against a greedy oracle extract selected using the headline."""
    corpus = Corpus(spark, data_dir)
    return with_greedy_cover(
        _summarize_articles(corpus), "headline", corpus.analyzer
    ).select(
        "doc_id",
        size("wanted").alias("n_wanted"),
        col("cover").alias("positions"),
        (size("wanted") - size("uncovered")).alias("n_covered"),
        size(array_intersect(tokens("summary"), "wanted")).alias("n_in_summary"),
    )


def editor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence selection precision and recall per live report, using only editor-labeled sentences."""
    corpus = Corpus(spark, data_dir)
    ranked = rank_feed(corpus.table("live_sentences"), corpus.analyzer).filter(
        col("n_nodes") >= MIN_NODES
    )
    counts = (
        ranked.join(aggregate_editor_labels(corpus.table("sentence_picks")), "sent_id")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_judged"),
            count_if("picked").alias("n_picked"),
            count_if("chosen").alias("n_chosen"),
            count_if(col("picked") & col("chosen")).alias("n_both"),
        )
    )
    return counts.withColumns(
        {
            "pick_precision": try_divide("n_both", "n_chosen"),
            "pick_recall": try_divide("n_both", "n_picked"),
        }
    )


def worst_summaries_per_outlet(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` summaries with the lowest headline recall per outlet, for review."""
    worst = top_n_per_group(
        _summarize_scorable_articles(Corpus(spark, data_dir), "outlet"),
        ["outlet"],
        ["recall", "doc_id"],
        count,
    )
    return worst.select("outlet", "place", "doc_id", "recall", "headline", "summary")


def review_sample(
    spark: SparkSession, data_dir: str, per_band: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of summaries, stratified by five equal-width recall bands.

    The sample is deterministic for a given ``seed``. Only IDs, bands and recall scores are materialized for
    sampling; summaries are then recomputed for the few sampled articles.
    """
    corpus = Corpus(spark, data_dir)
    band = least(
        floor(N_BANDS * col("n_shared") / col("n_headline_tokens")), lit(N_BANDS - 1)
    )
    banded = materialize(
        _summarize_scorable_articles(corpus).select(
            "doc_id", band.cast("int").alias("band"), "recall"
        )
    )
    sampled = top_n_per_group(
        banded, ["band"], [xxhash64("doc_id", lit(seed)), "doc_id"], per_band
    )
    band_sizes = banded.groupBy("band").agg(F.count("*").alias("band_size"))
    articles = join_lookup(
        corpus.articles(), sampled.join(band_sizes, "band"), DOC_KEY, DOC_KEY
    )
    return summarize(articles, corpus.analyzer).select(
        "doc_id", "band", "band_size", "recall", "summary"
    )


def _summarize_articles(corpus: Corpus) -> DataFrame:
    return summarize(corpus.articles("headline"), corpus.analyzer)


def _summarize_scorable_articles(corpus: Corpus, *columns: str) -> DataFrame:
    """Summarize and score articles, first filtering out those whose headline has no recall tokens."""
    articles = corpus.articles("headline", *columns).filter(
        size(scores.recall_tokens("headline")) > 0
    )
    return with_recall(summarize(articles, corpus.analyzer))


def _score_against_baseline(
    summaries: DataFrame, baseline_positions: Column
) -> DataFrame:
    """Score each summary and a baseline summary built from the sentences at ``baseline_positions``."""
    return (
        summaries.withColumn("rival", baseline_positions)
        .withColumn("rival_summary", join_sentences("sentences", "rival"))
        .withColumns(
            {
                "recall": scores.headline_recall("summary", "headline"),
                "rival_recall": scores.headline_recall("rival_summary", "headline"),
                "n_common": size(array_intersect("chosen", "rival")),
            }
        )
    )
