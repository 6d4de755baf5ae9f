"""Queries that summarize articles, documents and stories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from gistmill.functions.boundaries import news_sentences
from gistmill.functions.ranking import summary_size
from gistmill.functions.text import MultilingualAnalyzer, lowercase
from gistmill.jobs.monthly import MonthlySummaries
from gistmill.jobs.summary_table import SummaryTable
from gistmill.operators import summarizers
from gistmill.operators.sentence_tables import assemble_summary, rank_feed
from gistmill.operators.textrank import summarize
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources.corpus import DEFAULT_LANGUAGE, Corpus
from gistmill.sources.tables import write_table
from gistmill.workspace import new_scratch_path


def summarize_articles(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    reset_probability: float = 0.15,
    output: str | None = None,
) -> DataFrame:
    """Summarize all articles, write the summaries to a table and return that table."""
    corpus = Corpus(spark, data_dir)
    settings = RankSettings(iterations, reset_probability)
    summaries = summarizers.summarize_any_length(
        corpus.articles("headline"), corpus.analyzer, settings
    )
    return write_table(
        summaries.select("doc_id", "summary", "headline"),
        output or new_scratch_path(spark, "summaries"),
    )


def summarize_documents(
    spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize general documents, including long or repetitive ones, and report sentence and node counts."""
    corpus = Corpus(spark, data_dir)
    summaries = summarizers.summarize_any_length(
        corpus.documents(), corpus.analyzer, settings
    )
    n_chosen = summary_size(col("n_nodes")).cast("int")
    return summaries.select(
        "doc_id", "n_sentences", "n_nodes", n_chosen.alias("n_chosen"), "summary"
    )


def summarize_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each live report by concatenating its selected sentences, lowercased, in document order."""
    corpus = Corpus(spark, data_dir)
    selected_sentences = rank_feed(
        corpus.table("live_sentences"), corpus.analyzer
    ).filter("chosen")
    return selected_sentences.groupBy("doc_id").agg(
        lowercase(assemble_summary()).alias("summary")
    )


def summarize_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize and score articles by month, stopping after the first month and resuming in a second run."""
    corpus = Corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "monthly")
    articles = corpus.articles("headline", "published_at")
    MonthlySummaries(spark, output).run(articles, corpus.analyzer, stop_after=1)
    resumed_job = MonthlySummaries(spark, output)
    resumed_job.run(articles, corpus.analyzer, months_per_pass=12)
    return resumed_job.read()


def merge_article_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load article summaries into a table, merge the change feed and return the updated table."""
    corpus = Corpus(spark, data_dir)
    table = SummaryTable(
        spark, output or new_scratch_path(spark, "current"), corpus.analyzer
    )
    table.load(corpus.articles("headline"))
    table.apply(corpus.table("article_changes"))
    return table.read().select("doc_id", "summary", "headline", "change_id")


def summarize_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize with Unicode tokenization and per-language stop words. A null language defaults to English."""
    corpus = Corpus(spark, data_dir)
    articles = corpus.articles("lang").fillna({"lang": DEFAULT_LANGUAGE})
    return summarize(articles, MultilingualAnalyzer(corpus.stop_words)).select(
        "doc_id", "lang", "summary"
    )


def summarize_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display-ready summaries with the news sentence splitter, preserving case and adding no punctuation."""
    corpus = Corpus(spark, data_dir)
    splitter = partial(news_sentences, abbreviations=corpus.abbreviations)
    summaries = summarize(
        corpus.articles(), corpus.analyzer, splitter=splitter, separator=" "
    )
    return summaries.select("doc_id", size("sentences").alias("n_sentences"), "summary")


def summarize_word_budget(
    spark: SparkSession, data_dir: str, budget: int = 60
) -> DataFrame:
    """Summarize each article using the top-ranked complete sentences that fit within ``budget`` words."""
    corpus = Corpus(spark, data_dir)
    summaries = summarizers.select_within_word_budget(
        summarize(corpus.articles(), corpus.analyzer), budget
    )
    return summaries.select(
        "doc_id", size("chosen").alias("n_chosen"), "n_words", "summary"
    )


def summarize_without_repeats(
    spark: SparkSession, data_dir: str, max_similarity: float = 0.5
) -> DataFrame:
    """Summarize each article using its top-ranked sentences, skipping redundant ones."""
    corpus = Corpus(spark, data_dir)
    summaries = summarizers.select_non_redundant(
        summarize(corpus.articles(), corpus.analyzer), max_similarity
    )
    return summaries.select(
        "doc_id", size("chosen").alias("n_chosen"), "n_skipped", "summary"
    )


def summarize_toward_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each article, biasing the ranking toward sentences that share terms with its title."""
    corpus = Corpus(spark, data_dir)
    summaries = summarizers.summarize_by_subject(
        corpus.articles("title"), "title", corpus.analyzer
    )
    return summaries.select("doc_id", "focused", "summary")


def summarize_corpus_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize articles using corpus-wide IDF instead of per-article IDF."""
    corpus = Corpus(spark, data_dir)
    return summarizers.summarize_with_corpus_idf(
        corpus.articles(), corpus.analyzer
    ).select("doc_id", "summary")


def summarize_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document using the sentences closest to its TF-IDF centroid, without building a graph."""
    corpus = Corpus(spark, data_dir)
    summaries = summarizers.summarize_by_centroid(corpus.documents(), corpus.analyzer)
    return summaries.select("doc_id", "best_score", "summary")


def summarize_stories(
    spark: SparkSession, data_dir: str, n_sentences: int = 5
) -> DataFrame:
    """Build one short multi-document summary per story from all of its articles."""
    corpus = Corpus(spark, data_dir)
    return summarizers.summarize_stories(
        corpus.articles("story_id", "published_at"), corpus.analyzer, n_sentences
    )


def summarize_repeatedly(
    spark: SparkSession, data_dir: str, max_sentences: int = 3
) -> DataFrame:
    """Recursively summarize each article to reduce it to ``max_sentences`` sentences."""
    corpus = Corpus(spark, data_dir)
    return summarizers.summarize_recursively(
        corpus.articles(), corpus.analyzer, max_sentences
    )
