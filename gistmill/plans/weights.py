"""Queries for term counts, TF-IDF weights and sentence similarities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gistmill.functions.scores import smoothed_idf
from gistmill.operators import tfidf
from gistmill.operators.documents import split_documents
from gistmill.operators.graphs import add_reverse_edges
from gistmill.operators.sentence_tables import (
    extract_feed_sentences,
    compute_tfidf_weights,
)
from gistmill.operators.similarity import compute_cosine_pairs
from gistmill.sources.corpus import Corpus

SENTENCE_KEY = ("doc_id", "sent_pos")
WATCHED_WORDS = ("market", "price", "council", "water", "oil", "harvest", "zeppelin")


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each sentence."""
    return _compute_frequencies(Corpus(spark, data_dir)).drop("n_sentences")


def sentence_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences that contain each term within each article."""
    return term_rarity(spark, data_dir).select("doc_id", "word", "df")


def term_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed inverse sentence frequency of each term within each article."""
    frequencies = _compute_frequencies(Corpus(spark, data_dir))
    counts = frequencies.groupBy("doc_id", "word", "n_sentences").agg(
        count("*").alias("df")
    )
    return counts.withColumn("idf", smoothed_idf(col("n_sentences"), col("df")))


def sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each sentence's terms, using per-article IDF."""
    weights = tfidf.compute_term_weights(_compute_frequencies(Corpus(spark, data_dir)))
    return weights.drop("n_sentences").withColumn(
        "squared_tfidf", col("tf_idf") * col("tf_idf")
    )


def given_sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sentence_tfidf`` for pre-split live reports, preserving their sentence IDs."""
    corpus = Corpus(spark, data_dir)
    weights = compute_tfidf_weights(
        extract_feed_sentences(corpus.table("live_sentences")), corpus.analyzer
    )
    squared_tfidf = (col("tf_idf") * col("tf_idf")).alias("squared_tfidf")
    return weights.select(
        "doc_id", "sent_id", "word", "tf", "df", "idf", "tf_idf", squared_tfidf
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse TF-IDF vector and its L2 norm for each sentence with at least one term."""
    return tfidf.build_sparse_vectors(sentence_tfidf(spark, data_dir), SENTENCE_KEY)


def tfidf_wide_matrix(
    spark: SparkSession, data_dir: str, vocabulary: Sequence[str] = WATCHED_WORDS
) -> DataFrame:
    """Pivot TF-IDF weights to one column per ``vocabulary`` word for each sentence with at least one term."""
    return tfidf.build_wide_matrix(
        sentence_tfidf(spark, data_dir), SENTENCE_KEY, vocabulary
    )


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus-wide term statistics. Terms with the highest document frequency are stop word candidates."""
    corpus = Corpus(spark, data_dir)
    per_article = (
        _compute_frequencies(corpus)
        .groupBy("doc_id", "word")
        .agg(F.sum("tf").alias("tf"), count("*").alias("df"))
    )
    return per_article.groupBy("word").agg(
        F.sum("tf").alias("n_occurrences"),
        F.sum("df").alias("n_sentences"),
        count("*").alias("n_articles"),
        (count("*") / corpus.articles().count()).alias("article_share"),
    )


def sentence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for sentence pairs that share a term within an article, emitting both directions."""
    weights = tfidf.compute_term_weights(_compute_frequencies(Corpus(spark, data_dir)))
    return add_reverse_edges(
        compute_cosine_pairs(tfidf.with_normalized_weights(weights, SENTENCE_KEY))
    )


def _compute_frequencies(corpus: Corpus) -> DataFrame:
    return tfidf.compute_sentence_term_frequencies(
        split_documents(corpus.articles()), corpus.analyzer
    )
