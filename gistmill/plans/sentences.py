"""Text preprocessing queries: document selection, sentence splitting, tokenization and term extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, posexplode, size, transform, when

from gistmill.functions.arrays import array_sum
from gistmill.functions.boundaries import news_sentences, plain_sentences
from gistmill.functions.grammar import grammar_sentences
from gistmill.functions.ranking import summary_size
from gistmill.functions.text import tokens
from gistmill.operators.documents import (
    Splitter,
    take_first_documents,
    explode_sentences,
    with_lowercase_text,
    with_sentence_ids,
    with_sentences,
)
from gistmill.operators.sentence_tables import extract_feed_sentences, nest_sentences
from gistmill.operators.skew import repartition_small_input
from gistmill.operators.textrank import MIN_NODES
from gistmill.sources.corpus import Corpus


def limit_documents(spark: SparkSession, data_dir: str, count: int = 200) -> DataFrame:
    """Return the first ``count`` articles by ID with lowercased text, as a deterministic sample for trial runs."""
    articles = Corpus(spark, data_dir).table(
        "articles", "doc_id", "headline", "title", "text"
    )
    return with_lowercase_text(take_first_documents(articles, count))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each article's text, leaving its headline and title unchanged."""
    return with_lowercase_text(
        Corpus(spark, data_dir).table("articles", "doc_id", "headline", "title", "text")
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into lowercase sentences with positions and corpus-wide IDs."""
    sentences = with_sentence_ids(
        _split_into_sentence_rows(Corpus(spark, data_dir).articles())
    )
    return sentences.select("doc_id", "sent_pos", "sent_id", "sentence")


def split_news_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into original-case sentences, handling closing quotes, missing spaces and known abbreviations."""
    corpus = Corpus(spark, data_dir)
    return _split_into_sentence_rows(
        corpus.articles(), lambda text: news_sentences(text, corpus.abbreviations)
    )


def split_sentences_by_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into sentences using English rules for lists, numbers, quotations, ellipses and abbreviations."""
    return _split_into_sentence_rows(
        Corpus(spark, data_dir).articles(), grammar_sentences
    )


def collect_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live report, with parallel arrays of sentences and sentence IDs in document order."""
    return nest_sentences(
        extract_feed_sentences(Corpus(spark, data_dir).table("live_sentences"))
    )


def sentence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences in each article, including those with no terms."""
    return with_sentences(Corpus(spark, data_dir).articles()).select(
        "doc_id", size("sentences").alias("n_sentences")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence into an ordered array of words."""
    sentences = _split_into_sentence_rows(Corpus(spark, data_dir).articles())
    return sentences.select("doc_id", "sent_pos", tokens("sentence").alias("words"))


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's tokens before and after stop word removal, preserving order and duplicates."""
    analyzer = Corpus(spark, data_dir).analyzer
    return tokenize(spark, data_dir).withColumn(
        "filtered", analyzer.without_stop_words("words")
    )


def sentence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index with one row per term occurrence: its article, sentence and term position."""
    corpus = Corpus(spark, data_dir)
    occurrences = posexplode(corpus.analyzer.terms("sentence")).alias(
        "term_pos", "word"
    )
    return _split_into_sentence_rows(corpus.articles()).select(
        "doc_id", "sent_pos", occurrences
    )


def article_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentence and term counts per article, with a status of ``ok`` or the reason it cannot be summarized."""
    corpus = Corpus(spark, data_dir)
    term_counts = transform(
        "sentences", lambda sentence: size(corpus.analyzer.terms(sentence))
    )
    article_counts = (
        with_sentences(repartition_small_input(corpus.articles()))
        .select("doc_id", term_counts.alias("term_counts"))
        .select(
            "doc_id",
            size("term_counts").alias("n_sentences"),
            size(array_remove("term_counts", 0)).alias("n_nodes"),
            array_sum(col("term_counts")).cast("bigint").alias("n_terms"),
        )
    )
    n_nodes = col("n_nodes")
    status = (
        when(col("n_sentences") == 0, "no_text")
        .when(n_nodes == 0, "no_terms")
        .when(n_nodes == 1, "one_node")
    )
    n_chosen = when(n_nodes >= MIN_NODES, summary_size(n_nodes)).otherwise(0)
    return article_counts.withColumns(
        {"n_chosen": n_chosen.cast("int"), "status": status.otherwise("ok")}
    )


def _split_into_sentence_rows(
    articles: DataFrame, splitter: Splitter = plain_sentences
) -> DataFrame:
    return explode_sentences(
        with_sentences(repartition_small_input(articles), splitter)
    ).drop("n_sentences")
