"""Term frequencies and TF-IDF weights in long format, with one row per sentence and term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from gistmill.functions.arrays import array_sum
from gistmill.functions.scores import smoothed_idf
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import explode_sentences
from gistmill.operators.skew import (
    colocate,
    repartition_by_keys,
    join_lookup,
    estimate_task_count,
)
from gistmill.settings import DOC_KEY
from gistmill.workspace import materialize_as_parquet


def explode_terms(
    df: DataFrame, analyzer: Analyzer, text_col: str = "sentence"
) -> DataFrame:
    """Replace ``text_col`` with ``word``, producing one row per term occurrence."""
    words = df.withColumn("word", explode(analyzer.tokens(text_col)))
    return words.filter(analyzer.is_term("word")).drop(text_col, *analyzer.context)


def compute_term_frequencies(
    df: DataFrame, analyzer: Analyzer, text_col: str = "sentence"
) -> DataFrame:
    """Replace ``text_col`` with ``word`` and its count ``tf``. The other columns must uniquely identify the row."""
    occurrences = explode_terms(df, analyzer, text_col)
    return occurrences.groupBy(occurrences.columns).agg(count("*").alias("tf"))


def with_tfidf(frequencies: DataFrame, n_texts_col: str = "n_sentences") -> DataFrame:
    """Add ``idf`` and ``tf_idf``, computed from ``tf``, ``df`` and the total number of texts in ``n_texts_col``."""
    idf = smoothed_idf(col(n_texts_col), col("df"))
    return frequencies.withColumn("idf", idf).withColumn(
        "tf_idf", col("tf") * col("idf")
    )


def build_word_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window over the rows with the same document and word.

    Using a range frame instead of partitioning by word lets it share a pass with the window that indexes the words.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy("word")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )


def compute_term_weights(
    frequencies: DataFrame, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Compute TF-IDF weights for each sentence's terms, with IDF taken over the sentences of the same document."""
    return with_tfidf(
        frequencies.withColumn("df", count("*").over(build_word_window(keys)))
    )


def compute_sentence_term_frequencies(
    documents: DataFrame, analyzer: Analyzer, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Apply ``compute_term_frequencies`` to the sentences of split documents."""
    return compute_term_frequencies(
        explode_sentences(documents, [*keys, *analyzer.context]), analyzer
    )


def compute_sentence_weights(
    documents: DataFrame, analyzer: Analyzer, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Compute TF-IDF weights for split documents as ``keys, n_sentences, sent_pos, word, tf, df, idf, tf_idf``."""
    return compute_term_weights(
        compute_sentence_term_frequencies(documents, analyzer, keys), keys
    )


def compute_corpus_weights(
    frequencies: DataFrame, n_documents: int, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Compute TF-IDF weights with corpus-level IDF, where ``df`` is the number of documents containing the term.

    The result is partitioned by document, with a task count estimated from the source files of ``frequencies``.
    """
    vocabulary = (
        frequencies.groupBy(*keys, "word")
        .agg(count("*").alias("n_rows"))
        .groupBy("word")
        .agg(count("*").alias("df"), F.sum("n_rows").alias("n_rows"))
    )
    n_tasks = estimate_task_count(frequencies)
    joined_df = join_lookup(
        frequencies,
        vocabulary,
        ["word"],
        spread_by=keys,
        demand="n_rows",
        n_tasks=n_tasks,
    )
    # The join shuffles by word if the vocabulary is too large to broadcast. Spark skips this repartition if the rows
    # are still partitioned by document.
    joined_df = repartition_by_keys(joined_df.drop("n_rows"), keys, n_tasks)
    return with_tfidf(
        joined_df.withColumn("n_documents", lit(n_documents).cast("bigint")),
        "n_documents",
    )


def compute_document_weights(
    documents: DataFrame, analyzer: Analyzer, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Return one L2-normalized ``compute_corpus_weights`` vector per document, as ``keys, word, df, weight``."""
    frequencies = materialize_as_parquet(
        compute_term_frequencies(
            colocate(documents.select(*keys, "text"), keys), analyzer, "text"
        )
    )
    weights = compute_corpus_weights(frequencies, documents.count(), keys)
    return with_normalized_weights(weights, keys).select(*keys, "word", "df", "weight")


def with_normalized_weights(
    weights: DataFrame, vector_keys: Sequence[str]
) -> DataFrame:
    """Replace ``tf``, ``idf`` and ``tf_idf`` with L2-normalized ``weight``, so dot products are cosine similarities."""
    squared_norm = F.sum(col("tf_idf") * col("tf_idf")).over(
        Window.partitionBy(*vector_keys)
    )
    return weights.withColumn("weight", col("tf_idf") / sqrt(squared_norm)).drop(
        "tf", "idf", "tf_idf"
    )


def build_sparse_vectors(weights: DataFrame, vector_keys: Sequence[str]) -> DataFrame:
    """Return one row per vector, with its ``words`` in code point order, their ``weights`` and its L2 ``norm``."""
    vectors = weights.groupBy(*vector_keys).agg(
        sort_array(collect_list(struct("word", "tf_idf"))).alias("cells")
    )
    return vectors.select(
        *vector_keys,
        col("cells.word").alias("words"),
        col("cells.tf_idf").alias("weights"),
        sqrt(
            array_sum(transform("cells.tf_idf", lambda weight: weight * weight))
        ).alias("norm"),
    )


def build_wide_matrix(
    weights: DataFrame, vector_keys: Sequence[str], vocabulary: Sequence[str]
) -> DataFrame:
    """Pivot to one row per vector and one column per word of ``vocabulary``, with 0 where the word is absent."""
    word_aggs = [
        F.sum(when(col("word") == word, col("tf_idf")).otherwise(0.0)).alias(word)
        for word in vocabulary
    ]
    return weights.groupBy(*vector_keys).agg(*word_aggs)
