"""Evaluate summaries against headlines, reference summaries and human judgements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bool_or,
    col,
    count,
    length,
    octet_length,
    size,
    try_divide,
)

from gistmill.functions.scores import recall_tokens, text_similarity
from gistmill.functions.text import Analyzer
from gistmill.operators.skew import HotKeys

LOWEST_RATING, HIGHEST_RATING = 1, 5


def with_recall(summaries: DataFrame) -> DataFrame:
    """Score ``summary`` against ``headline``, adding ``n_headline_tokens``, ``n_shared``, ``recall``, ``long_recall``.

    ``recall`` is defined as in ``functions.scores.headline_recall``. ``long_recall`` counts only shared tokens longer
    than three characters.
    """
    n_long_tokens = size(F.filter("shared_tokens", lambda token: length(token) > 3))
    return (
        summaries.withColumn("headline_tokens", recall_tokens("headline"))
        .withColumn(
            "shared_tokens",
            array_intersect(recall_tokens("summary"), "headline_tokens"),
        )
        .withColumns(
            {
                "n_headline_tokens": size("headline_tokens"),
                "n_shared": size("shared_tokens"),
            }
        )
        .withColumns(
            {
                "recall": try_divide("n_shared", "n_headline_tokens"),
                "long_recall": try_divide(n_long_tokens, "n_headline_tokens"),
            }
        )
        .drop("headline_tokens", "shared_tokens")
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate by ``pair_id``, since the feed may deliver a row more than once.

    Batch jobs apply this after scoring, so that only scores are shuffled and not the texts.
    """
    return pairs.dropDuplicates(["pair_id"])


def with_pair_similarity(pairs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add ``similarity``, the TF-IDF cosine similarity of ``predicted_summary`` and ``true_summary``."""
    return pairs.withColumn(
        "similarity", text_similarity("predicted_summary", "true_summary", analyzer)
    )


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's mean score as ``pair_id, rating``, ignoring scores outside the rating scale."""
    valid_ratings = ratings.filter(col("score").between(LOWEST_RATING, HIGHEST_RATING))
    return valid_ratings.groupBy("pair_id").agg(avg("score").alias("rating"))


def aggregate_editor_labels(labels: DataFrame) -> DataFrame:
    """Return ``sent_id, picked`` for each labelled sentence, where ``picked`` is true if any editor selected it."""
    return (
        labels.filter(col("picked").isNotNull())
        .groupBy("sent_id")
        .agg(bool_or("picked").alias("picked"))
    )


def score_against(
    summaries: DataFrame, references: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Score each ``doc_id, summary`` against every distinct ``doc_id, true_summary`` of the same document."""
    references = references.select("doc_id", "true_summary").dropna()
    hot_keys = HotKeys(references, ["doc_id"], size=octet_length("true_summary"))
    matched = hot_keys.join(
        references.distinct(),
        summaries.select("doc_id", "summary"),
        spread_by=["true_summary"],
    )
    scored = matched.select(
        "doc_id",
        text_similarity("summary", "true_summary", analyzer).alias("similarity"),
    )
    return scored.groupBy("doc_id").agg(
        count("*").alias("n_references"),
        avg("similarity").alias("mean_similarity"),
        F.max("similarity").alias("best_similarity"),
    )
