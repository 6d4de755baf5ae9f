"""Align the sentences of reference summaries with the sentences of their source articles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length, sqrt, struct

from gistmill.functions.ranking import round_score
from gistmill.functions.scores import IDF_IN_BOTH, IDF_IN_ONE
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import explode_sentences, split_documents
from gistmill.operators.skew import (
    TASK_BYTE_LIMIT,
    HotKeys,
    get_configured_limit,
    repartition_by_keys,
)
from gistmill.operators.tfidf import compute_term_frequencies
from gistmill.workspace import materialize

_REFERENCE_KEY = ["pair_id", "ref_pos"]

# An article's processing cost grows with the size of its summaries and its own length, measured in pages of this size.
_PAGE_BYTES = 10_000


def align_sentences(
    pairs: DataFrame, articles: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Match each sentence of a pair's ``true_summary`` to the article sentence with the highest ``text_similarity``.

    Returns ``pair_id, ref_pos, sent_pos, similarity``; the last two are null if no sentence shares a term. Pairs with
    no matching article are dropped. Candidates are joined on term, so only sentences that share one are compared.
    """
    pairs = pairs.filter(col("doc_id").isNotNull()).select(
        "pair_id", "doc_id", col("true_summary").alias("text")
    )
    summary_sizes = pairs.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("asked")
    )
    article_sizes = articles.select("doc_id", octet_length("text").alias("length"))
    sizes = materialize(
        summary_sizes.join(article_sizes, "doc_id", "left").fillna(
            0, ["asked", "length"]
        )
    )
    cost = col("asked") * (1 + col("length") / _PAGE_BYTES)
    hot_keys = HotKeys(sizes, ["doc_id"], cost)
    n_tasks = _task_count(sizes, cost + col("length"))
    matched_pairs = hot_keys.join(
        pairs.distinct(), articles.select("doc_id"), spread_by=["pair_id"]
    )
    ref_sentences = explode_sentences(
        split_documents(matched_pairs, ["pair_id"]), ["pair_id", "doc_id"]
    ).select("pair_id", "doc_id", col("sent_pos").alias("ref_pos"), "sentence")
    source_articles = articles.select("doc_id", "text").join(
        pairs.select("doc_id").distinct(), "doc_id"
    )
    # Deduplicate each article's sentences, since ties resolve to the first occurrence anyway.
    sentence_groups = explode_sentences(split_documents(source_articles)).groupBy(
        "doc_id", "sentence"
    )
    candidates = sentence_groups.agg(F.min("sent_pos").alias("sent_pos"))

    term_matches = hot_keys.join(
        _term_counts(ref_sentences, analyzer, _REFERENCE_KEY, "a"),
        _term_counts(candidates, analyzer, ["doc_id", "sent_pos"], "b").hint(
            "shuffle_hash"
        ),
        spread_by=_REFERENCE_KEY,
        also_on=["word"],
        n_tasks=n_tasks,
    )
    cosine = F.sum(col("a") * col("b")) / sqrt(_squared_norm("a") * _squared_norm("b"))
    # A sentence pair's shared terms are joined in different tasks, so partial aggregation before the shuffle would
    # only waste memory. Both aggregations and the final join reuse this one shuffle.
    best_matches = (
        repartition_by_keys(term_matches, _REFERENCE_KEY, n_tasks)
        .groupBy(*_REFERENCE_KEY, "sent_pos")
        .agg(least(cosine, lit(1.0)).alias("similarity"))
        .groupBy(_REFERENCE_KEY)
        .agg(
            F.min(struct(-round_score("similarity"), "sent_pos", "similarity")).alias(
                "best"
            )
        )
    )
    return ref_sentences.join(
        best_matches.hint("merge"), _REFERENCE_KEY, "left"
    ).select(*_REFERENCE_KEY, "best.sent_pos", "best.similarity")


def _task_count(sizes: DataFrame, n_bytes: Column) -> int:
    """Estimate the task count at half the usual bytes per task, as each holds both aggregation and sort buffers."""
    total_bytes = sizes.agg(F.sum(n_bytes)).first()[0] or 0
    return math.ceil(
        2 * total_bytes / get_configured_limit(sizes.sparkSession, TASK_BYTE_LIMIT)
    )


def _term_counts(
    sentences: DataFrame, analyzer: Analyzer, sentence_key: Sequence[str], side: str
) -> DataFrame:
    """Return term frequencies in the column named by ``side``, along with their sum of squares per sentence."""
    sum_of_squares = F.sum(col("tf") * col("tf")).over(
        Window.partitionBy(*sentence_key)
    )
    return (
        compute_term_frequencies(sentences, analyzer)
        .withColumn(f"{side}_squares", sum_of_squares)
        .withColumnRenamed("tf", side)
    )


def _squared_norm(side: str) -> Column:
    """Aggregate a sentence pair's shared terms into one side's squared TF-IDF norm, with shared-term IDF scaled to 1."""
    shared_squares = F.sum(col(side) * col(side))
    return shared_squares + (IDF_IN_ONE / IDF_IN_BOTH) ** 2 * (
        F.max(f"{side}_squares") - shared_squares
    )
