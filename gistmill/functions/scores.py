"""Text similarity and overlap metrics."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_repeat,
    arrow_udf,
    coalesce,
    least,
    lit,
    log,
    map_values,
    map_zip_with,
    regexp_extract_all,
    size,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import IntegerType

from gistmill.functions.arrays import array_sum, element_counts, let
from gistmill.functions.text import ASCII_WORD, Analyzer, lowercase, tokens

# ``smoothed_idf`` values for a two-document corpus.
IDF_IN_ONE = math.log(4 / 2)
IDF_IN_BOTH = math.log(4 / 3)


def smoothed_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency, which is positive even if every document contains the term."""
    return log((n_docs + 2) / (doc_freq + 1))


def recall_tokens(text: Column | str) -> Column:
    """Tokenize text for headline recall, equivalent to splitting on non-word characters.

    An empty text yields one empty token, and non-word characters before the first word yield a leading empty token.
    A null text has no tokens.
    """
    empty_token = r"\A\z|\A(?=\W++\w)"
    return coalesce(
        regexp_extract_all(lowercase(text), lit(f"{ASCII_WORD}|{empty_token}"), 0),
        array(),
    )


def headline_recall(summary: Column | str, headline: Column | str) -> Column:
    """Return the number of distinct shared tokens divided by the headline's token count, including duplicates.

    Stop words are included. The score is null for a headline without tokens.
    """
    return let(
        recall_tokens(headline),
        lambda headline_tokens: try_divide(
            size(array_intersect(recall_tokens(summary), headline_tokens)),
            size(headline_tokens),
        ),
    )


def text_similarity(
    left: Column | str, right: Column | str, analyzer: Analyzer
) -> Column:
    """Return the TF-IDF cosine similarity of two texts, treated as a two-document corpus.

    The result is 0 if they share no terms, and null if either is null or has no terms.
    """

    def compute_weights(_: Column, left_count: Column, right_count: Column) -> Column:
        idf = when(left_count.isNull() | right_count.isNull(), IDF_IN_ONE).otherwise(
            IDF_IN_BOTH
        )
        return array(
            coalesce(left_count, lit(0)) * idf, coalesce(right_count, lit(0)) * idf
        )

    def accumulate(acc: Column, weights: Column) -> Column:
        a, b = weights[0], weights[1]
        return array(acc[0] + a * b, acc[1] + a * a, acc[2] + b * b)

    def compute_cosine(acc: Column) -> Column:
        norm_product = sqrt(acc[1] * acc[2])
        return when(norm_product > 0, least(acc[0] / norm_product, lit(1.0)))

    term_weights = map_zip_with(
        element_counts(analyzer.terms(left)),
        element_counts(analyzer.terms(right)),
        compute_weights,
    )
    return aggregate(
        map_values(term_weights), array_repeat(lit(0.0), 3), accumulate, compute_cosine
    )


def tokens_or_empty(text: Column | str) -> Column:
    """Tokenize text, returning an empty array for null."""
    return tokens(coalesce(text, lit("")))


def clipped_overlap(left: Column, right: Column) -> Column:
    """Return the multiset intersection size of two arrays: the sum of each shared element's smaller count."""
    min_counts = map_zip_with(
        element_counts(left),
        element_counts(right),
        lambda _, a, b: when(a <= b, a).when(b < a, b),
    )
    return array_sum(map_values(min_counts)).cast("bigint")


def overlap_metrics(
    n_shared: Column, n_predicted: Column, n_true: Column
) -> list[Column]:
    """Return the precision, recall and F1 of an overlap. Each is null if its denominator is 0."""
    return [
        try_divide(n_shared, n_predicted).alias("overlap_precision"),
        try_divide(n_shared, n_true).alias("overlap_recall"),
        try_divide(2 * n_shared, n_predicted + n_true).alias("f1"),
    ]


@arrow_udf(IntegerType())
def common_subsequence_length(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the length of the longest common subsequence (LCS) of two non-null arrays."""
    return pa.array(map(_lcs_length, left.to_pylist(), right.to_pylist()), pa.int32())


def _lcs_length(left: list[str], right: list[str]) -> int:
    """Compute LCS length by bit-parallel dynamic programming (Hyyrö, 2004), storing a table row in one integer."""
    shorter, longer = sorted((left, right), key=len)
    match_masks: dict[str, int] = {}
    for position, word in enumerate(shorter):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = all_ones = (1 << len(shorter)) - 1
    for word in longer:
        if matches := row & match_masks.get(word, 0):
            row = ((row + matches) | (row - matches)) & all_ones
    return len(shorter) - row.bit_count()
