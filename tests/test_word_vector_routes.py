"""Tests that word vectors are summed without shuffling by sentence, whether or not they all fit in a broadcast."""

import re

import numpy as np
import pytest

from gistmill.learning.word_vectors import summarize_with_embeddings
from gistmill.operators import skew
from tests.support import articles, assert_same_rows, get_physical_plan

WORD_VECTORS = {"oil": [0.6, 0.0, 0.8], "gas": [0.8, 0.6, 0.0], "rain": [0.0, 1.0, 0.0]}
SENTENCES = [
    ["oil", "gas", "oil"],
    ["rain"],
    [],
    ["oil", "fell", "oil"],
    ["cats"],
    ["gas", "fell"],
]


def expected_scores():
    words = sorted({word for sentence in SENTENCES for word in sentence})
    counts = np.array(
        [[sentence.count(word) for word in words] for sentence in SENTENCES if sentence]
    )
    weights = counts * np.log(
        (len(SENTENCES) + 2) / (np.count_nonzero(counts, axis=0) + 1)
    )
    vectors = np.hstack(
        [
            weights,
            weights @ np.array([WORD_VECTORS.get(word, [0, 0, 0]) for word in words]),
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)
    ranks = np.full(len(similarities), 1 / len(similarities))
    for _ in range(11):
        ranks = 0.15 + 0.85 * similarities @ (
            ranks / np.where(similarities.any(axis=0), similarities.sum(axis=0), 1)
        )
    return [*ranks[:2], None, *ranks[2:]]


@pytest.mark.parametrize("broadcast_bytes", [0, 150, 10_000])
def test_embeddings_are_not_shuffled_by_sentence_and_dimension(
    spark, analyzer, configure, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            skew.BROADCAST_BYTE_LIMIT: broadcast_bytes,
        }
    )
    entries = [
        (word, i, value)
        for word, vector in WORD_VECTORS.items()
        for i, value in enumerate(vector)
        if value
    ]
    vectors = spark.createDataFrame(
        entries, "word string, dimension bigint, strength double"
    )
    article_df = articles(
        spark, " ".join(" ".join(["The", *sentence]) + "." for sentence in SENTENCES)
    )
    scores = summarize_with_embeddings(article_df, vectors, analyzer).select("scores")
    assert_same_rows(scores, [(expected_scores(),)])
    assert not re.search(r"hashpartitioning\([^)]*sent_pos", get_physical_plan(scores))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_most_frequent_keys_are_joined_without_shuffle(spark, configure, how):
    configure({skew.BROADCAST_BYTE_LIMIT: 200})
    df = spark.range(100).selectExpr("if(id < 90, 0, id) as key", "id")
    lookup_df = spark.createDataFrame(
        [(0, 90), *[(key, 1) for key in range(90, 98)]], "key bigint, demand bigint"
    )
    frequent_df, rare_df = skew.join_lookup_in_parts(
        df, lookup_df, ["key"], ["id"], "demand", how
    )
    assert frequent_df.count() == 90
    assert "hashpartitioning" not in get_physical_plan(frequent_df)
    assert_same_rows(frequent_df.unionByName(rare_df), df.join(lookup_df, "key", how))
