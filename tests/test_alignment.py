"""Tests for partitioning and edge-case handling in sentence alignment. All texts are synthetic."""

import re

import pytest

from gistmill.operators import skew
from gistmill.operators.alignment import align_sentences
from tests.support import assert_same_rows, get_physical_plan


def run_alignment(spark, analyzer, pairs, articles):
    return align_sentences(
        spark.createDataFrame(
            pairs, "pair_id bigint, doc_id bigint, true_summary string"
        ),
        spark.createDataFrame(articles, "doc_id bigint, text string"),
        analyzer,
    )


def test_shared_term_partitions_scale_with_article_count_and_length(
    spark, analyzer, configure
):
    def count_shuffle_partitions(n_articles, n_sentences):
        text = " ".join(f"Oil fell on day {day}." for day in range(n_sentences))
        pairs = [
            (pair_id, pair_id % n_articles, "Oil fell on day 1.")
            for pair_id in range(20 * n_articles)
        ]
        result_df = run_alignment(
            spark, analyzer, pairs, [(doc_id, text) for doc_id in range(n_articles)]
        )
        assert_same_rows(result_df, [(pair_id, 0, 1, 1.0) for pair_id, *_ in pairs])
        shuffles = re.findall(
            r"- Exchange hashpartitioning\((.*), (\d+)\)", get_physical_plan(result_df)
        )
        assert not any("sent_pos" in keys for keys, _ in shuffles)
        return min(
            int(n_partitions)
            for keys, n_partitions in shuffles
            if "word" in keys or "ref_pos" in keys
        )

    configure({skew.TASK_BYTE_LIMIT: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    baseline_partitions = count_shuffle_partitions(8, 2)
    assert count_shuffle_partitions(32, 2) >= 3 * baseline_partitions
    assert count_shuffle_partitions(8, 60) >= 3 * baseline_partitions


@pytest.mark.parametrize(
    "limits",
    [{}, {skew.TASK_BYTE_LIMIT: 50, skew.GROUP_ROW_LIMIT: 10}],
    ids=["plain", "divided and salted"],
)
def test_null_empty_and_duplicate_rows(spark, analyzer, configure, limits):
    configure(limits)
    articles = [
        (1, "Cats nap. Oil fell. Oil fell."),
        (2, None),
        (3, ""),
        (None, "Oil fell."),
        *[(4, "Dogs run.")] * 2,
    ]
    duplicate_pairs = [(10, 1, "Oil fell. It is. Birds sing.")] * 2
    # Distinct rows with the same pair_id are scored together.
    same_id_pairs = [(11, 1, "Cats."), (11, 1, "Nap.")]
    edge_case_article_pairs = [
        (12, 2, "Oil fell."),
        (13, 3, "Oil fell."),
        (14, 4, "Dogs run."),
    ]
    dropped_pairs = [
        (15, 1, None),
        (16, 1, ""),
        (17, None, "Oil fell."),
        (18, 9, "Oil fell."),
        (None, 1, "Oil fell."),
    ]
    expected = [
        (10, 0, 1, 1.0),
        (10, 1, None, None),
        (10, 2, None, None),
        (12, 0, None, None),
        (13, 0, None, None),
    ]
    expected += [(11, 0, 0, 1.0), (14, 0, 0, 1.0)] * 2
    assert_same_rows(
        run_alignment(
            spark,
            analyzer,
            duplicate_pairs + same_id_pairs + edge_case_article_pairs + dropped_pairs,
            articles,
        ),
        expected,
    )


def test_empty_pairs_table_returns_no_rows(spark, analyzer):
    assert run_alignment(spark, analyzer, [], [(1, "Oil fell.")]).isEmpty()
