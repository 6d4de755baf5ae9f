"""Tests that larger inputs increase task count rather than task size, regardless of the shuffle partition setting."""

import re
import uuid

import pytest

from gistmill.operators import skew
from gistmill.plans import estimates
from gistmill.workspace import get_folder_size
from tests.queries import QUERIES, SQL_STATEMENTS, assert_matches_sql
from tests.support import get_physical_plan, get_max_stage_tasks

N_TASKS = 8

# Maps each query to the table whose text it tokenizes.
TEXT_QUERIES = {
    "sentence_similarity": "articles",
    "threshold_ranks": "articles",
    "approx_strong_edges": "documents",
    "approx_similarity_quantiles": "articles",
    "corpus_vocabulary": "articles",
    "term_rarity": "articles",
    "sentence_frequency": "articles",
    "sentence_tfidf": "articles",
    "tfidf_vectors": "articles",
    "tfidf_wide_matrix": "articles",
    "summarize_corpus_idf": "articles",
    "summarize_with_restart": "articles",
    "term_frequency": "articles",
    "missed_headline_terms": "articles",
    "quality_by_length": "articles",
    "approx_frequent_terms": "articles",
    "approx_vocabulary_sizes": "articles",
}


@pytest.mark.parametrize(("name", "table"), TEXT_QUERIES.items())
def test_text_partitioning_respects_task_byte_limit(
    spark, corpus_dir, configure, name, table
):
    configure(
        {
            skew.TASK_BYTE_LIMIT: get_folder_size(
                spark, f"{corpus_dir}/{table}.parquet"
            )
            // N_TASKS
            - 1
        }
    )
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    try:
        if name in SQL_STATEMENTS:
            assert_matches_sql(spark, corpus_dir, name)
        else:
            assert QUERIES[name](spark, corpus_dir).toArrow().num_rows
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks(spark, job_group) > N_TASKS


def test_partition_size_does_not_grow_with_table_size(spark, tmp_path, configure):
    def get_max_partition_rows(size):
        spark.range(size).selectExpr(
            "id", "sha2(string(id), 256) as text"
        ).write.parquet(f"{tmp_path}/{size}")
        partitioned_df = skew.colocate(spark.read.parquet(f"{tmp_path}/{size}"), ["id"])
        partition_sizes = (
            partitioned_df.selectExpr("spark_partition_id() as task")
            .groupBy("task")
            .count()
        )
        return max(row["count"] for row in partition_sizes.collect())

    configure({skew.TASK_BYTE_LIMIT: 50_000})
    assert get_max_partition_rows(30_000) < 1.5 * get_max_partition_rows(5000)


def get_shuffle_partition_counts(df):
    """Execute ``df`` and return the partition count of each hash-partitioned shuffle in its physical plan."""
    df.toArrow()
    return [
        int(count)
        for count in re.findall(
            r"- Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
        )
    ]


@pytest.mark.parametrize(
    "name", ["threshold_ranks", "choose_from_edge_lists", "converged_edge_ranks"]
)
def test_edge_and_rank_partitioning_respects_task_byte_limit(
    spark, corpus_dir, configure, name
):
    configure({skew.TASK_BYTE_LIMIT: 3000})
    assert (
        min(get_shuffle_partition_counts(QUERIES[name](spark, corpus_dir))) >= N_TASKS
    )


@pytest.mark.parametrize(
    ("limits", "n_shuffles"),
    [
        ({}, 1),
        ({skew.BROADCAST_BYTE_LIMIT: 5000}, 4),
        ({skew.BROADCAST_BYTE_LIMIT: 5000, skew.GROUP_ROW_LIMIT: 50}, 4),
    ],
    ids=["broadcast", "shuffled", "salted"],
)
def test_terms_stay_partitioned_for_any_vocabulary_size(
    spark, corpus_dir, configure, limits, n_shuffles
):
    task_bytes = get_folder_size(spark, f"{corpus_dir}/articles.parquet") // N_TASKS - 1
    configure(
        {
            **limits,
            skew.TASK_BYTE_LIMIT: task_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    partition_counts = get_shuffle_partition_counts(
        QUERIES["summarize_corpus_idf"](spark, corpus_dir)
    )
    assert min(partition_counts) > N_TASKS
    assert len(partition_counts) == n_shuffles
    assert_matches_sql(spark, corpus_dir, "summarize_corpus_idf")


def test_vocabulary_sketch_partitioning_respects_task_byte_limit(
    spark, corpus_dir, configure, monkeypatch
):
    sketch_inputs = []
    monkeypatch.setattr(
        estimates,
        "with_lanes",
        lambda terms: sketch_inputs.append(terms) or skew.with_lanes(terms),
    )
    configure(
        {
            skew.TASK_BYTE_LIMIT: get_folder_size(
                spark, f"{corpus_dir}/articles.parquet"
            )
            // N_TASKS
            - 1
        }
    )
    estimates.approx_vocabulary_sizes(spark, corpus_dir)
    assert [terms.rdd.getNumPartitions() > N_TASKS for terms in sketch_inputs] == [
        True,
        True,
    ]
