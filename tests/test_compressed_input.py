"""Tests that tasks are sized by decoded text size rather than compressed file size."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gistmill.operators import skew
from gistmill.workspace import get_folder_size, verbatim
from tests.queries import QUERIES
from tests.support import assert_same_rows, collect_rows, get_max_stage_tasks

# Synthetic data: one wire report duplicated across many outlets.
REPORT = (
    "The oil price rose on the market. The council met about water. Oil and water dominate the market. "
    * 3
)
N_COPIES = 300


def write_copies(file, **extra_columns):
    base_columns = {
        "doc_id": range(N_COPIES),
        "text": [REPORT] * N_COPIES,
        "headline": ["Oil harvest"] * N_COPIES,
    }
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({**base_columns, **extra_columns}), file)


@pytest.mark.parametrize(
    "name",
    [
        "approx_similarity_quantiles",
        "corpus_vocabulary",
        "term_rarity",
        "sentence_frequency",
        "sentence_tfidf",
        "tfidf_vectors",
        "tfidf_wide_matrix",
        "summarize_with_restart",
        "term_frequency",
        "missed_headline_terms",
        "quality_by_length",
        "approx_frequent_terms",
    ],
)
def test_duplicate_articles_are_partitioned_by_decoded_size(
    spark, tmp_path, configure, name
):
    write_copies(tmp_path / "articles.parquet")
    pq.write_table(
        pa.table({"word": ["the"], "lang": ["en"]}), tmp_path / "stop_words.parquet"
    )
    baseline = collect_rows(QUERIES[name](spark, str(tmp_path)))
    byte_limit = get_folder_size(spark, f"{tmp_path}/articles.parquet") - 1
    configure({skew.TASK_BYTE_LIMIT: byte_limit})
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    try:
        assert_same_rows(QUERIES[name](spark, str(tmp_path)), baseline)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert baseline
    assert (
        len(REPORT) * N_COPIES / get_max_stage_tasks(spark, job_group) <= 2 * byte_limit
    )


def test_size_estimate_handles_special_characters_in_paths_and_column_names(
    spark, tmp_path, configure
):
    file = tmp_path / "100% [odd] name" / "articles.parquet"
    write_copies(file, **{"reader.note": pa.nulls(N_COPIES, pa.string())})
    configure({skew.TASK_BYTE_LIMIT: 1000})
    assert (
        skew.estimate_task_count(spark.read.parquet(verbatim(str(file))))
        >= len(REPORT) * N_COPIES / 2000
    )


def test_size_estimate_falls_back_to_file_size_on_unreadable_column(
    spark, tmp_path, configure
):
    write_copies(
        file := tmp_path / "articles.parquet",
        seen_at=pa.array(range(N_COPIES), pa.timestamp("ns")),
    )
    configure({skew.TASK_BYTE_LIMIT: file.stat().st_size - 1})
    assert (
        skew.estimate_task_count(
            spark.read.schema("doc_id bigint, text string").parquet(str(file))
        )
        == 2
    )
