"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

STOP_WORDS = {"a", "and", "as", "in", "is", "it", "of", "on", "the", "what"}


def get_sample_folder(scale_factor):
    """Return the directory containing the sample tables for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def articles(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_stage_tasks(spark, job_group):
    """Return the maximum task count across all stages of a completed job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def read_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    """Collect a DataFrame as tuples via Arrow, preserving timestamps as stored."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that rows match in any order, with a relative ``tolerance`` for floats. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            collect_rows(rows) if hasattr(rows, "toArrow") else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:600]}\nexpected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_keeps_all_text(sentences_df, documents):
    """Assert that sentences are consecutively numbered, trimmed, and reconstruct each document, ignoring whitespace."""
    sentences_by_doc = defaultdict(list)
    for doc_id, position, sentence in sorted(collect_rows(sentences_df)):
        assert position == len(sentences_by_doc[doc_id])
        assert sentence == sentence.strip(" \t") != ""
        sentences_by_doc[doc_id].append(sentence)
    whitespace_map = dict.fromkeys(map(ord, " \t\r\n"))
    for row in documents:
        assert "".join(sentences_by_doc[row["doc_id"]]).translate(whitespace_map) == (
            row["text"] or ""
        ).translate(whitespace_map)


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not _contains_float(value)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _contains_float(value):
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_contains_float, value))
    )


def _is_close(actual, expected, tolerance):
    if isinstance(expected, list | tuple):
        same_length = actual is not None and len(actual) == len(expected)
        return same_length and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11)
    return actual == expected
