"""Tests for micro-batch lookups against a job's stored tables, and for handling of late, duplicate and null rows.

All articles and summaries are synthetic test data.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from gistmill.operators import skew
from gistmill.settings import RankSettings
from gistmill.sources import tables
from gistmill.sources.tables import AppendTable
from gistmill.streaming.articles import StorySummaryJob
from gistmill.streaming.references import ReferenceScoreJob
from tests.support import assert_same_rows, get_physical_plan

OIL = "Oil fell. Oil rose."
CATS = "Cats nap. Cats run."


def timestamp_at_hour(hour):
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def count_rows_read(table, monkeypatch):
    """Return an accumulator that counts the rows returned by subsequent scans of ``table``."""
    counter = table.spark.sparkContext.accumulator(0)
    original_scan = table._scan
    count_row = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        table, "_scan", lambda folders: original_scan(folders).filter(count_row())
    )
    return counter


def apply_batch(job, step, articles, pairs):
    pair_schema = "pair_id int, doc_id int, submitted_at timestamp_ntz, predicted_summary string, true_summary string"
    articles = job.spark.createDataFrame(
        articles, "doc_id int, published_at timestamp_ntz, text string"
    )
    job.apply(
        job.prepare(articles, job.spark.createDataFrame(pairs, pair_schema)), step
    )


def test_history_before_step_excludes_later_rows_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for step in range(3):
        table.append(step, spark.range(2))
    for cutoff_step in range(4):
        assert_same_rows(
            table.history_of(spark.range(1), cutoff_step),
            [(0, step) for step in range(cutoff_step)],
        )


def test_batch_reads_earlier_pairs_once_and_skips_its_own(
    spark, analyzer, tmp_path, monkeypatch
):
    job = ReferenceScoreJob(spark, str(tmp_path), analyzer)
    rows_read = count_rows_read(job.pairs, monkeypatch)
    apply_batch(
        job,
        0,
        [(1, timestamp_at_hour(0), OIL)],
        [
            (10, 1, timestamp_at_hour(1), OIL, OIL),
            (11, 2, timestamp_at_hour(1), OIL, CATS),
        ],
    )
    apply_batch(
        job,
        1,
        [(2, timestamp_at_hour(0), CATS)],
        [(12, 1, timestamp_at_hour(2), CATS, CATS)],
    )
    assert rows_read.value == 2
    assert_same_rows(
        job.result(), [(10, 1, 1.0, 1.0), (11, 2, 1.0, 0.0), (12, 1, 0.0, 1.0)]
    )


@pytest.mark.parametrize("limit", [10, 500_000], ids=["salted", "plain"])
def test_reference_join_handles_null_duplicate_and_late_rows(
    spark, analyzer, tmp_path, configure, limit
):
    configure({skew.GROUP_ROW_LIMIT: limit})
    job = ReferenceScoreJob(spark, str(tmp_path), analyzer)
    articles = [
        (1, timestamp_at_hour(0), OIL),
        (None, timestamp_at_hour(0), OIL),
        (3, None, OIL),
        (4, timestamp_at_hour(0), None),
        (5, timestamp_at_hour(0), ""),
    ]
    pairs = [(10, 1, timestamp_at_hour(72), None, OIL)] * 2 + [
        (11, 1, timestamp_at_hour(73), OIL, OIL),
        (12, 2, timestamp_at_hour(0), OIL, None),
    ]
    unmatched_pairs = [
        (20 + i, doc_id, timestamp_at_hour(1), OIL, OIL)
        for i, doc_id in enumerate([None, 3, 4, 5, 6])
    ]
    apply_batch(job, 0, articles, pairs + unmatched_pairs)
    # A redelivered article is joined again, using only its new summary.
    apply_batch(
        job, 1, [(1, timestamp_at_hour(0), CATS), (2, timestamp_at_hour(0), CATS)], []
    )
    apply_batch(job, 2, [], [(13, 2, timestamp_at_hour(5), "", CATS)])
    expected = [
        (10, 1, 1.0, None),
        (10, 1, 0.0, None),
        (12, 2, None, None),
        (13, 2, 1.0, None),
    ]
    assert_same_rows(job.result(), expected)


def apply_article_batch(job, step, *articles):
    schema = "story_id bigint, doc_id bigint, published_at timestamp_ntz, text string"
    job._apply_once(
        job.prepare(job.spark.createDataFrame(list(articles), schema)), step
    )


def test_batch_scans_and_splits_stories_once(
    spark, analyzer, tmp_path, configure, monkeypatch
):
    configure({skew.TASK_BYTE_LIMIT: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    job = StorySummaryJob(spark, str(tmp_path), analyzer)
    merge_calls = []
    file_size_calls = []
    monkeypatch.setattr(
        job.summaries,
        "merge",
        lambda _, df: merge_calls.append((df.collect(), get_physical_plan(df))),
    )
    monkeypatch.setattr(
        skew, "file_size", lambda _, file: file_size_calls.append(file) or 1
    )
    apply_article_batch(
        job,
        0,
        (1, 1, timestamp_at_hour(0), OIL),
        (2, 2, timestamp_at_hour(0), CATS * 3),
    )
    apply_article_batch(job, 1, (1, 3, timestamp_at_hour(1), OIL))
    rows, plan = merge_calls[-1]
    assert_same_rows(rows, [(1, 2, 2, "oil fell.. oil rose.")])
    assert plan.count("FileScan") == 1
    # The partition count depends on the updated story's text size, not the file sizes of all stories.
    assert not file_size_calls
    assert ", 8), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("limit", [7, 500_000], ids=["by joins", "within tasks"])
def test_story_summaries_handle_null_duplicate_and_late_articles(
    spark, analyzer, tmp_path, configure, limit
):
    configure({skew.GROUP_ROW_LIMIT: limit})
    job = StorySummaryJob(spark, str(tmp_path), analyzer, RankSettings(iterations=0))
    apply_article_batch(
        job,
        0,
        (1, 1, timestamp_at_hour(0), None),
        (3, 2, None, None),
        (None, 3, timestamp_at_hour(0), OIL),
    )
    apply_article_batch(
        job,
        1,
        *[(1, 4, None, OIL)] * 2,
        (2, 5, timestamp_at_hour(0), CATS),
        (3, 6, None, ""),
        (4, 7, None, "Oil."),
    )
    for _ in range(2):
        apply_article_batch(
            job,
            2,
            (1, 8, timestamp_at_hour(9), CATS),
            (2, 5, None, None),
            (4, 9, None, "Oil."),
        )
    expected = [
        (1, 4, "cats nap.. cats run.. oil fell.. oil rose."),
        (2, 2, "cats nap.. cats run."),
    ]
    assert_same_rows(job.result(), expected)
