"""Tests for physical plans: file scans, shuffle counts and Python UDF evaluation."""

import re
import uuid

import pytest

from gistmill.operators import skew
from tests.queries import QUERIES
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_for_large_files(monkeypatch):
    """Disable the shuffle that only repartitions small files across all cores."""
    monkeypatch.setattr(skew, "_BYTES_PER_SPLIT", 0)


def get_executed_plan(spark, folder, query_name):
    result = QUERIES[query_name](spark, folder)
    result.toArrow()
    return get_physical_plan(result)


def count(plan, operator):
    return len(re.findall(rf"- (?:\*\(\d+\) )?{operator}\b", plan))


@pytest.mark.parametrize(
    ("name", "shuffles", "python_calls"),
    [
        ("sentence_terms", 0, 0),
        ("collect_sentences", 1, 0),
        ("summarize_documents", 1, 1),
        ("headline_recall", 1, 1),
        ("top_sentences", 1, 1),
        ("one_update_comparison", 1, 1),
        ("keyword_ranks", 1, 1),
        ("choose_from_edge_lists", 1, 1),
        ("summarize_by_centroid", 1, 0),
        ("tfidf_vectors", 1, 0),
        ("score_summary_pairs", 1, 0),
        ("sentence_similarity", 2, 0),
        ("corpus_vocabulary", 2, 0),
        ("choose_given_sentences", 2, 1),
        ("parameter_sweep", 2, 1),
        ("worst_summaries_per_outlet", 2, 1),
    ],
)
def test_single_scan_and_no_redundant_shuffles(
    spark, corpus_dir, name, shuffles, python_calls
):
    plan = get_executed_plan(spark, corpus_dir, name)
    assert count(plan, "FileScan") == 1
    assert count(plan, "Exchange") == shuffles
    assert count(plan, "ArrowEvalPython") == python_calls
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_scan_prunes_unused_columns(spark, corpus_dir):
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_executed_plan(
        spark, corpus_dir, "sentence_ranks"
    )


def test_window_group_limit_is_applied_before_the_shuffle(spark, corpus_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_executed_plan(spark, corpus_dir, "worst_summaries_per_outlet"),
    )


def count_stages(spark, action):
    """Return the number of stages that run during ``action``, including those of eager jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [("sentence_ranks", 0), ("summarize_documents", 1), ("headline_recall", 1)],
)
def test_building_a_plan_triggers_no_shuffle(spark, corpus_dir, name, scans):
    """One stage reads the stop words, and at most one more scans for oversized texts."""
    assert count_stages(spark, lambda: QUERIES[name](spark, corpus_dir)) == 1 + scans
