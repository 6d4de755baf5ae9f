"""Tests for crash recovery, idempotency and restarts of stored tables and the jobs that write them."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, rand, when, xxhash64

from gistmill import workspace
from gistmill.jobs import monthly
from gistmill.jobs.monthly import MonthlySummaries
from gistmill.jobs.summary_table import SummaryTable
from gistmill.sources import article_csv, tables
from gistmill.sources.article_csv import with_file_ids
from gistmill.sources.corpus import Corpus
from gistmill.sources.tables import AppendTable, KeyedTable
from gistmill.streaming.articles import (
    CsvSummaryJob,
    CurrentSummaryJob,
    StorySummaryJob,
)
from gistmill.streaming.monitors import DailyRecallJob, SystemScoreJob
from gistmill.streaming.references import ReferenceScoreJob
from gistmill.streaming.replay import split_into_batches, replay_table, replay_uploads
from gistmill.streaming.sessions import SessionSummaryJob
from tests.queries import run_reference_sql
from tests.support import assert_same_rows


def entries(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, version int, value string")


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "a [b]"),
        "key int, version int, value string",
        ["key"],
        ["version"],
    )


def test_merge_keeps_latest_version_regardless_of_arrival_order(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.merge(0, entries(spark, (1, 5, "new"), (2, 1, "old"), (3, 1, "kept")))
    keyed.merge(
        1,
        entries(spark, (1, 4, "late"), (4, 1, "added")),
        deletes=entries(spark, (2, 3, None), (4, 1, None)),
    )
    keyed.compact()
    keyed.merge(1, entries(spark, (3, 9, "from a repeated step")))
    keyed.merge(2, entries(spark, (2, 2, "older than its deletion")))
    assert_same_rows(keyed.read(), [(1, 5, "new"), (3, 1, "kept"), (4, 1, "added")])
    assert len({os.path.dirname(path) for path in keyed.read().inputFiles()}) == 2


def test_failed_merge_leaves_table_unchanged(spark, keyed):
    keyed.merge(0, entries(spark, (1, 1, "before")))
    changes = entries(spark, (1, 2, "after"), (2, 2, "after"))
    with pytest.raises(Exception, match="disk full"):
        keyed.merge(
            1,
            changes.withColumn(
                "value", when(col("key") == 2, raise_error("disk full"))
            ),
        )
    assert_same_rows(keyed.read(), [(1, 1, "before")])
    keyed.merge(1, changes)
    assert_same_rows(keyed.read(), changes)


def test_append_table_compacts_folders_and_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 500)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    scanned_folders = []
    for step in range(22):
        table.append(step, spark.range(step, step + 40, numPartitions=1))
        assert len(table.parts()) <= 6
        assert len(os.listdir(tmp_path)) <= 12
    assert table.read().count() == 22 * 40

    original_scan = table._scan
    monkeypatch.setattr(
        table,
        "_scan",
        lambda folders: scanned_folders.extend(folders) or original_scan(folders),
    )
    assert_same_rows(
        table.history_of(spark.range(20, 21)), [(20, step) for step in range(21)]
    )
    assert len(scanned_folders) == len(table.parts()) == 4
    assert (
        sum("/bucket=" in folder for folder in scanned_folders)
        == 3
        < sum(part.buckets for part in table.parts()) / 4
    )
    assert table.history_of(spark.range(100, 102)).isEmpty()


def test_writer_removes_only_its_own_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    first_writer, second_writer = (
        AppendTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append(0, spark.range(1))
    (existing_part,) = first_writer.parts()
    for step in range(1, 4):
        second_writer.append(step, spark.range(1))
    assert existing_part.folder in second_writer.obsolete_folders()
    assert second_writer.read().count() == 4


def test_applying_changes_is_idempotent(spark, corpus_dir, tmp_path):
    corpus = Corpus(spark, corpus_dir)
    table = SummaryTable(spark, str(tmp_path), corpus.analyzer)
    table.load(corpus.articles("headline"))
    for _ in range(2):
        table.apply(corpus.table("article_changes"))
    columns, expected = run_reference_sql(corpus_dir, "merge_article_changes")
    assert_same_rows(table.read().select(columns), expected)


def test_monthly_job_reprocesses_only_uncommitted_months(
    spark, corpus_dir, tmp_path, monkeypatch
):
    corpus = Corpus(spark, corpus_dir)
    job = MonthlySummaries(spark, str(tmp_path))
    articles = corpus.articles("headline", "published_at")
    (first_month,) = job.run(articles, corpus.analyzer, stop_after=1)

    def crash(*_):
        raise OSError("stopped between writing and recording")

    monkeypatch.setattr(job.ledger, "append", crash)
    with pytest.raises(OSError, match="stopped"):
        job.run(articles, corpus.analyzer, months_per_pass=2)
    assert_same_rows(job.read().select("month").distinct(), [(first_month,)])

    resumed_job = MonthlySummaries(spark, str(tmp_path))
    assert first_month not in resumed_job.run(
        articles, corpus.analyzer, months_per_pass=3
    )
    assert resumed_job.run(articles, corpus.analyzer) == []
    columns, expected = run_reference_sql(corpus_dir, "summarize_with_restart")
    assert_same_rows(resumed_job.read(), expected)
    assert_same_rows(
        spark.read.parquet(resumed_job.table_folder).select(columns), expected
    )


def test_rerun_completes_partially_written_month_for_parquet_readers(
    spark, corpus_dir, tmp_path, monkeypatch, configure
):
    corpus = Corpus(spark, corpus_dir)
    job = MonthlySummaries(spark, str(tmp_path))
    articles = corpus.articles("headline", "published_at")

    def publish_one_and_crash(*args):
        workspace.publish(*args)
        raise OSError("stopped within a month")

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(monthly, "publish", publish_one_and_crash)
        job.run(articles, corpus.analyzer, months_per_pass=99)
    job.run(articles, corpus.analyzer, months_per_pass=99)
    columns, expected = run_reference_sql(corpus_dir, "summarize_with_restart")
    assert_same_rows(spark.read.parquet(job.table_folder).select(columns), expected)


def run_with_a_crash(job_type, corpus, folder, input_batches):
    """Run a job that fails after writing its second batch but before Spark commits it, so the batch is replayed."""

    class CrashingJob(job_type):
        def apply(self, batch, step):
            super().apply(batch, step)
            raise OSError("stopped after storing")

    job = job_type(corpus.spark, folder, corpus.analyzer)
    for batch_index, streams in enumerate(input_batches):
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped after storing"):
                CrashingJob(corpus.spark, folder, corpus.analyzer).catch_up(*streams)
        else:
            job.catch_up(*streams)
    return job


def test_csv_stream_recovers_from_crash_and_keeps_rejected_records(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(article_csv, "WHOLE_FILE_BYTES", 2000)
    corpus = Corpus(spark, model.folder)
    uploads = corpus.table("article_files").withColumn(
        "received_at", xxhash64("file_id")
    )
    job = run_with_a_crash(
        CsvSummaryJob, corpus, str(tmp_path), zip(replay_uploads(uploads))
    )
    assert_same_rows(with_file_ids(job.result()), model.stream_csv_summaries())
    assert_same_rows(
        with_file_ids(job.rejected.read()).drop("record"), model.rejected_records()
    )


@pytest.mark.parametrize(
    ("job_type", "inputs", "query"),
    [
        (CurrentSummaryJob, ["article_changes"], "stream_current_summaries"),
        (StorySummaryJob, ["articles"], "stream_story_summaries"),
        (DailyRecallJob, ["article_changes"], "stream_daily_recall"),
        (SystemScoreJob, ["summary_pairs"], "stream_system_scores"),
        (SessionSummaryJob, ["live_sentences"], "stream_live_session_summaries"),
        (ReferenceScoreJob, ["articles", "summary_pairs"], "stream_reference_join"),
    ],
)
def test_stream_handles_out_of_order_rows_and_crash(
    spark, corpus_dir, tmp_path, monkeypatch, job_type, inputs, query
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 20_000)
    corpus = Corpus(spark, corpus_dir)
    input_dfs = [
        workspace.materialize(corpus.table(name).withColumn("lot", rand(1)))
        for name in inputs
    ]
    job = run_with_a_crash(
        job_type,
        corpus,
        str(tmp_path),
        zip(*(replay_table(df, "lot") for df in input_dfs)),
    )
    columns, expected = run_reference_sql(corpus_dir, query)
    assert_same_rows(job.result().select(columns), expected)
    # The on-heap (HDFS-backed) state store would have written .delta files.
    assert not list(tmp_path.rglob("*.delta"))
    assert bool(list(tmp_path.rglob("*.changelog"))) == (
        job_type in (DailyRecallJob, SystemScoreJob, ReferenceScoreJob)
    )


def test_split_into_batches_preserves_arrival_order(spark):
    batches = [
        [row.id for row in batch.collect()]
        for batch in split_into_batches(spark.range(90), "id")
    ]
    assert sum(batches, []) == list(range(90))
    assert all(25 <= len(batch) <= 35 for batch in batches)


def test_scratch_paths_are_under_configured_folder(spark):
    shared_folder = workspace.get_shared_folder(spark)
    assert shared_folder == spark.conf.get(workspace.CHECKPOINT_SETTING, shared_folder)
    assert shared_folder in workspace.new_scratch_path(spark, "trial")


def test_temporary_table_cleanup_preserves_existing_tables(spark):
    existing_df = workspace.materialize_as_parquet(spark.range(3))
    with workspace.temporary_tables(spark):
        temp_file, *_ = workspace.materialize_as_parquet(existing_df).inputFiles()
    assert not workspace.exists(spark, temp_file)
    assert (
        existing_df.count()
        == workspace.materialize_as_parquet(existing_df).count()
        == 3
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
