"""Queries that replay a stored feed through a streaming job and return its final result.

The feed is replayed in several batches. The job stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gistmill.sources.article_csv import with_file_ids
from gistmill.sources.corpus import Corpus
from gistmill.streaming.articles import (
    CsvSummaryJob,
    CurrentSummaryJob,
    StorySummaryJob,
)
from gistmill.streaming.job import StreamJob
from gistmill.streaming.monitors import DailyRecallJob, SystemScoreJob
from gistmill.streaming.references import ReferenceScoreJob
from gistmill.streaming.replay import replay_table, replay_uploads
from gistmill.streaming.sessions import SessionSummaryJob
from gistmill.workspace import new_scratch_path


def stream_csv_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a directory for article CSV files, and summarize and score each article as it arrives."""
    corpus = Corpus(spark, data_dir)
    return with_file_ids(
        _run_stream_job(
            CsvSummaryJob, corpus, replay_uploads(corpus.table("article_files"))
        )
    )


def stream_current_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the summary of each article's latest version, handling late and duplicate updates and deletes."""
    corpus = Corpus(spark, data_dir)
    summaries = _run_stream_job(
        CurrentSummaryJob,
        corpus,
        replay_table(corpus.table("article_changes"), "received_at"),
    )
    return summaries.select("doc_id", "change_id", "summary", "recall")


def stream_daily_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor headline recall per outlet and day, separately counting versions that arrive more than a day late."""
    corpus = Corpus(spark, data_dir)
    return _run_stream_job(
        DailyRecallJob,
        corpus,
        replay_table(corpus.table("article_changes"), "received_at"),
    )


def stream_system_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each system's mean similarity over a seven-day sliding window as its submissions arrive."""
    corpus = Corpus(spark, data_dir)
    return _run_stream_job(
        SystemScoreJob,
        corpus,
        replay_table(corpus.table("summary_pairs"), "received_at"),
    )


def stream_live_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session window of a live report, recomputing it when late sentences change the session."""
    corpus = Corpus(spark, data_dir)
    return _run_stream_job(
        SessionSummaryJob,
        corpus,
        replay_table(corpus.table("live_sentences"), "received_at"),
    )


def stream_story_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each story's summary as its articles arrive. Articles are replayed in ID order."""
    corpus = Corpus(spark, data_dir)
    return _run_stream_job(
        StorySummaryJob,
        corpus,
        replay_table(corpus.articles("story_id", "published_at"), "doc_id"),
    )


def stream_reference_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join generated summaries to reference summaries submitted within three days of publication, and score them."""
    corpus = Corpus(spark, data_dir)
    articles = replay_table(corpus.articles("published_at"), "doc_id")
    return _run_stream_job(
        ReferenceScoreJob,
        corpus,
        articles,
        replay_table(corpus.table("summary_pairs"), "received_at"),
    )


def _run_stream_job(
    job_class: type[StreamJob], corpus: Corpus, *feeds: Iterable[DataFrame]
) -> DataFrame:
    parallelism = corpus.spark.sparkContext.defaultParallelism
    job = job_class(
        corpus.spark,
        new_scratch_path(corpus.spark, "stream"),
        corpus.analyzer,
        partitions=parallelism,
    )
    for streams in zip(*feeds):
        job.catch_up(*streams)
    return job.result()
