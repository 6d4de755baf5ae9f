"""Streaming jobs for articles: file uploads, updates and deletes, and incremental story summaries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gistmill.jobs.summary_table import SummaryTable
from gistmill.operators.evaluation import with_recall
from gistmill.operators.summarizers import (
    compute_story_sizes,
    summarize_any_length,
    summarize_stories,
)
from gistmill.sources.article_csv import (
    RECORD_KEY,
    filter_accepted_records,
    read_micro_batch,
    rejected_records,
    get_small_file_settings,
    store_records,
)
from gistmill.sources.tables import AppendTable, KeyedTable
from gistmill.streaming.job import StreamJob
from gistmill.workspace import materialize


class CsvSummaryJob(StreamJob):
    """Summarizes and scores the files from ``article_csv.stream_files``, and quarantines malformed records."""

    @cached_property
    def summaries(self) -> AppendTable:
        schema = "file string, record_no int, summary string, recall double"
        return AppendTable(self.spark, f"{self.folder}/summaries", schema)

    @cached_property
    def rejected(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/rejected",
            "file string, record_no int, record string",
        )

    def session_defaults(self) -> dict[str, str]:
        return super().session_defaults() | get_small_file_settings(self.spark)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        records_df = store_records(read_micro_batch(batch_df))
        self.rejected.append(step, rejected_records(records_df))
        articles_df = filter_accepted_records(records_df).drop("title")
        summaries_df = summarize_any_length(
            articles_df, self.analyzer, self.settings, RECORD_KEY
        )
        self.summaries.append(step, with_recall(summaries_df))

    def result(self) -> DataFrame:
        return self.summaries.read()


class CurrentSummaryJob(StreamJob):
    """Keeps a ``SummaryTable`` up to date from a stream of article changes."""

    @cached_property
    def summaries(self) -> SummaryTable:
        return SummaryTable(
            self.spark, f"{self.folder}/summaries", self.analyzer, self.settings
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.summaries.apply(batch_df, step)

    def result(self) -> DataFrame:
        return self.summaries.read()


class StorySummaryJob(StreamJob):
    """Keeps each story's summary up to date, recomputing only the stories affected by each micro-batch."""

    @cached_property
    def articles(self) -> AppendTable:
        schema = (
            "story_id bigint, doc_id bigint, published_at timestamp_ntz, text string"
        )
        return AppendTable(self.spark, f"{self.folder}/articles", schema)

    @cached_property
    def summaries(self) -> KeyedTable:
        schema = "story_id bigint, n_articles bigint, summary string"
        return KeyedTable(self.spark, f"{self.folder}/summaries", schema, ["story_id"])

    def prepare(self, articles_df: DataFrame) -> DataFrame:
        return articles_df.filter(col("story_id").isNotNull())

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.articles.append(step, batch_df)
        # Spark does not reuse shuffles that depend on the cached batch, so materialize the IDs. Otherwise each branch
        # of the ranking plan would regroup the articles by story.
        story_ids_df = materialize(batch_df.select("story_id"))
        history_df = self.articles.history_of(story_ids_df)
        # Aggregate before the join, so that computing story sizes does not shuffle the article text.
        candidates_df = self.articles.buckets_of(story_ids_df, before=step).union(
            self.articles.as_stored(step, batch_df)
        )
        sizes_df = compute_story_sizes(candidates_df).join(
            story_ids_df.distinct(), "story_id", "left_semi"
        )
        # Stories only gain sentences, so a summary never needs to be deleted.
        self.summaries.merge(
            step,
            summarize_stories(
                history_df, self.analyzer, settings=self.settings, sizes=sizes_df
            ),
        )

    def result(self) -> DataFrame:
        return self.summaries.read()
