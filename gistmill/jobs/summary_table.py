"""A persisted table of current summaries, updated incrementally from an article change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from gistmill.functions.text import Analyzer
from gistmill.operators.evaluation import with_recall
from gistmill.operators.skew import top_n_per_group
from gistmill.operators.summarizers import summarize_any_length
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings
from gistmill.sources.tables import DELETED, KeyedTable

DELETE = "delete"

_SCHEMA = "doc_id bigint, summary string, headline string, recall double, changed_at timestamp_ntz, change_id bigint"
_VERSION = ("changed_at", "change_id")


class SummaryTable(KeyedTable):
    """The summary and score of each article's latest version, determined by ``changed_at``, then ``change_id``.

    Out-of-order and duplicate changes are supported. Any change supersedes the version loaded from the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        analyzer: Analyzer,
        settings: RankSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, _SCHEMA, DOC_KEY, _VERSION)
        self.analyzer = analyzer
        self.settings = settings

    def load(self, articles: DataFrame) -> None:
        """Summarize an archive of articles and merge the results into the table."""
        unversioned = self._summarize(articles).withColumns(
            {name: lit(None) for name in _VERSION}
        )
        self.merge(self.last_step() + 1, unversioned)

    def apply(self, changes: DataFrame, step: int | None = None) -> None:
        """Merge a batch of changes, summarizing only the latest version of each article in the batch.

        An article is deleted if its latest change is a delete or its text is too short to summarize.
        """
        latest_changes = top_n_per_group(
            changes, DOC_KEY, [desc(name) for name in _VERSION], 1
        )
        summaries = self._summarize(
            latest_changes.filter(col("change_type") != DELETE), changes
        )
        rows = latest_changes.select("doc_id", *_VERSION).join(
            summaries.hint("merge"), "doc_id", "left"
        )
        self.append(
            self.last_step() + 1 if step is None else step,
            rows.withColumn(DELETED, col("summary").isNull()),
        )

    def _summarize(
        self, articles: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        documents = articles.select("doc_id", "headline", "text")
        scored = with_recall(
            summarize_any_length(
                documents, self.analyzer, self.settings, drawn_from=source_df
            )
        )
        return scored.select("doc_id", "summary", "headline", "recall")
