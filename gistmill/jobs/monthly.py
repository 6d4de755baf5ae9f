"""Resumable batch job that summarizes an archive month by month and can be interrupted at any point."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, explode, lit, to_date
from pyspark.sql.types import StructType

from gistmill.functions.text import Analyzer
from gistmill.operators.evaluation import with_recall
from gistmill.operators.summarizers import summarize_any_length
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources.tables import AppendTable, create_empty_df
from gistmill.workspace import glob, publish, new_unique_path, verbatim

UNKNOWN_MONTH = "unknown"

_SCHEMA = "doc_id bigint, month string, summary string, recall double"


def month_of(timestamp: Column | str) -> Column:
    """Return the month of a timestamp as ``YYYY-MM``, or null."""
    return date_format(to_date(timestamp), "yyyy-MM")


class MonthlySummaries:
    """A table of summaries and scores partitioned by month, with a commit log of completed months.

    Each pass writes to a staging folder, moves the completed files into the ``month=`` partitions, and then commits
    its months. Partial files therefore never reach the table, and the next run writes only the rows missing from an
    uncommitted month. The table is plain Parquet with no duplicate articles, so any reader can use it directly.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_folder = f"{folder}/summaries"
        self.ledger = AppendTable(spark, f"{folder}/finished", "month string")

    def finished(self) -> set[str]:
        """Return the months recorded as completed in the commit log."""
        return {row.month for row in self.ledger.read().collect()}

    def run(
        self,
        articles: DataFrame,
        analyzer: Analyzer,
        settings: RankSettings = DEFAULT_SETTINGS,
        months_per_pass: int = 1,
        stop_after: int | None = None,
    ) -> list[str]:
        """Summarize up to ``stop_after`` pending months, oldest first, and return the months processed.

        A larger ``months_per_pass`` means fewer scans of the archive, but more lost work if a run is interrupted.
        """
        month_col = coalesce(month_of("published_at"), lit(UNKNOWN_MONTH))
        dated_articles = articles.select(
            "doc_id", "headline", "text", "published_at", month_col.alias("month")
        )
        min_max_aggs = [
            agg_func("published_at").cast("string") for agg_func in (F.min, F.max)
        ]
        ranges = {
            month: bounds
            for month, *bounds in dated_articles.groupBy("month")
            .agg(*min_max_aggs)
            .collect()
        }
        pending_months = sorted(ranges.keys() - self.finished())[:stop_after]
        for start in range(0, len(pending_months), months_per_pass):
            months = pending_months[start : start + months_per_pass]
            batch = dated_articles.filter(
                reduce(
                    operator.or_,
                    [_published_within(*ranges[month]) for month in months],
                )
            )
            unprocessed = batch.join(self._rows_of(months), "doc_id", "left_anti")
            self._write(
                with_recall(summarize_any_length(unprocessed, analyzer, settings)),
                months,
            )
            log_entries = self.spark.range(1, numPartitions=1).select(
                explode(lit(months)).alias("month")
            )
            self.ledger.append(self.ledger.last_step() + 1, log_entries)
        return pending_months

    def read(self) -> DataFrame:
        """Return ``doc_id, month, summary, recall`` for all completed months."""
        return self._rows_of(self.finished())

    def _rows_of(self, months: Iterable[str]) -> DataFrame:
        schema = StructType.fromDDL(_SCHEMA)
        suffixes = tuple(f"/month={month}" for month in months)
        paths = [
            verbatim(path)
            for path in glob(self.spark, self.table_folder, "*")
            if path.endswith(suffixes)
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.table_folder)
        return (
            reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        ).select(schema.names)

    def _write(self, scored: DataFrame, months: Iterable[str]) -> None:
        staging_path = new_unique_path(self.spark, f"{self.folder}/staging/pass")
        scored.select("doc_id", "month", "summary", "recall").write.partitionBy(
            "month"
        ).parquet(staging_path)
        for month in months:
            for file in glob(self.spark, staging_path, f"month={month}/*.parquet"):
                publish(self.spark, file, f"{self.table_folder}/month={month}")


def _published_within(start: str | None, end: str | None) -> Column:
    """Build a month's filter on the raw ``published_at`` column, which allows Parquet predicate pushdown."""
    return (
        col("published_at").isNull()
        if start is None
        else col("published_at").between(start, end)
    )
