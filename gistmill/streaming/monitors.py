"""Streaming jobs that monitor summary quality.

To deduplicate changes and pairs however late a duplicate arrives, these jobs keep every ID in Spark's state store,
which is RocksDB unless the session configures another provider.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    to_date,
    try_divide,
    window,
)

from gistmill.jobs.summary_table import DELETE
from gistmill.operators.evaluation import (
    distinct_pairs,
    with_pair_similarity,
    with_recall,
)
from gistmill.operators.textrank import summarize
from gistmill.sources.tables import AppendTable, KeyedTable
from gistmill.streaming.job import StreamJob


class DailyRecallJob(StreamJob):
    """Computes headline recall per outlet and day from a stream of article changes.

    Every change except a delete is a version. Versions delayed by more than ``late_after`` are counted but not scored.
    """

    late_after = "24 HOURS"

    @cached_property
    def figures(self) -> AppendTable:
        """Partial aggregates (counts and sums) from each batch, by outlet and day."""
        schema = "outlet string, day date, n_versions bigint, n_late bigint, n_scored bigint, recall_sum double"
        return AppendTable(self.spark, f"{self.folder}/figures", schema)

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("changed_at") + expr(
            f"INTERVAL {self.late_after}"
        )
        return (
            changes_df.filter(col("change_type") != DELETE)
            .withColumns({"day": to_date("changed_at"), "is_late": is_late})
            .select("change_id", "outlet", "day", "is_late", "headline", "text")
            .dropDuplicates(["change_id"])
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        scored_df = with_recall(
            summarize(
                batch_df.filter(~col("is_late")),
                self.analyzer,
                self.settings,
                ["change_id"],
            )
        )
        metrics_df = (
            batch_df.select("outlet", "day", "is_late")
            .unionByName(
                scored_df.select("outlet", "day", "recall"), allowMissingColumns=True
            )
            .groupBy("outlet", "day")
            .agg(
                count_if(~col("is_late")).alias("n_versions"),
                count_if("is_late").alias("n_late"),
                count("recall").alias("n_scored"),
                F.sum("recall").alias("recall_sum"),
            )
        )
        self.figures.append(step, metrics_df)

    def result(self) -> DataFrame:
        counts = [
            F.sum(name).alias(name) for name in ("n_versions", "n_late", "n_scored")
        ]
        mean_recall = try_divide(F.sum("recall_sum"), F.sum("n_scored"))
        return (
            self.figures.read()
            .groupBy("outlet", "day")
            .agg(*counts, mean_recall.alias("mean_recall"))
        )


class SystemScoreJob(StreamJob):
    """Computes mean summary-pair similarity per system over 7-day sliding windows that start every midnight."""

    output_mode = "update"

    @cached_property
    def windows(self) -> KeyedTable:
        schema = "system_name string, window_start date, n_pairs bigint, n_scored bigint, mean_similarity double"
        return KeyedTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            ["system_name", "window_start"],
        )

    def prepare(self, pairs_df: DataFrame) -> DataFrame:
        scored_df = with_pair_similarity(
            distinct_pairs(pairs_df.dropna(subset=["system_name"])), self.analyzer
        )
        return scored_df.groupBy(
            "system_name", window("submitted_at", "7 days", "1 day")
        ).agg(
            count("*").alias("n_pairs"),
            count("similarity").alias("n_scored"),
            avg("similarity").alias("mean_similarity"),
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.windows.merge(
            step, batch_df.withColumn("window_start", to_date("window.start"))
        )

    def result(self) -> DataFrame:
        return self.windows.read()
