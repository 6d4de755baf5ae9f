"""Score a stream of generated summaries against the stream of human-written references submitted later."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from gistmill.functions.scores import text_similarity
from gistmill.operators.evaluation import distinct_pairs
from gistmill.operators.skew import HotKeys
from gistmill.operators.summarizers import summarize_any_length
from gistmill.sources.tables import STEP, AppendTable
from gistmill.streaming.job import StreamJob
from gistmill.workspace import materialize


class ReferenceScoreJob(StreamJob):
    """Summarizes a stream of articles and joins them to pairs submitted in the ``within`` interval after publication.

    Each pair is scored once, comparing both the generated and the submitted summary to the reference. Either side may
    arrive first and be arbitrarily late, so a stream-stream join could never evict state. Instead, both sides are
    stored in Parquet, and each batch is joined to the other side's history.
    """

    within = "72 HOURS"

    @cached_property
    def summaries(self) -> AppendTable:
        schema = "doc_id bigint, published_at timestamp_ntz, summary string"
        return AppendTable(self.spark, f"{self.folder}/summaries", schema)

    @cached_property
    def pairs(self) -> AppendTable:
        schema = "doc_id bigint, pair_id bigint, submitted_at timestamp_ntz, predicted_summary string, true_summary string"
        return AppendTable(self.spark, f"{self.folder}/pairs", schema)

    @cached_property
    def matches(self) -> AppendTable:
        schema = "pair_id bigint, doc_id bigint, own_similarity double, submitted_similarity double"
        return AppendTable(self.spark, f"{self.folder}/matches", schema)

    def prepare(self, articles_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        valid_df = articles_df.select("doc_id", "published_at", "text").dropna()
        return valid_df.unionByName(
            distinct_pairs(pairs_df.dropna(subset=["doc_id"])), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        is_pair = col("pair_id").isNotNull()
        is_new = col(STEP) == step
        articles_df = batch_df.filter(~is_pair).select("doc_id", "published_at", "text")
        self.summaries.append(
            step, summarize_any_length(articles_df, self.analyzer, self.settings)
        )
        self.pairs.append(step, batch_df.filter(is_pair))

        # Only a new article can produce a new match for an earlier pair. Materialize those pairs once, for both
        # hot key detection and the join.
        earlier_pairs_df = materialize(self.pairs.history_of(articles_df, before=step))
        pairs_df = earlier_pairs_df.unionByName(
            self.pairs.as_stored(step, batch_df.filter(is_pair))
        )
        pairs_df = pairs_df.withColumn("new_pair", is_new).drop(STEP)
        summaries_df = (
            self.summaries.history_of(batch_df)
            .withColumn("new_summary", is_new)
            .drop(STEP)
        )
        deadline = col("published_at") + expr(f"INTERVAL {self.within}")
        matched_df = (
            HotKeys(pairs_df, ["doc_id"], size=octet_length("true_summary"))
            .join(pairs_df, summaries_df, spread_by=["pair_id"])
            .filter(col("submitted_at").between(col("published_at"), deadline))
            .filter(col("new_pair") | col("new_summary"))
        )
        similarity_cols = {
            "own_similarity": text_similarity("summary", "true_summary", self.analyzer),
            "submitted_similarity": text_similarity(
                "predicted_summary", "true_summary", self.analyzer
            ),
        }
        self.matches.append(step, matched_df.withColumns(similarity_cols))

    def result(self) -> DataFrame:
        return self.matches.read()
