"""Sessionize and summarize live reports whose sentences arrive individually and out of order."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, row_number, when, window

from gistmill.functions.text import lowercase
from gistmill.operators.sentence_tables import assemble_summary, rank_sentences
from gistmill.operators.skew import join_lookup
from gistmill.sources.tables import STEP, AppendTable, KeyedTable
from gistmill.streaming.job import StreamJob
from gistmill.workspace import materialize

SESSION_KEY = ["doc_id", "session_start"]


class SessionSummaryJob(StreamJob):
    """Maintains a summary per session: a sequence of a report's sentences with no inactivity longer than ``gap``.

    A late sentence may extend a session or merge two. Only sessions that receive new sentences are recomputed.
    """

    gap = "30 minutes"

    @cached_property
    def sentences(self) -> AppendTable:
        schema = "doc_id bigint, sent_pos int, sent_id string, sentence string, posted_at timestamp_ntz"
        return AppendTable(self.spark, f"{self.folder}/sentences", schema)

    @cached_property
    def sessions(self) -> KeyedTable:
        schema = "doc_id bigint, session_start timestamp_ntz, n_sentences int, summary string"
        return KeyedTable(self.spark, f"{self.folder}/sessions", schema, SESSION_KEY)

    def prepare(self, sentences_df: DataFrame) -> DataFrame:
        return sentences_df.filter(col("sentence").isNotNull())

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.sentences.append(step, batch_df)
        history_df = self.sentences.history_of(batch_df)
        slot = window("posted_at", self.gap)["start"]
        by_sentence = history_df.groupBy(
            *history_df.drop(STEP).columns, slot.alias("slot")
        )
        deduped_df = materialize(by_sentence.agg((F.min(STEP) == step).alias("is_new")))
        slots_df = materialize(self._slots(deduped_df))
        changed_df = join_lookup(
            deduped_df,
            slots_df.filter("changed").select(*SESSION_KEY, "slot"),
            ["doc_id", "slot"],
            ["sent_id"],
        )
        ranked_df = rank_sentences(
            changed_df, self.analyzer, self.settings, SESSION_KEY
        )
        summary = lowercase(assemble_summary(col("chosen")))
        summaries_df = ranked_df.groupBy(*SESSION_KEY, "n_sentences").agg(
            summary.alias("summary")
        )
        superseded_df = slots_df.filter(col("former_start") > col("session_start"))
        self.sessions.merge(
            step,
            summaries_df,
            superseded_df.withColumn("session_start", col("former_start")),
        )

    def result(self) -> DataFrame:
        session_no = row_number().over(
            Window.partitionBy("doc_id").orderBy("session_start")
        )
        return self.sessions.read().select(
            "doc_id", session_no.alias("session_no"), "n_sentences", "summary"
        )

    def _slots(self, sentences_df: DataFrame) -> DataFrame:
        """Sessionize by slot: a tumbling window of length ``gap``, whose sentences always belong to one session.

        The slot count is bounded by a report's duration regardless of its sentence count, so window partitions stay small.
        ``former_start`` is set on slots that started a session before the current batch arrived.
        """
        old_posted_at = when(~col("is_new"), col("posted_at"))
        slots_df = sentences_df.groupBy("doc_id", "slot").agg(
            F.min("posted_at").alias("first"),
            F.max("posted_at").alias("last"),
            F.min(old_posted_at).alias("old_first"),
            F.max(old_posted_at).alias("old_last"),
            bool_or("is_new").alias("is_new"),
        )
        doc_window = Window.partitionBy("doc_id").orderBy("slot")

        def detect_session_start(first_col: str, last_col: str) -> Column:
            prev_end = F.max(last_col).over(
                doc_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return when(
                prev_end.isNull()
                | (col(first_col) > prev_end + expr(f"INTERVAL {self.gap}")),
                col(first_col),
            )

        return (
            slots_df.withColumns(
                {
                    "opening": detect_session_start("first", "last"),
                    "former_start": detect_session_start("old_first", "old_last"),
                }
            )
            .withColumn("session_start", F.max("opening").over(doc_window))
            .withColumn(
                "changed", bool_or("is_new").over(Window.partitionBy(SESSION_KEY))
            )
        )
