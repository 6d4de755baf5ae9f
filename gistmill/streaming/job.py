"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gistmill.functions.text import Analyzer
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.workspace import temporary_tables

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing saves only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to its tables, using the batch ID as the step number.

    After a failure Spark replays the last batch with the same ID, and any table that has already committed that
    step skips it.

    ``partitions`` overrides the session's shuffle partition count for this job. Spark fixes that count when a stream
    first starts and never coalesces state partitions, so use about one per core.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        analyzer: Analyzer,
        settings: RankSettings = DEFAULT_SETTINGS,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.analyzer = analyzer
        self.settings = settings
        self.partitions = partitions

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones. By default, return the single input as is."""
        (stream_df,) = streams
        return stream_df

    def session_defaults(self) -> dict[str, str]:
        """Return the job's default Spark settings. Values already set on the session take precedence."""
        return STATE_STORE_SETTINGS

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: int) -> None:
        """Process one micro-batch of the prepared stream and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        By default, each micro-batch starts as soon as the previous one finishes.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        conf = self.spark.conf
        original_partitions = conf.get(SHUFFLE_PARTITIONS)
        missing_conf = {
            name: value
            for name, value in self.session_defaults().items()
            if conf.get(name, None) is None
        }
        # A query copies the session config when it starts, so the original values can be restored afterwards.
        conf.set(SHUFFLE_PARTITIONS, self.partitions or original_partitions)
        for name, value in missing_conf.items():
            conf.set(name, value)
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            conf.set(SHUFFLE_PARTITIONS, original_partitions)
            for name in missing_conf:
                conf.unset(name)

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, step: int) -> None:
        # Consume the whole batch exactly once, so that Spark's state advances even if the step is already committed.
        batch_df.persist()
        try:
            if batch_df.count():
                with temporary_tables(self.spark):
                    self.apply(batch_df, step)
        finally:
            batch_df.unpersist()
