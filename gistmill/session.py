"""A Spark session tuned for text processing. These settings do not affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_SETTINGS = {
    # Text needs far more CPU per byte than typical tabular data, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The term weight window already sorts by document, so the following aggregation needs no extra sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Limit queries for rare rows, such as oversized texts, need a full scan, so start with more than one partition.
    "spark.sql.limit.initialNumPartitions": "64",
    # Reuse generated code across queries, passes and micro-batches that run the same stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs and long-running streams would otherwise accumulate checkpoints until the application ends.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "gistmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
