"""Similarity matrices as CSV edge lists with the header ``doc_id,sent_id_1,sent_id_2,similarity``."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.sources.corpus import SCHEMAS

# IDs may contain newlines, so files are not splittable. This limit keeps each file small enough for one task.
_ROWS_PER_FILE = 2_000_000


def write_edge_lists(edges_df: DataFrame, folder: str) -> None:
    """Write edge lists to a new folder, preserving IDs exactly."""
    writer = edges_df.select("doc_id", "sent_id_1", "sent_id_2", "similarity").write
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_edge_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read edge lists. Sentence IDs are strings, so ``007`` and ``7`` differ; only an unquoted empty field is null."""
    return spark.read.csv(
        path,
        SCHEMAS["sentence_edges"],
        header=True,
        escape='"',
        multiLine=True,
        nullValue="\0",
        mode="FAILFAST",
    )
