"""Read and write the plain-text record formats ``(doc_id,(summary,headline))`` and ``(doc_id,recall)``.

Values are not quoted or escaped, so a summary record cannot always be parsed back into its fields. Prefer Parquet
if the consumer supports it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    split,
)

from gistmill.workspace import verbatim


def write_summary_records(
    summaries_df: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Write ``doc_id, summary, headline`` rows to a new folder. A null headline becomes the string ``null``."""
    _write(
        summaries_df,
        format_string("(%s,(%s,%s))", "doc_id", "summary", "headline"),
        folder,
        single_file,
    )


def write_score_records(
    scores_df: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Write ``doc_id, recall`` rows to a new folder at full precision. A null recall becomes ``NaN``."""
    recall = coalesce("recall", lit(float("nan"))).cast("string")
    _write(scores_df, format_string("(%s,%s)", "doc_id", recall), folder, single_file)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` into a ``line`` column, one row per physical line."""
    return spark.read.text(verbatim(folder)).toDF("line")


def read_summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first physical line of each summary record as ``doc_id, summary_line``."""
    doc_id = regexp_extract("line", r"\A\((-?\d+),\(", 1).try_cast("bigint")
    return (
        read_lines(spark, folder)
        .select(doc_id.alias("doc_id"), col("line").alias("summary_line"))
        .dropna()
    )


def read_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the ``doc_id, recall`` rows written by ``write_score_records``."""
    fields = split(btrim("line", lit("()")), ",")
    return read_lines(spark, folder).select(
        fields[0].cast("bigint").alias("doc_id"),
        nullif(fields[1], lit("NaN")).cast("double").alias("recall"),
    )


def _write(df: DataFrame, record: Column, folder: str, single_file: bool) -> None:
    records_df = df.select(record)
    # Use repartition rather than coalesce, which would run the upstream computation in the single write task.
    (records_df.repartition(1) if single_file else records_df).write.text(folder)
