"""Tests that text UDFs receive small Arrow batches regardless of partition size. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gistmill.functions.batches import batch_function
from gistmill.llm.rows import make_text_udf

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS, TEXT_BYTES = 2000, 8000


def measure_max_batch_bytes(spark):
    """Return the text bytes in the largest batch sent to a Python worker, measured by a UDF run alongside a text UDF."""
    texts_df = spark.range(N_TEXTS, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, ' word') as text"
    )
    batch_size_udf = batch_function(
        lambda batch: pa.array([len(batch)] * len(batch)), LongType()
    )
    sizes_df = texts_df.select(
        make_text_udf(len, "long")("text").alias("length"),
        batch_size_udf("text").alias("batch_rows"),
    )
    total_length, max_batch_rows = sizes_df.agg(
        F.sum("length"), F.max("batch_rows")
    ).first()
    assert total_length == N_TEXTS * TEXT_BYTES
    return max_batch_rows * TEXT_BYTES


def test_default_batch_size_is_about_one_megabyte(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert measure_max_batch_bytes(spark) <= (1 << 20) + TEXT_BYTES


def test_session_batch_size_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_SETTING: "64m"})
    assert measure_max_batch_bytes(spark) == N_TEXTS * TEXT_BYTES
