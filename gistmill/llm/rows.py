"""Shared operator helpers: text UDFs, lookup joins, and bounded training samples."""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gistmill.functions.batches import batch_function, row_offsets
from gistmill.operators.skew import broadcast_if_small, top_n_per_group
from gistmill.workspace import materialize_as_parquet

BATCH_BYTE_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark applies a per-group limit before the shuffle only if the limit is at most this many rows.
_LANE_ROWS = 1000
_CHUNK_BYTES = 1 << 20


def make_text_udf(
    function: Callable[..., object], result_ddl: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``function(text, *args)`` once per row."""
    return make_batched_text_udf(
        lambda *columns: list(map(function, *columns)), result_ddl
    )


def make_batched_text_udf(
    function: Callable[..., list], result_ddl: str
) -> Callable[..., Column]:
    """Create a UDF from ``function(texts, *args)``, which maps lists of values to a list of results.

    Rows are transferred in Arrow batches and converted to Python objects in chunks of about 1 MB of text. Null text is
    passed as an empty string, and invalid UTF-8 bytes as replacement characters.

    Calling the UDF also sets ``BATCH_BYTE_LIMIT`` to 1 MB on the active session, unless it is already set.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunk_ids = (
            row_offsets(pc.binary_length(columns[0]).to_numpy())[:-1] // _CHUNK_BYTES
        )
        bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
        results = (
            function(*(column[start:end].to_pylist() for column in columns))
            for start, end in pairwise(bounds)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    def apply_udf(text: Column | str, *extra_cols: Column | str) -> Column:
        _limit_arrow_batch_bytes(SparkSession.active())
        return batch_function(process_batch, result_type)(
            make_valid_utf8(coalesce(text, lit(""))), *extra_cols
        )

    return apply_udf


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_col = _unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a materialized lookup table on its unique ``key`` and set the columns from ``build_columns(match)``.

    ``match`` is the matching lookup row as a struct, or null if there is none.
    """
    temp_col = _unused_column_name(df)
    matches = broadcast_if_small(lookup_df.select(struct("*").alias(temp_col)))
    return (
        df.join(matches, join_key == col(temp_col)["key"], "left")
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )


def bounded_sample(
    df: DataFrame,
    text_col: str,
    max_rows: int,
    max_bytes: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Sample distinct training rows, up to ``max_rows`` rows and ``max_bytes`` of ``text_col`` per stratum.

    Rows are selected by a content hash, which is added as ``draw``, so the sample does not depend on partitioning.
    Oversized texts are excluded so that they cannot use up the byte budget.
    """
    n_buckets = math.ceil(max_rows / _LANE_ROWS)
    bucket_bytes = max_bytes // n_buckets
    keys = [*strata, "lane"]
    hashed = df.withColumn("draw", xxhash64(*df.columns))
    candidates = hashed.select(
        *strata,
        "draw",
        pmod("draw", n_buckets).alias("lane"),
        octet_length(text_col).alias("bytes")
    )
    eligible = candidates.where(col("bytes") <= bucket_bytes // 4).distinct()
    top_rows = top_n_per_group(eligible, keys, ["draw"], max_rows // n_buckets)
    running_bytes = F.sum("bytes").over(Window.partitionBy(*keys).orderBy("draw"))
    sampled_hashes = materialize_as_parquet(
        top_rows.withColumn("spent", running_bytes)
        .where(col("spent") <= bucket_bytes)
        .select("draw")
    )
    return hashed.join(
        broadcast_if_small(sampled_hashes), "draw", "left_semi"
    ).distinct()


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from Spark's 64 MB default, unless it is already configured.

    Each batch is copied several times off-heap, and reused workers retain that memory. Spark reads the setting only
    when a query runs, so it must remain set for the session.
    """
    if spark.conf.get(BATCH_BYTE_LIMIT, None) is None:
        spark.conf.set(BATCH_BYTE_LIMIT, _CHUNK_BYTES)


def _unused_column_name(df: DataFrame) -> str:
    name = "_record"
    while name in map(str.lower, df.columns):
        name += "_"
    return name
