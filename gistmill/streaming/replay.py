"""Replay archived tables through a streaming job in micro-batches, for backfills or testing."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from gistmill.sources.article_csv import stream_files, write_uploads
from gistmill.workspace import new_scratch_path, verbatim

N_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, n_batches: int = N_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` roughly equal batches, ordered by a non-null timestamp or numeric column."""
    arrival = col(arrival_col)
    arrival = (
        arrival.cast("timestamp")
        if dict(df.dtypes)[arrival_col].startswith("timestamp")
        else arrival
    ).cast("double")
    percentiles = [i / n_batches for i in range(1, n_batches + 1)]
    split_points = (
        df.agg(percentile_approx(arrival, percentiles, 100)).first()[0]
        or [0.0] * n_batches
    )
    bounds = [-float("inf"), *split_points[:-1], float("inf")]
    return [
        df.filter((arrival > low) & (arrival <= high)) for low, high in pairwise(bounds)
    ]


def replay_table(
    df: DataFrame, arrival_col: str, n_batches: int = N_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Append batches to a new source directory, yielding a streaming DataFrame over it after each write."""
    spark = df.sparkSession
    source_dir = new_scratch_path(df.sparkSession, "inbox")
    for batch_df in split_into_batches(df, arrival_col, n_batches):
        batch_df.write.mode("append").parquet(source_dir)
        yield spark.readStream.schema(df.schema).parquet(verbatim(source_dir))


def replay_uploads(
    uploads_df: DataFrame, n_batches: int = N_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Like ``replay_table``, but write the uploads as CSV files and stream their paths."""
    spark = uploads_df.sparkSession
    source_dir = new_scratch_path(uploads_df.sparkSession, "inbox")
    for batch_df in split_into_batches(uploads_df, "received_at", n_batches):
        write_uploads(batch_df, source_dir)
        yield stream_files(spark, source_dir)
