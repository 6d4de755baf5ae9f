"""Split large CSV files into records in parallel, with memory use that scales with record size, not file size.

A newline inside quotes does not end a record, and a task reading a block from the middle of a file cannot know whether
it starts inside quotes. Each task therefore tracks the parser state for both cases. A prefix scan over one row per
block then resolves the actual start state, and only the chunks of records that cross a boundary are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    last,
    left,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from gistmill.operators.skew import join_lookup
from gistmill.workspace import materialize_as_parquet

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'

# Parser state: the number of records started so far in the block, and whether a quote is open before and after a chunk.
_PARSE_STATE_TYPE = pa.struct(
    [("begun", pa.int32()), ("continues", pa.bool_()), ("open", pa.bool_())]
)
_CHUNK_SCHEMA = (
    "file string, size long, block long, piece_no long, text string, bytes long, "
    "readings array<struct<begun: int, continues: boolean, open: boolean>>"
)


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines from a text source split only on ``\\n`` into ``file, record_no, record``, numbered from 0."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, F.length(value) - 1)).otherwise(value)
    flagged_df = lines_df.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        line.alias("line"),
        (octet_length("value") + 1).alias("bytes"),
        value.rlike(_ENDS_IN_QUOTES).alias("opens"),
        concat(lit('"'), value).rlike(_ENDS_IN_QUOTES).alias("stays_open"),
    )
    chunks_df = materialize_as_parquet(flagged_df.mapInArrow(_pieces, _CHUNK_SCHEMA))
    indexed_df = join_lookup(
        chunks_df,
        _compute_block_start_states(chunks_df),
        ["file", "block"],
        ["piece_no"],
    )
    indexed_df = indexed_df.withColumn(
        "reading", col("readings")[col("starts_open").cast("int")]
    )
    indexed_df = indexed_df.withColumn(
        "record_no", (col("records_before") + col("reading.begun") - 1).cast("int")
    )

    is_partial = col("reading.continues") | col("reading.open")
    parts = sort_array(
        collect_list(struct("block", "piece_no", "text", "reading.open"))
    )
    # An unterminated quoted field also includes the file's trailing newline.
    suffix = when(
        element_at(parts, -1)["open"] & col("ends_with_break"), "\n"
    ).otherwise("")
    merged = indexed_df.filter(is_partial).groupBy(
        "file", "record_no", "ends_with_break"
    )
    merged = merged.agg(
        concat(array_join(parts["text"], "\n"), suffix).alias("record")
    ).drop("ends_with_break")
    return merged.union(
        indexed_df.filter(~is_partial & (col("text") != "")).select(
            "file", "record_no", "text"
        )
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive lines of a block into a chunk while they belong to one record under both start states."""
    current_block, chunk_no = None, 0
    for batch in batches:
        offsets, sizes, states = [], [], []
        input_cols = ("file_path", "file_block_start", "bytes", "opens", "stays_open")
        rows = zip(
            pc.binary_length(batch["line"]).to_pylist(),
            *(batch[name].to_pylist() for name in input_cols),
        )
        for row_index, (length, file, block_start, size, *open_after) in enumerate(
            rows
        ):
            if (file, block_start) != current_block:
                current_block, record_counts, in_quotes = (
                    (file, block_start),
                    [0, 0],
                    [False, True],
                )
            if row_index == 0 or not all(in_quotes):
                offsets.append(row_index)
                sizes.append(0)
                states.append(None)
                open_before = in_quotes
            record_counts = [
                count + (length > 0 and not quoted)
                for count, quoted in zip(record_counts, in_quotes)
            ]
            in_quotes = [open_after[quoted] for quoted in in_quotes]
            sizes[-1] += size
            states[-1] = list(zip(record_counts, open_before, in_quotes))
        texts = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(batch)], batch["line"]), "\n"
        )
        chunk_ids = range(chunk_no, chunk_no := chunk_no + len(offsets))
        id_cols = [column.take(offsets) for column in batch.columns[:3]]
        columns = [
            *id_cols,
            pa.array(chunk_ids),
            texts,
            pa.array(sizes),
            pa.array(states, pa.list_(_PARSE_STATE_TYPE)),
        ]
        yield pa.record_batch(
            columns, ["file", "size", "block", "piece_no", "text", "bytes", "readings"]
        )


def _compute_block_start_states(chunks_df: DataFrame) -> DataFrame:
    """Return ``file, block, starts_open, records_before, ends_with_break`` for each block."""
    blocks_df = chunks_df.groupBy("file", "size", "block").agg(
        max_by("readings", "piece_no").alias("ends"), F.sum("bytes").alias("bytes")
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def over_preceding(agg_expr: Column) -> Column:
        return coalesce(agg_expr.over(preceding_window), lit(0))

    # A block either resets the quote state regardless of its start state, preserves it, or flips it.
    end_if_closed, end_if_open = (
        col("ends")[start_state]["open"].cast("int") for start_state in (0, 1)
    )
    blocks_df = blocks_df.withColumn(
        "flips", over_preceding(count_if(end_if_closed > end_if_open))
    )
    last_reset = over_preceding(
        last(
            when(end_if_closed == end_if_open, end_if_closed + col("flips")),
            ignorenulls=True,
        )
    )
    blocks_df = blocks_df.withColumn(
        "starts_open", (last_reset + col("flips")) % 2 == 1
    )
    # The reader drops a byte-order mark, which is three bytes.
    unread_bytes = col("size") - F.sum("bytes").over(file_window)
    return blocks_df.select(
        "file",
        "block",
        "starts_open",
        over_preceding(
            F.sum(col("ends")[col("starts_open").cast("int")]["begun"])
        ).alias("records_before"),
        unread_bytes.isin(0, 3).alias("ends_with_break"),
    )
