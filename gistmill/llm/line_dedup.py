"""Deduplicate repeated runs of lines using a corpus-wide suffix array. No Python code runs on the executors.

Lines are split on ``\\n``, trimmed of ASCII whitespace and compared by a 128-bit hash. Blank lines are ignored when
matching and never removed. Occurrences are ordered by ``doc_id`` (nulls first), then by line number, and the first
occurrence of every line is kept. Rows with the same id and text count as one document and get the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gistmill.functions.arrays import let
from gistmill.llm.rows import with_lookup_columns
from gistmill.llm.salting import join_salted
from gistmill.llm.suffix_array import (
    has_hot_symbol,
    rank_suffixes,
    find_repeated_segments,
    sqrt_row_count,
    suffix_classes,
    with_intervals,
)
from gistmill.workspace import materialize_as_parquet

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove from ``text`` all but the first occurrence of each run found by ``find_repeated_runs``.

    Preserves all rows and columns and sets ``n_lines_removed``. Text that is null or has nothing to remove is
    unchanged; text with every line removed becomes an empty string.
    """
    duplicate_end = when(~col("is_first"), col("pos") + col("n_lines"))
    is_duplicate = F.max(duplicate_end).over(
        Window.partitionBy("doc").orderBy("pos")
    ) > col("pos")
    duplicate_lines = (
        _lines_with_runs(documents, min_lines, min_chars)
        .withColumn("covered", is_duplicate)
        .filter("covered")
    )
    deletions = materialize_as_parquet(
        duplicate_lines.groupBy(col("doc").alias("key")).agg(
            collect_list("line_no").alias("lines")
        )
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "text": when(match.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), match["lines"])
            ),
            "n_lines_removed": coalesce(array_size(match["lines"]), lit(0)).cast(
                "long"
            ),
        }

    return with_lookup_columns(
        documents, _document_key(), deletions, build_output_columns
    )


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Return ``doc_id, line_no, n_lines, run_id, n_copies, is_first`` for each line (0-based) starting a repeated run.

    For each line, find the shortest run starting there with at least ``min_lines`` lines and ``min_chars`` characters.
    Its occurrences, within or across documents, form one suffix array interval. The run is then extended to the
    ``n_lines`` shared by all occurrences. A short line such as ``}`` is therefore removed only as part of a longer run.
    """
    run_starts = _lines_with_runs(documents, min_lines, min_chars).filter(
        col("run_id").isNotNull()
    )
    return run_starts.select(
        "doc.doc_id", "line_no", "n_lines", "run_id", "n_copies", "is_first"
    )


def _document_key() -> Column:
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _line_ids(documents: DataFrame) -> DataFrame:
    def to_line_struct(line: Column, line_no: Column) -> Column:
        symbol = struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        )
        return struct(
            line_no.alias("line_no"),
            length(line).alias("chars"),
            symbol.alias("symbol"),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)
    exploded = documents.select(_document_key().alias("doc"), "text").select(
        "doc", posexplode(lines)
    )
    return exploded.select("doc", "pos", "col.*")


def _with_min_run_length(
    segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Add ``needed``: the line count of the shortest qualifying run from each line, or null if the segment ends first."""
    segment_window = Window.partitionBy("doc", "segment")
    rows = segments.withColumn(
        "start", F.sum("chars").over(segment_window.orderBy("pos")) - col("chars")
    )
    lookahead_window = segment_window.orderBy("start").rangeBetween(
        0, max(min_chars - 1, 0)
    )
    meets_thresholds = (F.sum("chars").over(lookahead_window) >= min_chars) & (
        col("remaining") >= min_lines
    )
    min_run_length = when(
        meets_thresholds, greatest(count("*").over(lookahead_window), lit(min_lines))
    )
    return rows.withColumn("needed", min_run_length).drop("segment", "start", "chars")


def _lines_with_runs(documents: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return every repeated line, joined to the run that starts at it, if any."""
    segments = materialize_as_parquet(
        _with_min_run_length(
            find_repeated_segments(materialize_as_parquet(_line_ids(documents))),
            min_lines,
            min_chars,
        )
    )
    suffixes = rank_suffixes(segments)
    is_skewed = has_hot_symbol(segments)
    classes = materialize_as_parquet(
        suffix_classes(suffixes, "needed").filter(col("needed").isNotNull())
    )
    starts_interval = col("lcp") < col("needed")
    classes = with_intervals(
        classes, starts_interval, sqrt_row_count(segments)
    ).withColumnRenamed("interval", "run_id")
    classes = materialize_as_parquet(
        classes.withColumn(
            "shared", when(starts_interval, col("remaining")).otherwise(col("lcp"))
        )
    )
    runs = classes.groupBy("run_id").agg(
        F.min("shared").alias("n_lines"),
        F.sum("size").alias("n_copies"),
        F.min("first").alias("first"),
        count("*").alias("count"),
    )
    class_sizes = classes.select("rank", "run_id", col("size").alias("count"))
    runs_by_class = join_salted(
        class_sizes,
        runs.filter(col("n_copies") > 1),
        ["run_id"],
        ["rank"],
        "inner",
        is_skewed,
    )
    if is_skewed:
        # A hot line too short to start a run has no suffix class to salt by, so set its join key to null.
        suffixes = suffixes.withColumn(
            "rank", when(col("needed").isNotNull(), col("rank"))
        )
    lines = join_salted(
        suffixes, runs_by_class, ["rank"], ["doc", "pos"], "left", is_skewed
    )
    is_first = (col("first.doc") == col("doc")) & (col("first.pos") == col("pos"))
    return lines.withColumn("is_first", is_first)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
