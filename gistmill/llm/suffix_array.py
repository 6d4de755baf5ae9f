"""Suffix array and longest common prefix (LCP) construction using DataFrame operations only.

Input sequences are rows of ``doc, pos, symbol``. A symbol that occurs once cannot be part of a repeat, so it is dropped
and ends a *segment*; suffixes run to the end of their segment. Equal suffixes form an equivalence *class*, whose
``rank`` is its start index in the suffix array.

Suffixes are counted per class before any sorting, and prefix sums over n values are computed in two levels of about
sqrt(n) values each. The joins back to the suffixes are salted using those counts. As a result, a task may receive all
suffixes of one document, but never all suffixes of a frequent symbol.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gistmill.llm.salting import join_salted, salt_bucket_count
from gistmill.workspace import materialize_as_parquet

_END_OF_SEGMENT = -1


def find_repeated_segments(symbols: DataFrame) -> DataFrame:
    """Filter a materialized table to the rows whose symbol repeats, and rank them by that symbol alone.

    Replaces ``symbol`` with that rank. Adds ``segment``, its ``length``, ``remaining`` (symbols left in the segment,
    including this one), ``before`` (the previous symbol, null at the start of a segment) and ``hot`` (whether the
    symbol is a hot key).
    """
    counts = symbols.groupBy("symbol").count().filter(col("count") > 1)
    ranks = _with_offsets(
        counts, [], "symbol", pmod(xxhash64("symbol"), sqrt_row_count(symbols))
    )
    ranks = ranks.withColumn("hot", salt_bucket_count(symbols.sparkSession) > 1)
    ranked = (
        join_salted(symbols, ranks, ["symbol"], ["doc", "pos"])
        .withColumn("symbol", col("offset"))
        .drop("offset")
    )
    ranked = (
        ranked.repartition("doc")
        .distinct()
        .withColumn("segment", col("pos") - row_number().over(_text_order_window()))
    )
    segment_window = Window.partitionBy("doc", "segment")
    return ranked.withColumns(
        {
            "length": count("*").over(segment_window),
            "remaining": F.max("pos").over(segment_window) - col("pos") + 1,
            "before": lag("symbol").over(segment_window.orderBy("pos")),
        }
    )


def rank_suffixes(segments: DataFrame) -> DataFrame:
    """Add ``rank`` to the materialized result of ``find_repeated_segments``.

    Uses prefix doubling (Manber and Myers, 1993): each iteration sorts the suffixes by a prefix twice as long as the
    last, until no rank changes. Segments shorter than the prefix are final and skip later iterations. ``split`` is the
    prefix length already sorted when a suffix's rank last changed, or 0 if it never did.
    """
    bucket_width = sqrt_row_count(segments)
    is_skewed = has_hot_symbol(segments)
    active = segments.withColumns({"rank": col("symbol"), "split": lit(0)})
    finalized, prefix_len = [], 1
    while True:
        active = materialize_as_parquet(
            _prefix_doubling_step(active, prefix_len, bucket_width, is_skewed)
        )
        if not active.filter(col("split") == prefix_len).count():
            return reduce(DataFrame.unionByName, finalized, active)
        prefix_len *= 2
        finalized.append(active.filter(col("length") < prefix_len))
        active = active.filter(col("length") >= prefix_len)


def suffix_classes(suffixes: DataFrame, *class_cols: str) -> DataFrame:
    """Return one row per class with ``rank, size, remaining, lcp``, its ``first`` location, and ``class_cols``.

    ``class_cols`` must be constant within a class. ``lcp`` is the length of the common prefix with the previous class,
    and lies between ``split`` and ``2 * split``. If both classes are preceded by the same symbol, it is one less than
    the LCP at the previous position, so symbols are compared only for the remaining, irreducible pairs. This takes
    O(n log n) in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    location = struct("doc", "pos", "before")
    classes = suffixes.groupBy("rank", "split", "remaining", *class_cols).agg(
        count("*").alias("size"),
        F.min(location).alias("first"),
        F.max(location).alias("last"),
    )
    classes = materialize_as_parquet(classes)
    predecessors = classes.select(
        (col("rank") + col("size")).alias("rank"), col("last").alias("neighbour")
    )
    is_reducible = coalesce(col("first.before") == col("neighbour.before"), lit(False))
    irreducible_pairs = (
        classes.filter(col("split") > 1)
        .join(predecessors, "rank")
        .filter(~is_reducible)
    )
    compared = classes.join(
        _find_first_mismatches(irreducible_pairs, suffixes), "rank", "left"
    )
    match_end = col("first.pos") + when(col("split") <= 1, col("split")).otherwise(
        col("mismatch")
    )
    latest_end = last(match_end, ignorenulls=True).over(
        Window.partitionBy("first.doc").orderBy("first.pos")
    )
    return compared.select(
        "rank",
        "size",
        "remaining",
        "first",
        *class_cols,
        (latest_end - col("first.pos")).alias("lcp"),
    )


def with_intervals(
    classes: DataFrame, is_start: Column, bucket_width: int
) -> DataFrame:
    """Add ``interval``: the rank of the last class at or before this one for which ``is_start`` is true."""
    bucketed = classes.withColumns(
        {
            "bucket": floor(col("rank") / bucket_width),
            "opening": when(is_start, col("rank")),
        }
    )
    preceding_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = bucketed.groupBy("bucket").agg(F.max("opening").alias("opening"))
    prior_starts = buckets.select(
        "bucket", F.max("opening").over(preceding_window).alias("carried")
    )
    interval = coalesce(
        F.max("opening").over(Window.partitionBy("bucket").orderBy("rank")), "carried"
    )
    return (
        bucketed.join(prior_starts, "bucket")
        .withColumn("interval", interval)
        .drop("bucket", "opening", "carried")
    )


def sqrt_row_count(df: DataFrame) -> int:
    """Return the smallest integer greater than the square root of a materialized table's row count."""
    return math.isqrt(df.count()) + 1


def has_hot_symbol(segments: DataFrame) -> bool:
    """Return whether any symbol is too frequent for one task. If none is, no longer prefix can be a hot key either."""
    return segments.filter("hot").count() > 0


def _text_order_window():
    return Window.partitionBy("doc").orderBy("pos")


def _prefix_doubling_step(
    suffixes: DataFrame, prefix_len: int, bucket_width: int, is_skewed: bool
) -> DataFrame:
    next_rank = when(
        col("remaining") > prefix_len,
        lead("rank", prefix_len).over(_text_order_window()),
    )
    paired = suffixes.withColumn("next", coalesce(next_rank, lit(_END_OF_SEGMENT)))
    offsets = _with_offsets(
        paired.groupBy("rank", "next").count(),
        ["rank"],
        "next",
        floor(col("next") / bucket_width),
    )
    rank_changed = col("offset") > 0
    is_hot = salt_bucket_count(suffixes.sparkSession) > 1
    joined = join_salted(
        paired,
        offsets.filter(rank_changed | is_hot),
        ["rank", "next"],
        ["doc", "pos"],
        "left",
        is_skewed,
    )
    return joined.withColumns(
        {
            "rank": col("rank") + coalesce("offset", lit(0)),
            "split": when(rank_changed, prefix_len).otherwise(col("split")),
        }
    ).drop("next", "offset")


def _with_offsets(
    counts: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``count`` per key, ordered by ``bucket`` and ``value_col``."""

    def exclusive_prefix_sum(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    bucketed = counts.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    bucket_starts = bucket_totals.select(
        *bucket_keys, exclusive_prefix_sum(keys, "bucket").alias("start")
    )
    offset = col("start") + exclusive_prefix_sum(bucket_keys, value_col)
    return bucketed.join(bucket_starts, bucket_keys).select(
        *keys, value_col, "count", offset.alias("offset")
    )


def _find_first_mismatches(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    steps = pairs.withColumn(
        "step", explode(sequence("split", least(2 * col("split") - 1, "remaining")))
    )
    for side in ("first", "neighbour"):
        symbols = suffixes.select("doc", "pos", col("symbol").alias(f"{side}_symbol"))
        join_keys = {"doc": col(side)["doc"], "pos": col(side)["pos"] + col("step")}
        steps = steps.withColumns(join_keys).join(symbols, ["doc", "pos"], "left")
    is_match = coalesce(col("first_symbol") == col("neighbour_symbol"), lit(False))
    return steps.filter(~is_match).groupBy("rank").agg(F.min("step").alias("mismatch"))
