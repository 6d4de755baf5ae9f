"""Per-group order statistics and resampling. Large groups are never collected in one task, so heavy skew is safe."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_get,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    median,
    percentile,
    percentile_approx,
    posexplode,
    rank,
    sequence,
    sort_array,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from gistmill.functions.batches import (
    batch_function,
    to_list_array,
    parent_row_indexes,
    sum_by,
)
from gistmill.operators.skew import HotKeys, join_lookup, with_lanes, with_running_count
from gistmill.workspace import materialize

BOOTSTRAP_BLOCK_SIZE = 2000
SKETCH_POINTS = 500

# Decimal sums do not depend on summation order, so results are bit-for-bit reproducible.
_EXACT_DECIMAL_TYPE = "decimal(28, 15)"


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``keys, median`` with the exact median of each group that has a non-null value."""

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        return small_df.groupBy(*keys).agg(median(value_col).alias("median"))

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        lower = floor((col("n_values") + 1) / 2)
        upper = ceil((col("n_values") + 1) / 2)
        is_middle = (col("last_place") >= lower) & (
            col("last_place") - col("n_equal") < upper
        )
        return (
            _compute_cumulative_counts(large_df, keys, value_col)
            .filter(is_middle)
            .groupBy(*keys)
            .agg(avg(value_col).alias("median"))
        )

    non_null_df = df.filter(col(value_col).isNotNull())
    return HotKeys(non_null_df, keys).route(
        non_null_df, aggregate_small_groups, aggregate_large_groups
    )


def approx_weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency: Column,
    percents: Sequence[int],
) -> DataFrame:
    """Approximate the percentiles of ``value_col`` per group, counting each row ``frequency`` times.

    Spark's quantile sketch does not support weights, so this builds one sketch per bit of the frequencies and merges
    evenly spaced quantiles from each. The rank error is below 0.2 percentage points. Null keys also form groups.
    Returns ``keys, percent, n_values`` and ``value_col``, which holds the value at that percentile.
    """
    weighted_df = with_lanes(
        df.select(*keys, value_col, frequency.cast("bigint").alias("count"))
    )
    bits_df = weighted_df.withColumn(
        "digit", explode(sequence(lit(0), length(F.bin("count")) - 1))
    )
    quantile_grid = expr(
        f"array({', '.join(str((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS))})"
    )
    n_values = count("*") * expr("shiftleft(1L, digit)")
    return (
        bits_df.filter(bit_get("count", "digit") == 1)
        .groupBy(*keys, "digit", "lane")
        .agg(
            n_values.alias("n_values"),
            percentile_approx(value_col, quantile_grid, 4 * SKETCH_POINTS).alias(
                "points"
            ),
        )
        .select(*keys, "n_values", posexplode("points").alias("point_no", "point"))
        .groupBy(*keys)
        .agg(
            F.sum(when(col("point_no") == 0, col("n_values"))).alias("n_values"),
            lit(list(percents)).alias("percent"),
            percentile(
                "point", [percent / 100 for percent in percents], col("n_values")
            ).alias(value_col),
        )
        .select(*keys, "n_values", inline(arrays_zip("percent", value_col)))
        .select(*keys, "percent", "n_values", value_col)
    )


def with_mean_ranks(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str], **value_cols: str
) -> DataFrame:
    """For each ``name=column``, add the rank of its non-null value within the group. Ties get their mean rank."""
    mean_rank = col("last_place") - (col("n_equal") - 1) / 2

    def rank_small_groups(small_df: DataFrame) -> DataFrame:
        for rank_col, value_col in value_cols.items():
            window = Window.partitionBy(*keys).orderBy(value_col)
            small_df = small_df.withColumn(
                rank_col, (rank().over(window) + count("*").over(window)) / 2
            )
        return small_df

    def rank_large_groups(large_df: DataFrame) -> DataFrame:
        ranked_df = large_df
        for rank_col, value_col in value_cols.items():
            rank_lookup = _compute_cumulative_counts(large_df, keys, value_col).select(
                *keys, value_col, mean_rank.alias(rank_col)
            )
            ranked_df = join_lookup(ranked_df, rank_lookup, [*keys, value_col], row_key)
        return ranked_df

    return HotKeys(df, keys).route(df, rank_small_groups, rank_large_groups)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two columns, null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    value_col: str,
    confidence: float = 0.95,
    n_resamples: int = 2000,
) -> DataFrame:
    """Return ``keys, n_values, mean, ci_low, ci_high``: each group's mean and its percentile bootstrap interval.

    Groups are split into blocks. Each resample's draws are allocated to the blocks by a multinomial distribution, so
    this is the standard bootstrap at any group size. Sampling is seeded, so the intervals are deterministic.
    """

    def compute_resample_sums(
        blocks: pa.Array, seeds: pa.Array, block_ids: pa.Array, group_sizes: pa.Array
    ) -> pa.Array:
        sums = []
        for block, seed, block_id, group_size in zip(
            blocks, *(column.to_pylist() for column in (seeds, block_ids, group_sizes))
        ):
            draw_counts = _sample_block_counts(
                block_id, group_size, n_resamples, abs(seed)
            )
            samples = np.random.default_rng([abs(seed), block_id]).choice(
                block.values.to_numpy(), draw_counts.sum()
            )
            sums.append(sum_by(parent_row_indexes(draw_counts), samples, n_resamples))
        return to_list_array(np.concatenate(sums), np.full(len(blocks), n_resamples))

    non_null_df = df.filter(col(value_col).isNotNull()).select(
        *keys, *row_key, value_col
    )
    indexed_df = with_running_count(
        materialize(non_null_df), keys, row_key, "place", "n_values"
    )
    group_cols = [*keys, "n_values"]
    block_id = floor((col("place") - 1) / BOOTSTRAP_BLOCK_SIZE)
    sums = batch_function(compute_resample_sums, ArrayType(DoubleType()))(
        "values", xxhash64(*keys), "block", "n_values"
    )
    tail_probability = (1 - confidence) / 2
    intervals = (
        indexed_df.groupBy(*group_cols, block_id.alias("block"))
        .agg(sort_array(collect_list(value_col)).alias("values"))
        .select(*group_cols, sums.alias("sums"))
        .select(*group_cols, posexplode("sums").alias("resample", value_col))
        .groupBy(*group_cols, "resample")
        .agg(_exact_mean(value_col).alias("mean"))
        .groupBy(*keys)
        .agg(percentile("mean", [tail_probability, 1 - tail_probability]).alias("ends"))
    )
    observed_stats = indexed_df.groupBy(*group_cols).agg(
        _exact_mean(value_col).alias("mean"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    estimates = {
        "mean": col("mean"),
        "ci_low": col("ends")[0],
        "ci_high": col("ends")[1],
    }
    clamped_estimates = [
        greatest("lowest", least("highest", estimate)).alias(name)
        for name, estimate in estimates.items()
    ]
    return observed_stats.join(intervals, list(keys)).select(
        *group_cols, *clamped_estimates
    )


def _sample_block_counts(
    block_id: int, n_values: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Sample a block's number of draws in each resample by repeatedly bisecting the group.

    Each binomial split is seeded by its block range, so all blocks in that range compute the same split.
    """
    low = 0
    high = -(-n_values // BOOTSTRAP_BLOCK_SIZE)
    draw_counts = np.full(n_resamples, n_values)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (middle - low) / (
            min(high, n_values / BOOTSTRAP_BLOCK_SIZE) - low
        )
        lower_counts = np.random.default_rng([seed, low, high]).binomial(
            draw_counts, lower_fraction
        )
        low, high, draw_counts = (
            (low, middle, lower_counts)
            if block_id < middle
            else (middle, high, draw_counts - lower_counts)
        )
    return draw_counts


def _exact_mean(value_col: str) -> Column:
    return F.sum(col(value_col).cast(_EXACT_DECIMAL_TYPE)).cast("double") / col(
        "n_values"
    )


def _compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return distinct values per group with count ``n_equal``, running count ``last_place`` and total ``n_values``."""
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
    )
    return with_running_count(
        value_counts, keys, [value_col], "last_place", "n_values", weight="n_equal"
    )
