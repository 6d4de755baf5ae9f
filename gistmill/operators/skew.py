"""Skew-resistant aggregations, joins and row numbering.

The setting ``spark.gistmill.groupRowLimit`` caps how many rows of one key a single task may process.
Keys under the limit use cheap window and array operations; hot keys over it are distributed across many tasks.
Both paths produce the same rows. Key columns must not be null.
"""

import math
import posixpath
from collections.abc import Callable, Sequence
from contextlib import suppress
from itertools import groupby
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    map_entries,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gistmill.workspace import file_size, materialize, verbatim

GROUP_ROW_LIMIT = "spark.gistmill.groupRowLimit"
BROADCAST_BYTE_LIMIT = "spark.gistmill.broadcastByteLimit"
TASK_BYTE_LIMIT = "spark.gistmill.taskByteLimit"
DEFAULT_LIMITS = {
    GROUP_ROW_LIMIT: 500_000,
    BROADCAST_BYTE_LIMIT: 64 * 1024 * 1024,
    TASK_BYTE_LIMIT: 4 * 1024 * 1024,
}

MAX_LISTED_KEYS = 100_000
SALT = "_salt"

_BYTES_PER_SPLIT = 128 * 1024 * 1024
_HASH_ENTRY_BYTES = 48
_LANES = 512
_MEASURED_FILES = 256
_OPENED_FILES = 8
_USUAL_COMPRESSION = 2


def get_configured_limit(spark: SparkSession, setting: str) -> int:
    """Read one of this module's limits from the session config, falling back to its default."""
    return int(spark.conf.get(setting, str(DEFAULT_LIMITS[setting])))


def estimate_task_count(df: DataFrame, text_bytes: int | None = None) -> int:
    """Estimate how many tasks the input files of ``df`` need to stay within the task byte limit; 0 without files.

    Duplicates and boilerplate compress to almost nothing on disk, but use as much memory as any other text. Parquet
    files therefore count as at least half their decoded text size, which is measured on a small sample unless all
    files fit in one task. The plan of ``df`` is never executed. With very many files, the total size is extrapolated
    from an evenly spaced sample.

    If ``text_bytes`` is given, its full value is used as the input size and no file is opened.
    """
    if text_bytes is not None:
        return math.ceil(
            text_bytes / get_configured_limit(df.sparkSession, TASK_BYTE_LIMIT)
        )
    spark = df.sparkSession
    files = [] if df.isStreaming else sorted(df.inputFiles())
    if not files:
        return 0
    sizes = {
        file: file_size(spark, file) for file in _sample_evenly(files, _MEASURED_FILES)
    }
    n_tasks = (
        sum(sizes.values())
        * len(files)
        / len(sizes)
        / get_configured_limit(spark, TASK_BYTE_LIMIT)
    )
    sampled_files = _sample_evenly(
        sorted(sizes, key=sizes.get, reverse=True), _OPENED_FILES
    )
    if n_tasks > 1:
        n_tasks *= max(
            1,
            _measure_text_bytes(spark, sampled_files)
            / sum(map(sizes.get, sampled_files))
            / _USUAL_COMPRESSION,
        )
    return math.ceil(n_tasks)


def _sample_evenly(files: Sequence[str], max_files: int) -> Sequence[str]:
    return files[:: math.ceil(len(files) / max_files)]


def _measure_text_bytes(spark: SparkSession, files: Sequence[str]) -> int:
    """Sum the decoded bytes of string columns in the Parquet files among ``files``, which may span several tables."""
    total = 0
    for _, directory_files in groupby(
        sorted(file for file in files if file.endswith(".parquet")), posixpath.dirname
    ):
        # A column that Spark cannot read must not fail a job that does not select it.
        with suppress(PySparkException, Py4JJavaError):
            df = spark.read.parquet(
                *[verbatim(unquote(file)) for file in directory_files]
            )
            string_cols = [
                struct("*")[field.name]
                for field in df.schema
                if isinstance(field.dataType, StringType)
            ]
            if string_cols:
                total += sum(
                    size or 0
                    for size in df.agg(
                        *[F.sum(octet_length(column)) for column in string_cols]
                    ).first()
                )
    return total


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, rounded up to a multiple of the core count.

    If ``n_tasks`` is at most 1, Spark chooses the number of partitions.
    """
    if n_tasks <= 1:
        return df.repartition(*keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)


def colocate(
    df: DataFrame, keys: Sequence[str], text_bytes: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` once, for all downstream aggregations, windows and joins on those keys.

    Non-key columns are packed into a single column for the shuffle. Plan branches that need different columns then
    reuse the same exchange, instead of each scanning and shuffling the input. Select the required columns first.

    The number of partitions scales with the input size. Adaptive execution would size them by their compressed
    text, which takes dozens of times more memory once its terms are counted and sorted.
    """
    other_cols = [name for name in df.columns if name not in keys]
    for key in keys:
        df = df.filter(col(key).isNotNull())
    packed = df.select(*keys, array(struct(*other_cols)).alias("packed"))
    return repartition_by_keys(
        packed, keys, estimate_task_count(df, text_bytes)
    ).select(*keys, inline("packed"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores if its files are too few and small for full parallelism."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < n_cores
        and sum(file_size(spark, file) for file in files) < n_cores * _BYTES_PER_SPLIT
    )
    return df.repartition(n_cores) if is_small else df


def with_lanes(df: DataFrame) -> DataFrame:
    """Add ``lane``, a bucket key for two-stage aggregation, so that large sketches are not all merged in one task."""
    return df.withColumn("lane", spark_partition_id() % _LANES)


class HotKeys:
    """The keys of a table that exceed the group row limit, detected in a single pass with partial aggregation.

    ``size`` is the weight of each row, that is, how many rows it counts as towards the limit.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], size: Column | None = None):
        spark = df.sparkSession
        n_buckets = ceil(
            F.sum(lit(1) if size is None else size)
            / get_configured_limit(spark, GROUP_ROW_LIMIT)
        )
        hot_keys_df = (
            df.groupBy(*keys).agg(n_buckets.alias("_pieces")).filter(col("_pieces") > 1)
        )
        collected_keys = hot_keys_df.limit(MAX_LISTED_KEYS + 1).toArrow()
        self.keys = list(keys)
        self.any = collected_keys.num_rows > 0
        if (
            collected_keys.num_rows > MAX_LISTED_KEYS
            or collected_keys.nbytes > get_configured_limit(spark, BROADCAST_BYTE_LIMIT)
        ):
            # Too large to broadcast: use a shuffle join, where adaptive execution splits the skewed partitions.
            self._found = materialize(hot_keys_df)
        elif self.any:
            self._found = broadcast(
                spark.createDataFrame(collected_keys, hot_keys_df.schema)
            )

    def route(
        self,
        df: DataFrame,
        transform_normal: Callable[[DataFrame], DataFrame],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply separate transformations to rows with normal keys and rows with hot keys, and union the results."""
        if not self.any:
            return transform_normal(df)
        return transform_normal(
            df.join(self._found, self.keys, "left_anti")
        ).unionByName(transform_hot(df.join(self._found, self.keys, "left_semi")))

    def scatter(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt, hashed from ``spread_by``, that splits each hot key into buckets of about the group row limit."""
        return self._salted(df, lambda n_buckets: pmod(xxhash64(*spread_by), n_buckets))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value that ``scatter`` can assign to its key."""
        return self._salted(
            df, lambda n_buckets: explode(sequence(lit(0), n_buckets - 1))
        )

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
        n_tasks: int = 0,
    ) -> DataFrame:
        """Run a salted inner or left join, where ``skewed_df`` has the hot keys and ``lookup_df`` few rows per key.

        Without ``n_tasks``, Spark chooses the number of partitions for the join.
        """
        join_keys = [*self.keys, *also_on]
        if self.any:
            skewed_df = self.scatter(skewed_df, spread_by)
            lookup_df = self.replicate(lookup_df)
            join_keys = [*join_keys, SALT]
        if n_tasks > 1:
            skewed_df = repartition_by_keys(skewed_df, join_keys, n_tasks)
            lookup_df = repartition_by_keys(lookup_df, join_keys, n_tasks)
        joined = skewed_df.join(lookup_df, join_keys, how)
        return joined.drop(SALT) if self.any else joined

    def _salted(
        self, df: DataFrame, build_salt: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.any:
            return df.withColumn(SALT, lit(0))
        with_bucket_counts = df.join(self._found, self.keys, "left")
        return with_bucket_counts.withColumn(
            SALT, build_salt(coalesce("_pieces", lit(1)))
        ).drop("_pieces")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast limit. This scans it, so it should be materialized first."""
    size = (
        df.agg(
            F.sum(_estimate_value_bytes(struct("*"), df.schema) + _HASH_ENTRY_BYTES)
        ).first()[0]
        or 0
    )
    return size <= get_configured_limit(df.sparkSession, BROADCAST_BYTE_LIMIT)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table fits within the broadcast limit, or else a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return coalesce(total, slot_bytes)
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    return slot_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    demand: str | None = None,
    n_tasks: int = 0,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using a broadcast join if it fits or else a salted join.

    ``demand`` may name a lookup column holding each key's row count in ``df``, which saves a scan of ``df``.
    If ``n_tasks`` is given, the shuffle uses at least that many partitions.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    hot_keys = HotKeys(lookup_df, keys, col(demand)) if demand else HotKeys(df, keys)
    return hot_keys.join(df, lookup_df, spread_by, how, n_tasks=n_tasks)


def join_lookup_in_parts(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    demand: str,
    how: str = "inner",
) -> list[DataFrame]:
    """Return the result of ``join_lookup`` in one or two parts, using a partial broadcast join.

    Intended for a materialized lookup table where a few keys match most rows, as counted by its ``demand`` column.
    The most frequent keys are broadcast, up to the limit, and their rows form the first part without a shuffle. Only
    the rows of the remaining keys are shuffled.
    """
    frequency_bucket = floor(4 * log2(col(demand) + 1))
    size = F.sum(
        _estimate_value_bytes(struct("*"), lookup_df.schema) + _HASH_ENTRY_BYTES
    )
    remaining_bytes = get_configured_limit(lookup_df.sparkSession, BROADCAST_BYTE_LIMIT)
    for bucket, n_bytes in sorted(
        lookup_df.groupBy(frequency_bucket).agg(size).collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            frequent_lookup = broadcast(lookup_df.filter(frequency_bucket > bucket))
            rare_lookup = lookup_df.filter(frequency_bucket <= bucket)
            unmatched_df = df.join(frequent_lookup, list(keys), "left_anti")
            hot_keys = HotKeys(rare_lookup, keys, col(demand))
            return [
                df.join(frequent_lookup, list(keys)),
                hot_keys.join(unmatched_df, rare_lookup.hint("merge"), spread_by, how),
            ]
    return [df.join(broadcast(lookup_df), list(keys), how)]


def with_group_totals(
    input_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window aggregation but for groups of any size."""
    input_df = materialize(input_df)
    group_totals = input_df.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return join_lookup(input_df, group_totals, keys, spread_by)


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running_col: str,
    total: str,
    weight: str = "",
) -> DataFrame:
    """Add a 1-based row number as ``running_col`` and the group size as ``total``, for groups of any size.

    ``order`` must uniquely identify each row of a group. With ``weight``, that column is summed instead of counting
    rows. Groups are range-partitioned, so only a group's per-range counts are ever shuffled to a single task.
    """
    count = F.sum(weight) if weight else F.count("*")
    # Materialize, because range bounds are sampled and could differ between evaluations.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    range_sizes = partitioned.groupBy(*keys, "_range").agg(count.alias("_size"))
    offsets = range_sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias(total),
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumn(running_col, col("_before") + count.over(running_window))
        .drop("_range", "_before")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    top_n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_col``. Null keys form groups too.

    For ``top_n`` up to 1000, Spark limits every group to ``top_n`` rows per task before the shuffle.
    """
    numbered = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col(rank_col) <= top_n)
