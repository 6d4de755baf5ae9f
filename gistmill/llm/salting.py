"""A salted join for skewed keys, implemented with DataFrame functions only.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle, which a
per-key aggregate does not. The aggregate's counts already identify the hot keys, so salting them needs no extra pass.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gistmill.operators.skew import (
    GROUP_ROW_LIMIT,
    SALT,
    broadcast_if_small,
    get_configured_limit,
)
from gistmill.workspace import materialize_as_parquet

_PIECES = "_pieces"


def salt_bucket_count(spark: SparkSession) -> Column:
    """Return the number of salt buckets for a key with ``count`` rows."""
    return ceil(col("count") / get_configured_limit(spark, GROUP_ROW_LIMIT))


def join_salted(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    may_be_skewed: bool = True,
) -> DataFrame:
    """Inner or left join to ``totals``, which has one row per join key with that key's row ``count``.

    ``count`` is dropped from the result. Every hot key must be present in ``totals`` or set to null in ``rows``. If no
    key can be hot, pass ``may_be_skewed=False`` to get the same result without materializing and scanning ``totals``.
    """
    if not may_be_skewed:
        return rows.join(totals.drop("count"), list(keys), how)
    totals = materialize_as_parquet(
        totals.withColumn(_PIECES, salt_bucket_count(rows.sparkSession)).drop("count")
    )
    replicated = totals.withColumn(
        SALT, explode(sequence(lit(0), col(_PIECES) - 1))
    ).drop(_PIECES)
    hot = totals.filter(col(_PIECES) > 1).select(*keys, _PIECES)
    return (
        _scatter(rows, hot, keys, spread_by)
        .join(replicated, [*keys, SALT], how)
        .drop(SALT)
    )


def _scatter(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add a deterministic salt column. Rows with a null join key never match, so they can go to any partition."""
    row_hash = xxhash64(*spread_by)
    salt = when(reduce(or_, map(isnull, keys)), row_hash)
    if hot.isEmpty():
        return rows.withColumn(SALT, salt.otherwise(0))
    joined = rows.join(broadcast_if_small(hot), list(keys), "left")
    return joined.withColumn(
        SALT, salt.otherwise(pmod(row_hash, coalesce(_PIECES, lit(1))))
    ).drop(_PIECES)
