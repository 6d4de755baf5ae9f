"""Count links in large clusters of near-duplicate vectors without pairwise comparison of their members.

By the triangle inequality, vectors within half the threshold angle of a cluster centre are all linked to each other.
They form its *core*. Only its *fringe*, the other vectors within 1.5 times that angle, can link to the core.
Centres are estimated from a sample; the choice of centres affects performance but never which vectors are linked.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from gistmill.functions.batches import batch_function, to_list_array
from gistmill.llm.vector_tiles import (
    MATCH_SCHEMA,
    group_by_dimension,
    find_similar_pairs,
    build_match_rows,
)
from gistmill.operators.skew import join_lookup
from gistmill.workspace import materialize_as_parquet

_SAMPLE_ROWS = 1024

# Safety margin on the angle thresholds, so that floating-point error cannot add or drop a link.
_TOLERANCE = 1e-6


def split_cluster_cores(
    distinct_vectors: DataFrame, min_cosine: float, block_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split off the cores of clusters larger than a block. Return the remaining vectors and the cores' match tables."""
    centres = _find_cluster_centres(distinct_vectors, min_cosine, block_size)
    if not centres:
        return distinct_vectors, []
    assigned = distinct_vectors.withColumn(
        "place", _assign_cluster(centres, math.acos(min_cosine))
    )
    assigned = materialize_as_parquet(
        assigned.select(*distinct_vectors.columns, "place.*")
    )
    cores = assigned.filter(col("crowd").isNotNull()).drop("fringes")
    fringes = assigned.withColumn("crowd", explode("fringes")).drop("fringes")

    totals = cores.groupBy("crowd").agg(
        F.min("id").alias("dst"), F.sum("copies").alias("total")
    )
    link_count = (col("total") - col("copies")).alias("links")
    core_matches = join_lookup(cores, totals, ["crowd"], ["id"]).select(
        "key", col("id").alias("src"), "dst", link_count
    )
    fringe_matches = _compare_cores_to_fringes(cores, fringes, min_cosine, block_size)
    return assigned.filter(col("crowd").isNull()).select(distinct_vectors.columns), [
        core_matches,
        fringe_matches,
    ]


def _find_cluster_centres(
    distinct_vectors: DataFrame, min_cosine: float, min_size: int
) -> list[np.ndarray]:
    stride = max(1, math.ceil(distinct_vectors.count() / _SAMPLE_ROWS))
    sample = (
        distinct_vectors.filter(pmod("key.low", stride) == 0)
        .limit(2 * _SAMPLE_ROWS)
        .toArrow()
        .sort_by("id")
    )
    centres = []
    for _, unit_vectors in group_by_dimension(sample["vector"].combine_chunks()):
        is_similar = unit_vectors @ unit_vectors.T >= min_cosine
        while (sizes := is_similar.sum(axis=1)).max() >= max(3, min_size / stride):
            members = np.flatnonzero(is_similar[sizes.argmax()])
            vector_sum = unit_vectors[members].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_similar[members] = is_similar[:, members] = False
    return centres


def _assign_cluster(centres: list[np.ndarray], max_angle: float) -> Column:
    """Assign each vector to the first cluster whose core contains it (``crowd``, null if there is none).

    ``fringes`` lists the earlier clusters whose fringe contains the vector, or all such clusters if it is in no core.
    """

    def assign_batch(vectors: pa.Array) -> pa.Array:
        angles = np.full((len(vectors), len(centres)), np.inf)
        for indices, unit_vectors in group_by_dimension(vectors):
            for cluster_id, centre in enumerate(centres):
                if len(centre) == unit_vectors.shape[1]:
                    angles[indices, cluster_id] = np.arccos(
                        np.clip(unit_vectors @ centre, -1, 1)
                    )
        is_assigned = np.logical_or.accumulate(
            angles <= max_angle / 2 - _TOLERANCE, axis=1
        )
        in_fringe = (angles <= 1.5 * max_angle + _TOLERANCE) & ~is_assigned
        cluster_ids = pa.array(is_assigned.argmax(axis=1), mask=~is_assigned[:, -1])
        return pa.StructArray.from_arrays(
            [
                cluster_ids,
                to_list_array(np.nonzero(in_fringe)[1], in_fringe.sum(axis=1)),
            ],
            ["crowd", "fringes"],
        )

    return batch_function(
        assign_batch, StructType.fromDDL("crowd long, fringes array<long>")
    )("vector")


def _compare_cores_to_fringes(
    cores: DataFrame, fringes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Compare every block of a cluster's core with every block of its fringe."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_core = tile["in_core"].to_numpy()
        return build_match_rows(
            tile, *find_similar_pairs(tile, is_core, ~is_core, min_cosine)
        )

    in_core = col("in_core")
    members = cores.withColumn("in_core", lit(True)).union(
        fringes.withColumn("in_core", lit(False))
    )
    sides = {"core_block": in_core, "fringe_block": ~in_core}
    block_counts = [
        ceil(count_if(on_side) / block_size).alias(name)
        for name, on_side in sides.items()
    ]
    tile_rows = join_lookup(
        members,
        members.groupBy("crowd").agg(*block_counts).filter(least(*sides) > 0),
        ["crowd"],
        ["id"],
    )
    for name, on_side in sides.items():
        block_ids = when(on_side, array(pmod("key.high", name))).otherwise(
            sequence(lit(0), col(name) - 1)
        )
        tile_rows = tile_rows.withColumn(name, explode(block_ids))
    return tile_rows.groupBy("crowd", *sides).applyInArrow(compare_tile, MATCH_SCHEMA)
