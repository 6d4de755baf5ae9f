"""Group near-duplicate embeddings using multi-pass random-projection LSH (Charikar, 2002).

In each pass, a vector's signature is the concatenated sign bits of its random projections. Sorting by signature puts
similar vectors close together, and each is compared with a sliding window of neighbours. A cluster of near duplicates
can exceed any window size, so each vector is also compared with the entire run that shares its signature prefix.

Exact duplicates are collapsed first, and links in the dense cores of large clusters are counted without pairwise
comparison. The remaining sorted vectors are split into blocks, and each pair of blocks to compare forms a tile of
bounded size. Every vector carries its sort positions from earlier passes, so a tile skips links already counted and
emits only a count and one spanning edge per vector. A sparse cluster needs quadratic computation, but the work is
distributed across many tiles and its pairs are never materialized as rows.

Each pass shuffles a 32-byte sketch of additional sign bits instead of the vector. The full vector is joined only to
tiles where its sketch forms a new candidate pair, so shuffle size per pass is independent of the embedding dimension.
"""

import math
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from gistmill.functions.batches import batch_function, flat, to_list_array
from gistmill.llm.salting import join_salted
from gistmill.llm.vector_crowds import split_cluster_cores
from gistmill.llm.vector_tiles import (
    MATCH_SCHEMA,
    group_by_dimension,
    find_similar_pairs,
    build_match_rows,
)
from gistmill.operators.components import component_ids
from gistmill.operators.skew import join_lookup, with_running_count
from gistmill.workspace import materialize_as_parquet

_SIGNATURE_BITS = 63
_SIGNATURES_PER_SKETCH = 4
_WINDOWS_PER_BLOCK = 4
_TILE = ("width", "pass", "low", "high")

# Fraction of the miss probability budget allocated to the sketch filter; the LSH passes get the rest.
_SKETCH_MISS_SHARE = 0.001


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    window: int = 256,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding`` row.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Enough passes are run that a link exactly at the threshold is missed with probability at most ``miss_probability``.
    ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. A row with a null id has no
    links either, and is kept with a null ``component_id``. Rows with the same id and vector count as one vector.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    fingerprint = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), vector, when(is_valid, fingerprint).alias("key")
    )
    distinct_vectors = materialize_as_parquet(
        rows.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("id"),
            count_distinct("vec_id").alias("copies"),
            first(vector).alias("vector"),
        )
    )
    remaining, core_matches = split_cluster_cores(
        distinct_vectors, min_cosine, _WINDOWS_PER_BLOCK * window
    )
    tiles = (
        _promising_seats(remaining, min_cosine, window, miss_probability, seed)
        .join(remaining, "key")
        .groupBy(*_TILE)
    )
    matches = tiles.applyInArrow(
        lambda tile: _compare(tile, min_cosine, window), MATCH_SCHEMA
    )
    matches = materialize_as_parquet(reduce(DataFrame.union, core_matches, matches))
    components = component_ids(matches.filter(col("src") != col("dst")))
    groups = (
        distinct_vectors.join(
            matches.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(components, col("id") == col("node"), "left")
        .select(
            "key",
            "copies",
            "links",
            coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("count", col("copies"))
    )
    n_links = coalesce("copies", lit(1)) - 1 + coalesce("links", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return join_salted(rows, groups, ["key"], ["vec_id"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def plan_passes(
    n_vectors: int, min_cosine: float, window: int, miss_probability: float
) -> tuple[int, int]:
    """Return the prefix length at which unrelated vectors form runs of half a window, and the required pass count."""
    prefix_bits = max(1, math.ceil(math.log2(max(2 * n_vectors / window, 1))))
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return prefix_bits, (
        math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def max_hamming_distance(
    n_bits: int, min_cosine: float, miss_probability: float
) -> int:
    """Return the Hamming distance that a pair at ``min_cosine`` exceeds with at most ``miss_probability``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_probs = accumulate(
        math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
        for n in range(n_bits, 0, -1)
    )
    return n_bits - sum(prob <= miss_probability for prob in tail_probs)


def _promising_seats(
    vectors: DataFrame,
    min_cosine: float,
    window: int,
    miss_probability: float,
    seed: int,
) -> DataFrame:
    """Return the tile assignments in which a vector has a new candidate pair that passes the sketch filter."""
    sketch_miss_prob = _SKETCH_MISS_SHARE * miss_probability
    max_distance = max_hamming_distance(
        _SIGNATURES_PER_SKETCH * _SIGNATURE_BITS, min_cosine, sketch_miss_prob
    )
    prefix_bits, n_passes = plan_passes(
        vectors.count(), min_cosine, window, miss_probability - sketch_miss_prob
    )
    signatures = _lsh_signatures("vector", n_passes + _SIGNATURES_PER_SKETCH, seed)
    hashed = materialize_as_parquet(
        vectors.select("key", size("vector").alias("width"), signatures.alias("all"))
    )
    pass_signatures = hashed.select(
        "key",
        "width",
        posexplode(F.slice("all", 1, n_passes)).alias("pass", "signature"),
    )
    sketches = hashed.select(
        "key",
        "width",
        F.slice("all", n_passes + 1, _SIGNATURES_PER_SKETCH).alias("sketch"),
    )
    assignments = _seats(
        sketches, _compute_sort_positions(pass_signatures, prefix_bits), window
    )
    tiles = assignments.groupBy(*_TILE)
    return materialize_as_parquet(
        tiles.applyInArrow(
            lambda tile: _filter_candidate_pairs(tile, max_distance, window),
            assignments.drop("sketch").schema,
        )
    )


def _lsh_signatures(vector_col: str, n_signatures: int, seed: int) -> Column:
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = np.zeros((len(vectors), n_signatures), np.int64)
        for rows, unit_vectors in group_by_dimension(vectors):
            rng = np.random.default_rng(seed)
            for i in range(n_signatures):
                signs = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], _SIGNATURE_BITS))
                    > 0
                )
                signatures[rows, i] = signs @ (1 << np.arange(_SIGNATURE_BITS))
        return to_list_array(signatures.ravel(), np.full(len(vectors), n_signatures))

    return batch_function(compute_signatures, ArrayType(LongType()))(vector_col)


def _compute_sort_positions(pass_signatures: DataFrame, prefix_bits: int) -> DataFrame:
    """Return ``key, places``: each vector's sort position (``place``) and the bounds of its run, for every pass."""
    ranked = with_running_count(
        pass_signatures, ["width", "pass"], ["signature", "key"], "place", "total"
    )
    prefix = shiftright("signature", _SIGNATURE_BITS - prefix_bits).alias("prefix")
    ranked = materialize_as_parquet(
        ranked.select("key", "width", "pass", prefix, "place")
    )
    run_keys = ["width", "pass", "prefix"]
    run_bounds = ranked.groupBy(*run_keys).agg(
        F.min("place").alias("run_first"), F.max("place").alias("run_last")
    )
    positions = sort_array(
        collect_list(struct("pass", "place", "run_first", "run_last"))
    )
    return (
        join_lookup(ranked, run_bounds, run_keys, ["place"])
        .groupBy("key")
        .agg(positions.alias("places"))
    )


def _seats(sketches: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Assign vectors to tiles: one row per vector, pass and block in range, with sort positions up to that pass."""

    def block_index(position: Column) -> Column:
        return floor(greatest(position, lit(0)) / (_WINDOWS_PER_BLOCK * window))

    rows = sketches.join(places, "key").select("*", inline("places"))
    position = col("place")
    position_history = F.slice("places", 1, col("pass") + 1)
    block_range = sequence(
        block_index(least(position - window, "run_first")),
        block_index(greatest(position + window, "run_last")),
    )
    return rows.withColumn("other", explode(block_range)).select(
        *sketches.columns,
        "pass",
        least(block_index(position), "other").alias("low"),
        greatest(block_index(position), "other").alias("high"),
        block_index(position).alias("block"),
        position_history["place"].alias("places"),
        position_history["run_first"].alias("runs"),
    )


def _filter_candidate_pairs(tile: pa.Table, max_distance: int, window: int) -> pa.Table:
    """Keep the rows that belong to a new pair whose sketches are within Hamming distance ``max_distance``."""
    bits = np.unpackbits(flat(tile["sketch"].combine_chunks()).view(np.uint8)).reshape(
        len(tile), -1
    )
    signs = 2 * bits.astype(np.float32) - 1
    left, right = map(np.flatnonzero, _tile_side_masks(tile))
    is_similar = signs[left] @ signs[right].T >= signs.shape[1] - 2 * max_distance
    rows, columns = np.divmod(np.flatnonzero(is_similar), max(len(right), 1))
    paired_indices = np.concatenate(
        _filter_new_pairs(tile, left[rows], right[columns], window)
    )
    return tile.drop_columns("sketch").filter(
        np.bincount(paired_indices, minlength=len(tile)) > 0
    )


def _compare(tile: pa.Table, min_cosine: float, window: int) -> pa.Table:
    """Return the matches between a tile's two blocks, for pairs that first become candidates in this pass."""
    src, dst = find_similar_pairs(tile, *_tile_side_masks(tile), min_cosine)
    return build_match_rows(tile, *_filter_new_pairs(tile, src, dst, window))


def _tile_side_masks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    return block == low, block == high


def _filter_new_pairs(
    tile: pa.Table, src: np.ndarray, dst: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one direction of each pair that shares a window or run in this pass but in no earlier pass."""
    positions, runs = (
        flat(tile[name].combine_chunks()).reshape(len(tile), -1).T
        for name in ("places", "runs")
    )

    def is_candidate(pass_index: int) -> np.ndarray:
        return (
            np.abs(positions[pass_index][src] - positions[pass_index][dst]) <= window
        ) | (runs[pass_index][src] == runs[pass_index][dst])

    is_new = (positions[-1][src] < positions[-1][dst]) & is_candidate(-1)
    src, dst = src[is_new], dst[is_new]
    for earlier_pass in range(len(positions) - 1):
        is_new = ~is_candidate(earlier_pass)
        src, dst = src[is_new], dst[is_new]
    return src, dst
