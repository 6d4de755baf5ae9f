"""Find each document's nearest neighbours by the cosine similarity of corpus-wide TF-IDF vectors.

Each pass samples a few terms per document by weighted MinHash, so similar documents tend to get the same signature.
Documents are sorted by signature and split into blocks, and each block is searched exhaustively. A pass shuffles the
packed vectors once and is linear in the corpus size, regardless of how common a term is.

The number of passes needed depends on the corpus. An exact search for a random sample of probe documents provides
the ground truth, and passes are added until recall on that sample reaches the target.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructType

from gistmill.functions.batches import (
    batch_function,
    apply_in_slices,
    row_offsets,
    parent_row_indexes,
)
from gistmill.functions.packed_vectors import IdfRuns, pack, unpack
from gistmill.functions.ranking import round_score, round_score_values
from gistmill.functions.scores import smoothed_idf
from gistmill.functions.text import Analyzer
from gistmill.operators.skew import (
    colocate,
    repartition_by_keys,
    top_n_per_group,
    join_lookup,
    join_lookup_in_parts,
    with_running_count,
)
from gistmill.operators.tfidf import compute_term_frequencies
from gistmill.workspace import materialize_as_parquet

BLOCK_SIZE = 256
FIRST_PASSES = 8

# In a larger corpus more documents share a signature. Larger blocks keep them together, so fewer passes are needed.
DOCUMENTS_PER_WIDENING = 60_000
MAX_WIDENING = 8

# Sort key layout: the bits for each term sampled in a pass, then the bits that break ties randomly.
_DRAW_BITS = (20, 14, 10)
_TIE_BITS = 19
_BLOCKS_PER_RANGE = 16
_DOCUMENTS_PER_TASK = 20_000
_PROBED_AT_ONCE = 512

_PACKED = StructType().add("gaps", BinaryType()).add("repeats", BinaryType())
_PAIRS = "doc_id bigint, related_id bigint, similarity double"


def find_related_documents(
    documents: DataFrame,
    analyzer: Analyzer,
    top_n: int,
    min_similarity: float,
    min_recall: float = 0.97,
    n_probes: int = 300,
) -> DataFrame:
    """Return up to ``top_n`` neighbours per document with a cosine similarity of at least ``min_similarity``.

    The output columns are ``doc_id, related_id, similarity``. The search continues until it reaches ``min_recall``
    on the true neighbours of ``n_probes`` random documents.
    """
    vectors, idf_runs = _build_shared_term_vectors(documents, analyzer)
    # Duplicates are interchangeable, so only a few are searched and the rest reuse the first one's result.
    search_vectors = materialize_as_parquet(
        top_n_per_group(vectors, ["fingerprint"], ["doc_id"], top_n + 1).drop("place")
    )
    search = _NeighbourSearch(search_vectors, idf_runs, top_n, min_similarity)
    ground_truth = materialize_as_parquet(
        _select_top_neighbours(search.probe(n_probes), top_n)
    )
    allowed_misses = (1 - min_recall) * ground_truth.count()
    passes = range(FIRST_PASSES)
    top_neighbours = ground_truth.limit(0)
    while True:
        candidates = search.run(passes).union(top_neighbours.drop("place"))
        top_neighbours = materialize_as_parquet(
            _select_top_neighbours(
                candidates.groupBy("doc_id", "related_id").agg(
                    F.max("similarity").alias("similarity")
                ),
                top_n,
            )
        )
        if _count_misses(top_neighbours, ground_truth) <= allowed_misses:
            break
        passes = range(passes.stop, passes.stop + max(FIRST_PASSES, passes.stop // 2))

    duplicate_groups = search_vectors.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    members = join_lookup(
        vectors.select("doc_id", "fingerprint"),
        duplicate_groups,
        ["fingerprint"],
        ["doc_id"],
    )
    source_id = when(col("doc_id") > col("last_id"), col("first_id")).otherwise(
        col("doc_id")
    )
    results = top_neighbours.select(
        col("doc_id").alias("source"), "related_id", "similarity"
    )
    return join_lookup(
        members.select("doc_id", source_id.alias("source")),
        results,
        ["source"],
        ["doc_id"],
    ).drop("source")


def _build_shared_term_vectors(
    documents: DataFrame, analyzer: Analyzer
) -> tuple[DataFrame, IdfRuns]:
    """Build each document's packed vector of the terms it shares with other documents. The norm includes all terms."""
    frequencies = materialize_as_parquet(
        compute_term_frequencies(
            colocate(documents.select("doc_id", "text"), ["doc_id"]), analyzer, "text"
        )
    )
    shared_terms = materialize_as_parquet(
        frequencies.groupBy("word").agg(count("*").alias("df")).filter(col("df") > 1)
    )
    vocabulary = materialize_as_parquet(
        with_running_count(
            shared_terms, [], [desc("df"), "word"], "term", "n_terms"
        ).drop("n_terms")
    )
    idf = smoothed_idf(lit(documents.count()).cast("bigint"), coalesce("df", lit(1)))
    runs = (
        vocabulary.groupBy("df")
        .agg(F.min("term").alias("first"), idf.alias("idf"))
        .toArrow()
        .sort_by("first")
    )

    terms = reduce(
        DataFrame.unionByName,
        join_lookup_in_parts(
            frequencies, vocabulary, ["word"], ["doc_id"], "df", "left"
        ),
    )
    entries = sort_array(
        collect_list(when(col("term").isNotNull(), struct("term", "tf")))
    )
    fingerprint = struct(
        xxhash64("gaps"), xxhash64("repeats", "gaps", rint(col("norm") * 1e10))
    )
    vectors = (
        terms.groupBy("doc_id")
        .agg(entries.alias("cells"), sqrt(F.sum((col("tf") * idf) ** 2)).alias("norm"))
        .filter(F.size("cells") > 0)
        .withColumn(
            "packed",
            batch_function(apply_in_slices(pack), _PACKED)("cells.term", "cells.tf"),
        )
        .select("doc_id", "packed.*", "norm")
        .withColumn("fingerprint", fingerprint)
    )
    return materialize_as_parquet(vectors), IdfRuns(
        runs["first"].to_numpy(), runs["idf"].to_numpy()
    )


def _select_top_neighbours(pairs: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["doc_id"], [round_score("similarity").desc(), "related_id"], top_n
    )


def _count_misses(neighbours: DataFrame, ground_truth: DataFrame) -> int:
    """Count the ground-truth neighbours that the search missed. An equally similar neighbour counts as a hit."""
    thresholds = ground_truth.groupBy("doc_id").agg(F.min("similarity").alias("least"))
    hits = neighbours.join(broadcast(thresholds), "doc_id").filter(
        col("similarity") >= col("least") - 1e-9
    )
    return ground_truth.count() - hits.count()


class _NeighbourSearch:
    """Searches materialized packed vectors for ``doc_id, related_id, similarity`` pairs. May return duplicate pairs."""

    def __init__(
        self, vectors: DataFrame, idf_runs: IdfRuns, top_n: int, min_similarity: float
    ):
        self.vectors = vectors.select(
            col("doc_id").cast("bigint"), "gaps", "repeats", "norm"
        )
        self.rarities = idf_runs
        self.wanted = top_n, min_similarity
        n_documents = max(vectors.count(), 1)
        self.n_tasks = math.ceil(n_documents / _DOCUMENTS_PER_TASK)
        self.block_size = BLOCK_SIZE * min(
            math.ceil(n_documents / DOCUMENTS_PER_WIDENING), MAX_WIDENING
        )
        # Sample about one document per block by hash, so each pass gets deterministic range partition bounds.
        self.landmarks = self.vectors.filter(
            pmod(xxhash64("doc_id"), self.block_size) == 0
        ).toArrow()

    def probe(self, n_probes: int) -> DataFrame:
        """Return candidate pairs that include the true neighbours of ``n_probes`` random documents."""
        queries = self.vectors.orderBy(xxhash64("doc_id")).limit(n_probes).toArrow()
        idf_runs = self.rarities
        search_params = self.wanted
        n_queries = len(queries)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for candidates in _blocks(
                    pa.table(batch).cast(queries.schema), _PROBED_AT_ONCE
                ):
                    similarities = unpack(
                        pa.concat_tables([queries, candidates]), idf_runs
                    ).dot_products()[:n_queries, n_queries:]
                    yield _find_nearest_neighbours(
                        np.where(similarities > 0, similarities, -np.inf),
                        queries,
                        candidates,
                        *search_params,
                    )

        return repartition_by_keys(self.vectors, ["doc_id"], self.n_tasks).mapInArrow(
            search_batches, _PAIRS
        )

    def run(self, passes: range) -> DataFrame:
        """Find each document's nearest neighbours within its block, for each of the ``passes``."""
        idf_runs = self.rarities
        search_params = self.wanted
        block_size = self.block_size
        bounds = np.zeros((len(passes), 0), dtype=np.int64)
        if len(self.landmarks):
            bounds = np.sort(_sample_sort_keys(self.landmarks, idf_runs, passes))[
                :, _BLOCKS_PER_RANGE::_BLOCKS_PER_RANGE
            ]

        def assign_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pass_index, keys in enumerate(
                    _sample_sort_keys(batch, idf_runs, passes)
                ):
                    range_ids = (
                        np.searchsorted(bounds[pass_index], keys) * len(passes)
                        + pass_index
                    )
                    yield batch.append_column("key", pa.array(keys)).append_column(
                        "range", pa.array(range_ids)
                    )

        def search_range(range_vectors: pa.Table) -> pa.Table:
            blocks = _blocks(
                range_vectors.sort_by([("key", "ascending"), ("doc_id", "ascending")]),
                block_size,
            )
            return pa.Table.from_batches(
                [
                    _find_nearest_neighbours(
                        unpack(block, idf_runs).dot_products(),
                        block,
                        block,
                        *search_params,
                    )
                    for block in blocks
                ]
            )

        schema = f"{self.vectors.schema.toDDL()}, key bigint, range bigint"
        keyed_vectors = repartition_by_keys(
            self.vectors, ["doc_id"], self.n_tasks
        ).mapInArrow(assign_ranges, schema)
        return (
            repartition_by_keys(keyed_vectors, ["range"], self.n_tasks * len(passes))
            .groupBy("range")
            .applyInArrow(search_range, _PAIRS)
        )


def _blocks(table: pa.Table, size: int) -> Iterator[pa.Table]:
    """Split a table into consecutive blocks of up to ``size`` rows, each sorted by ``doc_id``."""
    return (
        table.slice(start, size).sort_by("doc_id")
        for start in range(0, len(table), size)
    )


def _sample_sort_keys(
    batch: pa.Table | pa.RecordBatch, idf_runs: IdfRuns, passes: range
) -> np.ndarray:
    """Build each row's sort key for each pass, from terms sampled by weighted MinHash on their squared weights."""
    vectors = unpack(batch, idf_runs)
    vocabulary, term_indexes = np.unique(vectors.term, return_inverse=True)
    row_starts = row_offsets(vectors.sizes)[:-1]
    row_indexes = parent_row_indexes(vectors.sizes)
    squared_weights = vectors.weight**2
    keys = np.zeros((len(passes), len(batch)), dtype=np.int64)
    for pass_keys, pass_number in zip(keys, passes):
        rng = np.random.default_rng(pass_number)
        for n_bits in _DRAW_BITS:
            weighted_hashes = (
                -np.log((_hash_values(vocabulary, 52, rng) + 0.5) / 2.0**52)[
                    term_indexes
                ]
                / squared_weights
            )
            is_min = (
                weighted_hashes
                == np.minimum.reduceat(weighted_hashes, row_starts)[row_indexes]
            )
            sampled_terms = np.maximum.reduceat(
                np.where(is_min, vectors.term, 0), row_starts
            )
            pass_keys[:] = pass_keys << n_bits | _hash_values(
                sampled_terms, n_bits, rng
            )
        pass_keys[:] = pass_keys << _TIE_BITS | _hash_values(
            batch["doc_id"].to_numpy(), _TIE_BITS, rng
        )
    return keys


def _hash_values(
    values: np.ndarray, n_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Hash each value to ``n_bits`` bits, using a new hash function drawn from ``rng``."""
    hashes = values.astype(np.uint64)
    for multiplier in rng.integers(1 << 64, size=3, dtype=np.uint64) | np.uint64(1):
        hashes = (hashes ^ hashes >> np.uint64(32)) * multiplier
    return (hashes >> np.uint64(64 - n_bits)).astype(np.int64)


def _find_nearest_neighbours(
    similarities: np.ndarray,
    queries: pa.Table,
    candidates: pa.Table,
    top_n: int,
    min_similarity: float,
) -> pa.RecordBatch:
    """Return each query's ``top_n`` most similar candidates, excluding self-matches.

    Ties go to the earlier candidate. Modifies ``similarities`` in place.
    """
    ids = queries["doc_id"].to_numpy()
    related_ids = candidates["doc_id"].to_numpy()
    similarities[ids[:, None] == related_ids] = -np.inf
    row_indexes = np.arange(len(ids))
    matches = [(ids[:0], ids[:0], np.zeros(0))]
    for _ in range(min(top_n, len(related_ids))):
        nearest = np.argmax(
            similarities >= similarities.max(axis=1, keepdims=True) - 1e-12, axis=1
        )
        best_scores = np.minimum(similarities[row_indexes, nearest], 1.0)
        similarities[row_indexes, nearest] = -np.inf
        meets_threshold = round_score_values(best_scores) >= min_similarity
        matches.append(
            (
                ids[meets_threshold],
                related_ids[nearest[meets_threshold]],
                best_scores[meets_threshold],
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*matches)],
        ["doc_id", "related_id", "similarity"],
    )
