"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from gistmill.llm import embedding_dedup, queries
from gistmill.llm.embedding_dedup import (
    max_hamming_distance,
    find_embedding_groups,
    plan_passes,
)
from tests.llm.support import (
    get_sample_dir,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_groups(rows):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    labels = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return [
        (key, int(degree), labels[key], labels[key] == key)
        for key, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("window", [256, 8])
def test_groups_clusters_chains_and_pairs_near_threshold(spark, window):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    angles = np.arange(0, 3, 0.3)
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:150] + 0.32 * rng.normal(size=(150, 32)),
            base_vectors[200] + 0.2 * rng.normal(size=(300, 32)),
            np.tile(base_vectors[0], (40, 1)),
            3 * base_vectors[1:5],
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30))
            ),
        ]
    )
    rows = list(zip((rng.permutation(len(vectors)) - 99).tolist(), vectors.tolist()))
    groups_df = find_embedding_groups(
        embeddings(spark, rows), window=window, miss_probability=1e-6
    )
    assert_same_rows(groups_df, brute_force_groups(rows))


def test_dense_clusters_skip_lsh_passes_without_losing_edges(spark, monkeypatch):
    rng = np.random.default_rng(2)
    input_counts = []
    assign_tiles = embedding_dedup._seats

    def spy_assign_tiles(unclustered_df, *args):
        input_counts.append(unclustered_df.count())
        return assign_tiles(unclustered_df, *args)

    monkeypatch.setattr(embedding_dedup, "_seats", spy_assign_tiles)
    centroids = np.ones(32) + 0.3 * rng.normal(size=(2, 32))
    cluster_specs = ((0.08, 400), (0.3, 40), (9, 60))
    vectors = [
        centroid + noise * rng.normal(size=(size, 32))
        for centroid in centroids
        for noise, size in cluster_specs
    ]
    rows = list(enumerate(np.vstack([*vectors, vectors[0][:9]]).tolist()))
    groups_df = find_embedding_groups(
        embeddings(spark, rows), window=8, miss_probability=1e-6
    )
    assert_same_rows(groups_df, brute_force_groups(rows))
    assert input_counts[0] <= 210


def test_candidate_pair_is_shuffled_only_to_first_shared_tile(spark, monkeypatch):
    rng = np.random.default_rng(3)
    assignment_counts = []
    get_candidate_assignments = embedding_dedup._promising_seats

    def spy_candidate_assignments(*args):
        assignments_df = get_candidate_assignments(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(embedding_dedup, "_promising_seats", spy_candidate_assignments)
    base_vectors = rng.normal(size=(500, 256))
    rows = list(
        enumerate(
            np.vstack(
                [base_vectors, base_vectors[:40] + 0.32 * rng.normal(size=(40, 256))]
            ).tolist()
        )
    )
    assert_same_rows(
        find_embedding_groups(embeddings(spark, rows), window=16),
        brute_force_groups(rows),
    )
    assert assignment_counts == [80]


def test_sample_table_matches_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(get_sample_dir(), "embeddings")
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, get_sample_dir()), brute_force_groups(rows)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    other_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    groups_df = find_embedding_groups(
        with_clashing_columns(
            embeddings(spark, [*enumerate(invalid_vectors), *other_rows])
        )
    )
    expected = [
        (20, 1, 20, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        groups_df,
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + expected,
    )


def test_handles_empty_input(spark):
    assert find_embedding_groups(embeddings(spark, [])).count() == 0


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**9])
def test_planned_passes_bound_miss_probability_at_any_scale(n_vectors):
    n_bits, n_passes = plan_passes(n_vectors, 0.95, 256, 1e-4)
    assert n_vectors / 2**n_bits <= 128
    assert (1 - (1 - math.acos(0.95) / math.pi) ** n_bits) ** n_passes <= 1e-4


def test_max_hamming_distance_follows_binomial_tail():
    # Orthogonal vectors differ in all four sign bits with probability 1/16, and in three or more with 5/16.
    assert [
        max_hamming_distance(4, 0.0, miss_prob)
        for miss_prob in (0.06, 0.07, 0.31, 0.32)
    ] == [4, 3, 3, 2]
    assert max_hamming_distance(252, 1.0, 1e-7) == 0
