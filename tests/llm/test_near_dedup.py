"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from gistmill.llm import near_dedup, queries
from gistmill.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from gistmill.llm.shingles import NearDuplicateRule, SketchIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    find_connected_components,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_table, collect_rows


def make_shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_groups(rows):
    shingles = {doc_id: make_shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 4 * overlap >= 3 * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def make_near_duplicate(base_tokens, n_changes, rng):
    tokens = list(base_tokens)
    for position in rng.sample(range(len(base_tokens)), n_changes):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def test_sample_corpus_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(get_sample_dir(), "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, get_sample_dir()), brute_force_groups(rows)
    )


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 30_000])
def test_clusters_chains_boilerplate_and_threshold_cases_match_brute_force(
    spark, block_bytes
):
    rng = random.Random(1)
    chain_words = words(600, 2)
    threshold_words = words(9, 4)
    texts = [
        make_near_duplicate(words(120, 1), rng.randrange(7), rng) for _ in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        " ".join(words(60, 3) + words(rng.randrange(5, 60), 100 + i))
        for i in range(120)
    ]
    texts += [
        " ".join(threshold_words[:7]),
        " ".join(threshold_words[:8]),
        "A  b",
        "a\tB",
        "É",
        "é",
        "a b c",
        "a\xa0b",
        "",
        None,
    ]
    rng.shuffle(texts)
    rows = [(i * 7 - 500, text) for i, text in enumerate(texts)]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), block_bytes=block_bytes),
        brute_force_groups(rows),
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_compare = near_dedup._compare
    rng = random.Random(5)
    monkeypatch.setattr(
        near_dedup,
        "_compare",
        lambda df, *args: row_counts.append(df.count()) or original_compare(df, *args),
    )
    rows = [
        (doc_id, make_near_duplicate(words(200, 1), 1, rng)) for doc_id in range(3000)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_bytes=100_000)
    assert collect_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert sum(row_counts) < 6 * len(rows)


def test_sketches_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    for seed in range(200):
        tokens = words(1300, seed)
        index = SketchIndex(
            [" ".join(tokens[start : start + 704]) for start in (0, 100, 550)],
            NearDuplicateRule(),
        )
        assert index.candidates(0, np.array([False, True, True])).tolist() == [1]


def test_preserves_edge_case_rows_and_drops_only_duplicates(spark, configure):
    configure({"spark.gistmill.broadcastByteLimit": 0})
    duplicates = [(9100, EDGE_CASE_ROWS[3][1] + " and more"), (9101, "SAID twice")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    )
    assert_same_rows(
        deduplicated_df, with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_blank_text_and_invalid_utf8_with_near_duplicate_ids(spark):
    text = " ".join(words(50, 1))
    docs_df = documents(spark, [(1, text), (1, None), (1, " "), (2, f"{text} more")])
    # Deliberately append an invalid UTF-8 byte to document 2.
    docs_df = docs_df.selectExpr(
        "doc_id", "if(doc_id = 2, text || string(X'FF'), text) as text"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df),
        [(1, 46, 1, True), *[(1, 0, 1, True)] * 2, (2, 47, 1, False)],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
