"""Tests for report and comparison queries on small inputs with hand-computed expected results."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_corpus import write_empty_corpus
from tests.queries import QUERIES
from tests.support import assert_same_rows

JANUARY = datetime(2024, 1, 31, 23)
FEBRUARY = datetime(2024, 2, 1)

TABLES = {
    "articles": (
        "doc_id headline text outlet published_at",
        (1, "Oil fell", "Oil fell. Cats sleep.", "post", JANUARY),
        (2, "Dogs run far away", "Dogs bark. Rain falls.", "post", FEBRUARY),
        (3, "Short", "Too short.", "mail", JANUARY),
    ),
    "summary_pairs": (
        "pair_id doc_id system_name predicted_summary true_summary submitted_at",
        (1, 1, "a", "oil fell", "oil fell", JANUARY),
        (2, 1, "b", "oil fell cats x oil", "tax", JANUARY),
        (3, 2, "a", "dogs", "rain", FEBRUARY),
        (4, 2, "b", "bark", "rain", FEBRUARY),
        (4, 2, "b", "bark", "rain", FEBRUARY),
    ),
    "sentence_edges": (
        "doc_id sent_id_1 sent_id_2 similarity",
        (7, "a", "a", 1.0),
        (7, "a", "b", 0.5),
        (7, "a", "b", 0.5),
        (7, "b", "a", -1.0),
        (7, "b", "c", 0.0),
        (7, "b", None, 0.2),
    ),
}

CASES = {
    "audit_edge_lists": (
        "n_rows n_null_ends n_nodes n_self_pairs n_repeats n_invalid n_above_one n_one_way is_complete",
        (6, 1, 3, 1, 1, 1, 0, 1, False),
    ),
    "recall_rollup": (
        "level outlet month n_articles n_summarized mean_recall pooled_recall",
        ("month", "post", "2024-01", 1, 1, 1.0, 1.0),
        ("month", "post", "2024-02", 1, 1, 0.25, 0.25),
        ("month", "mail", "2024-01", 1, 0, None, None),
        ("outlet", "post", None, 2, 2, 0.625, 0.5),
        ("outlet", "mail", None, 1, 0, None, None),
        ("total", None, None, 3, 2, 0.625, 0.5),
    ),
    "missed_headline_terms": (
        "word n_headlines n_kept n_dropped n_absent",
        *[(word, 1, 1, 0, 0) for word in ("oil", "fell", "dogs")],
        *[(word, 1, 0, 0, 1) for word in ("run", "far", "away")],
    ),
    "system_leaderboard": (
        "system_name n_pairs n_scored mean_similarity median_similarity place",
        ("a", 2, 2, 0.5, 0.5, 1),
        ("b", 2, 2, 0.0, 0.0, 2),
    ),
    "system_head_to_head": (
        "system_a system_b n_documents wins_a wins_b n_ties mean_a mean_b",
        ("a", "b", 2, 1, 0, 1, 0.5, 0.0),
    ),
    "copied_fragments": (
        "pair_id side n_tokens n_fragments longest coverage density",
        *[(1, side, 2, 1, 2, 1.0, 2.0) for side in ("predicted", "true")],
        (2, "predicted", 5, 2, 3, 0.8, 2.0),
        (2, "true", 1, 0, 0, 0.0, 0.0),
        *[
            (pair_id, side, 1, 1, 1, 1.0, 1.0)
            for pair_id in (3, 4)
            for side in ("predicted", "true")
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_corpus(tmp_path_factory, corpus_dir):
    folder = write_empty_corpus(tmp_path_factory.mktemp("worked"), corpus_dir)
    for name, (columns, *rows) in TABLES.items():
        path = f"{folder}/{name}.parquet"
        records = [dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
    return folder


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, worked_corpus, name):
    columns, *expected = CASES[name]
    assert_same_rows(
        QUERIES[name](spark, worked_corpus).select(columns.split()), expected
    )
