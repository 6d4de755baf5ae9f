"""Tests that compare every exact query with an independent SQL or brute-force reference implementation."""

import pytest

from tests import odd_corpus
from tests.brute_force import ReferenceModel
from tests.queries import QUERIES, SQL_STATEMENTS, assert_matches_sql
from tests.support import assert_same_rows

TOLERANCES = {"converged_edge_ranks": 1e-4, "latent_sentence_scores": 1e-6}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(spark, corpus_dir, name):
    assert_matches_sql(spark, corpus_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(ReferenceModel, name)]
)
def test_query_matches_brute_force(spark, corpus_dir, model, name):
    assert_same_rows(
        QUERIES[name](spark, corpus_dir),
        getattr(model, name)(),
        TOLERANCES.get(name, 1e-8),
    )


@pytest.mark.parametrize(
    "name",
    ["corpus_vocabulary", "parameter_sweep", "recall_rollup", "summarize_with_restart"],
)
def test_query_on_an_empty_corpus(spark, corpus_dir, tmp_path, name):
    assert_matches_sql(spark, odd_corpus.write_empty_corpus(tmp_path, corpus_dir), name)


@pytest.mark.parametrize(
    "name", ["keyword_ranks", "stream_system_scores", "summarize_with_restart"]
)
def test_results_do_not_depend_on_session_settings(spark, corpus_dir, configure, name):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.replaceHashWithSortAgg": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    assert_matches_sql(spark, corpus_dir, name)
