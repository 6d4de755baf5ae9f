"""Tests that salting spreads frequent lines and duplicate groups across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gistmill.llm import salting
from gistmill.llm.embedding_dedup import find_embedding_groups
from gistmill.llm.line_dedup import remove_repeated_runs
from gistmill.llm.near_dedup import find_near_duplicate_groups
from gistmill.operators.skew import GROUP_ROW_LIMIT, SALT
from tests.llm.support import documents
from tests.llm.test_line_dedup import brute_force_deduplicate
from tests.support import assert_same_rows

LIMIT = 30


@pytest.fixture(autouse=True)
def balanced_joins(configure, monkeypatch):
    """Fail the test if any (key, salt) group exceeds twice the row limit."""
    max_group_sizes = []
    original_scatter = salting._scatter

    def scatter_spy(df, hot_keys, keys, spread_by):
        salted_df = original_scatter(df, hot_keys, keys, spread_by)
        max_group_sizes.append(
            salted_df.groupBy(*keys, SALT).count().agg(F.max("count")).first()[0] or 0
        )
        return salted_df

    configure({GROUP_ROW_LIMIT: LIMIT})
    monkeypatch.setattr(salting, "_scatter", scatter_spy)
    yield
    assert 0 < max(max_group_sizes) <= 2 * LIMIT


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_for_hot_and_null_keys(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id % 50 + 1 end as key"
    )
    totals_df = (
        skewed_df.filter("key < 40")
        .groupBy("key")
        .agg(count("*").alias("count"), F.min("id").alias("first"))
    )
    joined_df = salting.join_salted(skewed_df, totals_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed_df.join(totals_df, "key", how).drop("count"))


def test_line_dedup_with_lines_shared_by_all_documents(spark):
    rows = [
        (doc_id, f"a common line\nand another\npair {doc_id // 2}\nown {doc_id}\n}}")
        for doc_id in range(300)
    ]
    result_df = remove_repeated_runs(documents(spark, rows), 1, 10).drop(
        "lang", "source"
    )
    assert_same_rows(result_df, brute_force_deduplicate(rows, 1, 10))


def test_near_dedup_with_many_identical_and_empty_texts(spark):
    rows = [
        (doc_id, ("one text", "", f"text {doc_id}")[doc_id % 3])
        for doc_id in range(600)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(600)]
    )


def test_embedding_dedup_with_many_identical_and_null_vectors(spark):
    embeddings_df = spark.range(400).selectExpr(
        "id as vec_id", "if(id % 2 = 0, array(1d, 2d), null) as embedding"
    )
    expected = [
        (vec_id, 0, vec_id, True) if vec_id % 2 else (vec_id, 199, 0, vec_id == 0)
        for vec_id in range(400)
    ]
    assert_same_rows(find_embedding_groups(embeddings_df), expected)
