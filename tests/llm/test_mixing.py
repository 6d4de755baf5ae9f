"""Tests for per-source target sizes and the rounding of copy counts to meet them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from gistmill.llm import queries
from gistmill.llm.mixing import MixConfig, mix_sources, plan_mix
from gistmill.operators.skew import BROADCAST_BYTE_LIMIT, GROUP_ROW_LIMIT
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_meets_targets(rows_by_source):
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / (rows[0].source_size or 1)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3
            for row in rows
            if row.size
        )


def test_excess_over_cap_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 60, "é": 500, None: 430}
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(documents(spark, rows), MixConfig((5, 2, 1)))
    assert_same_rows(
        plan_df.select("source", "target"),
        [("B", 30.0), ("a", 180.0), ("é", 790 / 6), (None, 5 * 790 / 6)],
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark):
    plan_df = queries.source_mix(spark, get_sample_dir())
    rows_by_source = group_by_source(plan_df)
    assert_meets_targets(rows_by_source)
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    assert "Python" not in get_physical_plan(plan_df)


def test_rounding_with_deep_tree_is_unbiased_and_deterministic(spark, configure):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.choice([1, 40]), "en", "hot" if n % 3 else f"s{n % 20}")
        for n in range(9000)
    ]
    rows += [(n, "w w", "en", None) for n in range(9000, 9600)]
    config = MixConfig(when(col("source") == "hot", 5).otherwise(1), fan_in=8)
    plan_df = plan_mix(documents(spark, rows), config)
    rows_by_source = group_by_source(plan_df)
    assert_meets_targets(rows_by_source)
    for size in (1, 40):
        same_size_rows = [row for row in rows_by_source["hot"] if row.size == size]
        sampling_rate = same_size_rows[0].target / same_size_rows[0].source_size
        assert sum(row.copies for row in same_size_rows) / len(
            same_size_rows
        ) == pytest.approx(sampling_rate, abs=0.03)
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            BROADCAST_BYTE_LIMIT: 200,
            GROUP_ROW_LIMIT: 500,
        }
    )
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(5), config), plan_df
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    config = MixConfig((1, 1, 0), share=5)
    mixed_df = mix_sources(docs_df, config)
    expected = [
        (*row, copy_no)
        for row in EDGE_CASE_ROWS
        if row[3] and (row[1] or "").strip()
        for copy_no in (1, 2, 3)
    ]
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "lang", "source", "copy_no"), expected
    )
    assert plan_mix(docs_df, config).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(documents(spark, rows), MixConfig((1,))).count() == 0
