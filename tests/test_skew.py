"""Tests that the hot-key and large-table code paths match the default results and distribute the load."""

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from gistmill.jobs.csv_folder import summarize_folder
from gistmill.jobs.monthly import MonthlySummaries
from gistmill.jobs.summary_table import SummaryTable
from gistmill.operators import documents, similarity, skew, summarizers
from gistmill.operators.graphs import transition_weights
from gistmill.operators.tfidf import compute_sentence_weights, with_normalized_weights
from gistmill.settings import RankSettings
from gistmill.sources import corpus
from tests.brute_force import Document, split_plain
from tests.odd_corpus import OIL
from tests.queries import QUERIES, assert_matches_sql
from tests.support import STOP_WORDS, articles, assert_same_rows, get_physical_plan

# Per-query group row limits at which the test corpus has both hot and non-hot keys.
ROUTED_QUERIES = {
    "align_reference_sentences": 300,
    "edge_list_ranks": 100,
    "editor_agreement": 100,
    "export_similarity_matrices": 100,
    "given_sentence_tfidf": 100,
    "graph_nodes": 100,
    "headline_recall": 300,
    "score_against_references": 10,
    "score_rating_correlation": 5,
    "sentence_groups": 40,
    "stream_live_session_summaries": 400,
    "summarize_articles": 2,
    "summarize_corpus_idf": 100,
    "summarize_stories": 1000,
    "system_leaderboard": 8,
    "threshold_ranks": 1000,
    "transition_weights": 100,
}


@pytest.mark.parametrize(("name", "limit"), ROUTED_QUERIES.items())
def test_hot_key_path_matches_sql(
    spark, corpus_dir, configure, monkeypatch, name, limit
):
    instances = []
    original_init = skew.HotKeys.__init__

    def spy_init(self, *args, **kwargs):
        original_init(self, *args, **kwargs)
        instances.append(self)

    monkeypatch.setattr(skew.HotKeys, "__init__", spy_init)
    configure({skew.GROUP_ROW_LIMIT: limit, skew.BROADCAST_BYTE_LIMIT: 200})
    assert_matches_sql(spark, corpus_dir, name)
    assert any(hot_keys.any for hot_keys in instances)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 900 rows, a third of which have key 0."""
    return spark.range(900).withColumn(
        "key", when(col("id") < 300, 0).otherwise(col("id") % 60 + 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_salting_splits_hot_key_and_preserves_join_results(
    spark, lopsided, configure, broadcast_bytes
):
    configure({skew.GROUP_ROW_LIMIT: 50, skew.BROADCAST_BYTE_LIMIT: broadcast_bytes})
    hot_keys = skew.HotKeys(lopsided, ["key"])
    salted_groups = (
        hot_keys.scatter(lopsided, ["id"]).groupBy("key", skew.SALT).count().collect()
    )
    assert len(salted_groups) == 6 + 60
    assert max(group["count"] for group in salted_groups) < 75

    lookup_df = spark.range(40).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    for how in ("inner", "left"):
        assert_same_rows(
            hot_keys.join(lopsided, lookup_df, ["id"], how),
            lopsided.join(lookup_df, "key", how),
        )


def test_lookup_table_over_byte_limit_is_not_broadcast(spark, lopsided, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, skew.BROADCAST_BYTE_LIMIT: 1000}
    )
    for size, should_broadcast in ((10, True), (500, False)):
        joined = skew.join_lookup(
            lopsided, spark.range(size).toDF("key"), ["key"], ["id"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == should_broadcast


def test_running_count_handles_groups_spanning_range_partitions(lopsided, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 11,
        }
    )
    numbered = skew.with_running_count(lopsided, ["key"], [desc("id")], "place", "size")
    expected = lopsided.selectExpr(
        "id",
        "row_number() over (partition by key order by id desc)",
        "count(*) over (partition by key)",
    )
    assert_same_rows(numbered.select("id", "place", "size"), expected)


@pytest.mark.parametrize("count", [0, 7, documents.SMALL_LIMIT + 234, 5000])
def test_take_first_documents_with_small_and_large_limits(spark, count):
    df = spark.range(3000).select(
        lit("x").alias("text"), (col("id") * 7 % 3000).alias("doc_id")
    )
    assert_same_rows(
        documents.take_first_documents(df, count),
        [("x", i) for i in range(min(count, 3000))],
    )


def test_long_document_pairs_are_distributed_across_partitions(spark, analyzer):
    size = 5 * similarity.TILE_SIDE
    weights = compute_sentence_weights(
        documents.split_documents(articles(spark, "Oil fell. " * size)), analyzer
    )
    pairs = similarity.compute_cosine_pairs(
        with_normalized_weights(weights, ["doc_id", "sent_pos"])
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size * (size - 1) // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_sparse_document_shuffle_scales_linearly(spark, analyzer):
    def count_shuffled_rows(size):
        sparse_doc = articles(spark, " ".join(f"w{i} w{i + 1}." for i in range(size)))
        weights = compute_sentence_weights(
            documents.split_documents(sparse_doc), analyzer
        )
        return similarity.with_tiles(weights, ["doc_id"], "sent_pos").count()

    assert count_shuffled_rows(10_000) < 2.1 * count_shuffled_rows(5000) < 45_000


@pytest.mark.parametrize("job", ["csv", "monthly", "merge"])
def test_summary_jobs_use_join_based_ranking_for_long_text(
    spark, analyzer, tmp_path, configure, monkeypatch, job
):
    texts = [OIL, "Cats nap. Dogs run."]
    settings = RankSettings(iterations=0)
    folder = f"{tmp_path}/out"
    calls = []
    original_rank = summarizers.rank_sentences
    monkeypatch.setattr(
        summarizers,
        "rank_sentences",
        lambda *args: calls.append(args) or original_rank(*args),
    )
    configure({skew.GROUP_ROW_LIMIT: 5})
    timestamp = lit("2024-01-01").cast("timestamp_ntz")
    columns = {"headline": "", "change_type": "upsert", "change_id": 1}
    df = articles(spark, *texts).withColumns(
        {name: lit(value) for name, value in columns.items()}
    )
    if job == "csv":
        (tmp_path / "in.csv").write_text(
            "headline,title,text\n" + "".join(f',,"{text}"\n' for text in texts)
        )
        summaries = summarize_folder(
            spark, f"{tmp_path}/in.csv", folder, analyzer, settings
        ).summaries
    elif job == "monthly":
        (table := MonthlySummaries(spark, folder)).run(
            df.withColumn("published_at", timestamp), analyzer, settings
        )
        summaries = table.read()
    else:
        (table := SummaryTable(spark, folder, analyzer, settings)).apply(
            df.withColumn("changed_at", timestamp)
        )
        summaries = table.read()
    assert len(calls) == 1
    expected = [
        (Document(split_plain(text), STOP_WORDS, updates=1).summary(),)
        for text in texts
    ]
    assert_same_rows(summaries.select("summary"), expected)


@pytest.mark.parametrize("limit", [1, 100])
def test_transition_weights_handle_sum_overflow(spark, configure, limit):
    configure({skew.GROUP_ROW_LIMIT: limit})
    rows = [("a", "b", 1e308)] * 3 + [("a", "c", 1e308), ("b", "a", 5e-324)]
    edges = spark.createDataFrame(
        rows, "src string, dst string, weight double"
    ).withColumn("doc_id", lit(1))
    assert_same_rows(
        transition_weights(edges),
        [(1, "a", "b", 0.75), (1, "a", "c", 0.25), (1, "b", "a", 1.0)],
    )


def test_long_word_lists_are_filtered_by_join(spark, corpus_dir, model, monkeypatch):
    monkeypatch.setattr(corpus, "SHORT_LIST_ROWS", 5)
    assert_matches_sql(spark, corpus_dir, "summarize_multilingual")
    assert_same_rows(
        QUERIES["split_news_sentences"](spark, corpus_dir), model.split_news_sentences()
    )
