"""Tests for ranking on worked examples, generated documents and edge-case graph topologies."""

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from gistmill.functions.text import MultilingualAnalyzer
from gistmill.operators.components import find_connected_components
from gistmill.operators.graphs import converged_ranks
from gistmill.operators.sentence_tables import rank_sentences
from gistmill.operators.skew import GROUP_ROW_LIMIT
from gistmill.operators.summarizers import summarize_any_length, summarize_recursively
from gistmill.operators.textrank import explode_ranked_sentences, summarize
from gistmill.settings import RankSettings
from tests.brute_force import Document, split_plain
from tests.odd_corpus import OIL
from tests.support import STOP_WORDS, articles, assert_same_rows


@pytest.mark.parametrize(
    ("iterations", "ranks", "order"),
    [
        (-3, [0.349578, 0.349578, None, 0.337265, 0.15, 0.243578], [0, 1, 3, 5, 4]),
        (10, [0.940474, 0.940474, None, 1.005868, 0.15, 0.577685], [3, 0, 1, 5, 4]),
    ],
)
def test_worked_example(spark, analyzer, iterations, ranks, order):
    row = summarize(articles(spark, OIL), analyzer, RankSettings(iterations)).first()
    assert row.scores == pytest.approx(ranks, abs=1e-6)
    assert row.scores[4] == 0.15
    assert [node.sent_pos for node in row.ranking] == order
    assert (
        row.summary
        == "oil prices fell.. oil supply rose.. prices fell as supply rose.. oil, oil demand."
    )


def test_summary_requires_at_least_two_nodes(spark, analyzer):
    texts = [
        None,
        "",
        "Oil fell.",
        "Oil fell. It is.",
        "Oil fell. Cats sleep.",
        "Oil fell. " * 4,
    ]
    summaries = summarize(articles(spark, *texts), analyzer)
    assert_same_rows(
        summaries.select("doc_id", "chosen"), [(4, [0, 1]), (5, [0, 1, 2])]
    )


def test_duplicate_sentences_are_not_compared_pairwise(spark, analyzer):
    """The full similarity matrix for this document would have ten billion entries."""
    doc_df = spark.range(1).select(
        col("id").alias("doc_id"), repeat(lit("Oil fell. "), 100_000).alias("text")
    )
    assert summarize(doc_df, analyzer).select("chosen").first().chosen == list(
        range(50_001)
    )


def test_rejects_invalid_parameters(spark, analyzer):
    with pytest.raises(ValueError, match="between 0 and 1"):
        RankSettings(reset_probability=1.5)
    with pytest.raises(ValueError, match="three sentences"):
        summarize_recursively(articles(spark, OIL), analyzer, max_sentences=2)
    with pytest.raises(ValueError, match="only settle"):
        converged_ranks(spark.range(1), settings=RankSettings(reset_probability=0))


WORDS = [
    "oil ",
    "Oil",
    "fell ",
    "rose",
    "the ",
    "it ",
    "3.5",
    "é",
    "İ",
    "\N{KELVIN SIGN}",
    "ΟΣ",
]
BREAKS = [". ", "! ", "?\t", ".", "\n", "\r", " ", "\xa0"]
TEXTS = st.lists(st.sampled_from(WORDS + BREAKS), min_size=5, max_size=60).map("".join)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(TEXTS, min_size=40, max_size=40), st.integers(0, 15), st.floats(0, 1))
def test_generated_document_ranks_match_brute_force(
    spark, analyzer, texts, iterations, reset_probability
):
    ranked = explode_ranked_sentences(
        summarize(
            articles(spark, *texts),
            analyzer,
            RankSettings(iterations, reset_probability),
        )
    )
    documents = [
        Document(split_plain(text), STOP_WORDS, iterations + 1, reset_probability)
        for text in texts
    ]
    expected = [
        (
            doc_id,
            node,
            document.sentences[node],
            document.ranks[node],
            position,
            node in document.chosen,
        )
        for doc_id, document in enumerate(documents)
        if len(document.nodes) >= 2
        for position, node in enumerate(document.best_first, 1)
    ]
    assert_same_rows(ranked, expected)


def test_in_task_and_join_based_ranks_match(spark, analyzer, configure):
    texts = [OIL, "It is. It is.", "Oil.", "Oil fell. " * 7 + "Cats."]
    rows = [
        (doc_id, i // 2, str(-i), text)
        for doc_id in range(4)
        for i, text in enumerate(split_plain(texts[doc_id]))
    ]
    sentences = spark.createDataFrame(
        rows, "doc_id bigint, sent_pos int, sent_id string, sentence string"
    )
    in_task_ranks = rank_sentences(sentences, analyzer, RankSettings(2, 0.3))
    configure({GROUP_ROW_LIMIT: 1})
    assert_same_rows(
        rank_sentences(sentences, analyzer, RankSettings(2, 0.3)),
        in_task_ranks,
        tolerance=1e-12,
    )


def test_long_text_uses_language_specific_stop_words(spark, configure):
    configure({GROUP_ROW_LIMIT: 1})
    text = "Die Größe zählt. Die. Größe wächst."
    texts = spark.createDataFrame(
        [(1, "de", text), (2, "en", text)], "doc_id bigint, lang string, text string"
    )
    summaries = summarize_any_length(
        texts, MultilingualAnalyzer({"de": ["die"]}), RankSettings(iterations=0)
    )
    assert_same_rows(summaries.select("lang", "n_nodes"), [("de", 2), ("en", 3)])


def test_distributed_star_graph_converges_to_closed_form_ranks(spark, configure):
    configure({GROUP_ROW_LIMIT: 100})
    edges = [
        (1, *endpoints, 1.0)
        for leaf in range(1, 301)
        for endpoints in ((0, leaf), (leaf, 0))
    ]
    star_graph = spark.createDataFrame(
        edges, "doc_id bigint, src int, dst int, weight double"
    )
    hub_rank = (0.6 + 0.4 * 0.6 * 300) / (1 - 0.4**2)
    expected = [
        (1, 0, hub_rank),
        *((1, leaf, 0.6 + 0.4 * hub_rank / 300) for leaf in range(1, 301)),
    ]
    assert_same_rows(
        converged_ranks(star_graph, 1e-4, RankSettings(reset_probability=0.6)),
        expected,
        tolerance=1e-4,
    )


def test_long_permuted_chain_is_one_connected_component(spark):
    size = 50_021
    chain = spark.range(size - 1).selectExpr(
        "1 as doc_id",
        f"id * 7919 % {size} as src",
        f"(id + 1) * 7919 % {size} as dst",
        "1d as weight",
    )
    assert_same_rows(
        find_connected_components(chain, 0.5).groupBy("group_id", "group_size").count(),
        [(0, size, size)],
    )
