"""Queries that aggregate summary quality metrics across the corpus."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    grouping,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from gistmill.functions import sentence_graph
from gistmill.functions.arrays import array_sum, let, elements_at
from gistmill.functions.ranking import (
    best_first,
    join_sentences,
    summary_size,
    top_positions,
)
from gistmill.functions.scores import headline_recall
from gistmill.functions.text import tokens
from gistmill.jobs.monthly import month_of
from gistmill.operators.documents import split_documents
from gistmill.operators.evaluation import with_recall
from gistmill.operators.textrank import (
    build_document_graphs,
    summarize,
    with_graphs,
    with_summaries,
)
from gistmill.operators.tfidf import compute_sentence_weights
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources.corpus import Corpus


def recall_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage and headline recall by outlet and month, with outlet subtotals and a grand total."""
    corpus = Corpus(spark, data_dir)
    group_keys = ["outlet", "month"]
    articles = corpus.articles(
        "headline", "outlet", month_of("published_at").alias("month")
    )
    scored = with_recall(summarize(articles, corpus.analyzer))
    level = (
        when(grouping("outlet") == 1, "total")
        .when(grouping("month") == 1, "outlet")
        .otherwise("month")
    )
    pooled_recall = try_divide(F.sum("n_shared"), F.sum("n_headline_tokens"))
    # An all-null placeholder row ensures a grand total for empty input without affecting the aggregates.
    placeholder = spark.range(1).select()
    totals = (
        _union_inputs_and_scores(articles, scored, group_keys)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            *_build_coverage_aggregates("n_articles"),
            pooled_recall.alias("pooled_recall"),
        )
        .filter((col("n_articles") > 0) | (col("level") == "total"))
    )
    return totals.select("level", *totals.drop("level").columns)


def holdout_recall_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary recall by source and language, holding out each document's first sentence as a proxy headline."""
    corpus = Corpus(spark, data_dir)
    group_keys = ["source", "lang"]
    documents = corpus.documents(*group_keys)
    segmented = split_documents(documents).withColumns(
        {
            "headline": get("sentences", 0),
            "sentences": F.slice("sentences", 2, size("sentences")),
        }
    )
    graphs = with_graphs(
        segmented, compute_sentence_weights(segmented, corpus.analyzer)
    )
    scored = with_recall(with_summaries(graphs, sentence_graph.ranks("graph")))
    return (
        _union_inputs_and_scores(documents, scored, group_keys)
        .groupBy(*group_keys)
        .agg(*_build_coverage_aggregates("n_documents"))
    )


def quality_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary compression ratio, redundancy and recall by article length (2-3 sentences, 4-7, and so on)."""
    corpus = Corpus(spark, data_dir)
    summaries = with_recall(summarize(corpus.articles("headline"), corpus.analyzer))
    n_chosen = size("chosen")
    redundancy = (
        array_sum(elements_at(col("to_chosen"), col("chosen")))
        / n_chosen
        / (n_chosen - 1)
    )
    length_band = F.pow(2, length(F.bin(size("sentences"))) - 1).cast("int")
    return (
        summaries.withColumn(
            "to_chosen", sentence_graph.similarity_to("graph", "chosen")
        )
        .groupBy(length_band.alias("length_band"))
        .agg(
            count("*").alias("n_articles"),
            (F.sum(length("summary")) / F.sum(length("text"))).alias("kept_share"),
            avg(redundancy).alias("mean_redundancy"),
            avg("recall").alias("mean_recall"),
        )
    )


def selection_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean sentence rank and selection rate by decile of position within the article."""
    corpus = Corpus(spark, data_dir)
    positions = sequence(lit(0), size("sentences") - 1)
    summaries = summarize(corpus.articles(), corpus.analyzer).withColumns(
        {
            "linked": sentence_graph.similarity_to("graph", positions),
            "n_sentences": size("sentences"),
        }
    )
    # Emit an extra entry per selected sentence to get total and selected counts in one pass without an array lookup.
    entries = concat(
        transform(
            positions,
            lambda i: _build_sentence_entry(
                i, False, col("scores")[i], col("linked")[i] == 0
            ),
        ),
        transform(
            "chosen", lambda i: _build_sentence_entry(i, True, lit(None), lit(False))
        ),
    )
    n_sentences = count_if(~col("is_choice"))
    n_chosen = count_if("is_choice")
    return (
        summaries.select("n_sentences", inline(entries))
        .groupBy(
            floor(10.0 * col("sent_pos") / col("n_sentences"))
            .cast("int")
            .alias("tenth")
        )
        .agg(
            n_sentences.alias("n_sentences"),
            count("rank").alias("n_nodes"),
            count_if("is_isolated").alias("n_isolated"),
            n_chosen.alias("n_chosen"),
            (n_chosen / n_sentences).alias("chosen_share"),
            avg("rank").alias("mean_rank"),
        )
    )


def missed_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each headline term is kept in the summary, dropped from it, or absent from the article text."""
    corpus = Corpus(spark, data_dir)
    headline_terms = col("wanted")
    missed_terms = col("missed")

    def tag_terms(terms: Column, status: str) -> Column:
        return transform(
            terms, lambda term: struct(term.alias("word"), lit(status).alias("fate"))
        )

    def classify_terms(dropped: Column) -> Column:
        kept = array_except(headline_terms, missed_terms)
        absent = array_except(missed_terms, dropped)
        return concat(
            tag_terms(kept, "kept"),
            tag_terms(dropped, "dropped"),
            tag_terms(absent, "absent"),
        )

    return (
        summarize(corpus.articles("headline"), corpus.analyzer)
        .withColumn("wanted", corpus.analyzer.distinct_terms("headline"))
        .withColumn(
            "missed",
            array_except(
                headline_terms, array_intersect(tokens("summary"), headline_terms)
            ),
        )
        .select(
            inline(let(array_intersect(tokens("text"), missed_terms), classify_terms))
        )
        .groupBy("word")
        .agg(
            count("*").alias("n_headlines"),
            *[
                count_if(col("fate") == status).alias(f"n_{status}")
                for status in ("kept", "dropped", "absent")
            ],
        )
    )


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    iterations: Sequence[int] = (0, 3, 10),
    reset_percents: Sequence[int] = (5, 15, 50),
) -> DataFrame:
    """Report mean headline recall and the number of summaries that differ from the default for each grid point.

    Terms and weights are computed once for the whole parameter grid.
    """
    corpus = Corpus(spark, data_dir)
    grid = list(product(iterations, reset_percents))
    settings = [
        DEFAULT_SETTINGS,
        *[RankSettings(n_iterations, percent / 100) for n_iterations, percent in grid],
    ]
    grid_points = lit([list(point) for point in grid])

    def evaluate_grid_point(point: Column, i: Column) -> Column:
        chosen = col("choices")[i + 1]
        recall = headline_recall(join_sentences("sentences", chosen), "headline")
        return struct(
            point.alias("label"),
            recall.alias("recall"),
            (chosen != col("choices")[0]).alias("changed"),
        )

    n_chosen = summary_size(col("n_nodes"))
    results = (
        build_document_graphs(corpus.articles("headline"), corpus.analyzer)
        .withColumn(
            "ranks",
            array(*[sentence_graph.ranks("graph", setting) for setting in settings]),
        )
        .withColumn(
            "choices",
            transform(
                "ranks", lambda ranks: top_positions(best_first(ranks), n_chosen)
            ),
        )
        .select(inline(transform(grid_points, evaluate_grid_point)))
    )
    grid_placeholders = spark.range(1).select(explode(grid_points).alias("label"))
    return (
        results.unionByName(grid_placeholders, allowMissingColumns=True)
        .groupBy(
            col("label")[0].alias("iterations"), col("label")[1].alias("reset_percent")
        )
        .agg(
            count("recall").alias("n_scored"),
            avg("recall").alias("mean_recall"),
            count_if("changed").alias("n_changed"),
        )
    )


def _build_sentence_entry(
    position: Column, is_selection_entry: bool, rank: Column, is_isolated: Column
) -> Column:
    return struct(
        position.alias("sent_pos"),
        lit(is_selection_entry).alias("is_choice"),
        rank.alias("rank"),
        is_isolated.alias("is_isolated"),
    )


def _union_inputs_and_scores(
    inputs: DataFrame, scored: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Union input document rows and summary rows so that one aggregation can count both without a join."""
    summaries = scored.select(
        *group_keys,
        "recall",
        "n_shared",
        "n_headline_tokens",
        lit(True).alias("is_summary"),
    )
    return summaries.unionByName(
        inputs.select(*group_keys, lit(False).alias("is_summary")),
        allowMissingColumns=True,
    )


def _build_coverage_aggregates(input_count_alias: str) -> list[Column]:
    return [
        count_if(~col("is_summary")).alias(input_count_alias),
        count_if("is_summary").alias("n_summarized"),
        count("recall").alias("n_scored"),
        avg("recall").alias("mean_recall"),
    ]
