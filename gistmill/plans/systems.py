"""Queries that score and compare the summaries submitted by external systems."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    size,
    struct,
    when,
)

from gistmill.functions.ranking import round_score
from gistmill.functions.scores import (
    clipped_overlap,
    common_subsequence_length,
    overlap_metrics,
    tokens_or_empty,
)
from gistmill.functions.text import ngrams
from gistmill.operators import statistics
from gistmill.operators.alignment import align_sentences
from gistmill.operators.evaluation import (
    distinct_pairs,
    mean_ratings,
    with_pair_similarity,
)
from gistmill.operators.fragments import fragment_statistics
from gistmill.operators.skew import top_n_per_group, repartition_small_input
from gistmill.sources.corpus import Corpus
from gistmill.workspace import materialize

SYSTEM_KEY = ["system_name"]


def score_summary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between each submitted summary and its human-written reference."""
    return _compute_pair_scores(Corpus(spark, data_dir))


def ngram_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 (Lin, 2004) from the unigram and bigram overlap of each summary pair."""

    def build_ngram_struct(n: int) -> Column:
        predicted = ngrams(col("predicted"), n)
        reference = ngrams(col("truth"), n)
        return struct(
            lit(n).alias("n"), predicted.alias("predicted"), reference.alias("truth")
        )

    return (
        _tokenize_pairs(Corpus(spark, data_dir))
        .select("pair_id", inline(array(build_ngram_struct(1), build_ngram_struct(2))))
        .withColumn("n_shared", clipped_overlap(col("predicted"), col("truth")))
        .select(
            "pair_id",
            "n",
            "n_shared",
            *overlap_metrics(col("n_shared"), size("predicted"), size("truth")),
        )
        .dropDuplicates(["pair_id", "n"])
    )


def subsequence_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-L (Lin, 2004) from the longest common subsequence of tokens in each summary pair."""
    metrics = overlap_metrics(col("common_length"), size("predicted"), size("truth"))
    return (
        _tokenize_pairs(Corpus(spark, data_dir))
        .withColumn("common_length", common_subsequence_length("predicted", "truth"))
        .select("pair_id", "common_length", *metrics)
        .transform(distinct_pairs)
    )


def copied_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each submitted and reference summary is copied verbatim from its article."""
    corpus = Corpus(spark, data_dir)
    pairs = corpus.table(
        "summary_pairs", "pair_id", "doc_id", "predicted_summary", "true_summary"
    )
    return fragment_statistics(distinct_pairs(pairs), corpus.articles())


def align_reference_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each reference summary sentence with the most similar sentence in its article."""
    corpus = Corpus(spark, data_dir)
    return align_sentences(
        corpus.table("summary_pairs"), corpus.articles(), corpus.analyzer
    )


def system_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank systems by the mean similarity of their summaries to the reference summaries."""
    scores = _materialize_system_scores(Corpus(spark, data_dir))
    system_stats = scores.groupBy(SYSTEM_KEY).agg(
        count("*").alias("n_pairs"),
        count("similarity").alias("n_scored"),
        avg("similarity").alias("mean_similarity"),
    )
    medians = statistics.compute_medians(
        scores, SYSTEM_KEY, "similarity"
    ).withColumnRenamed("median", "median_similarity")
    is_scored = col("n_scored") > 0
    rank = F.rank().over(
        Window.partitionBy(is_scored).orderBy(round_score("mean_similarity").desc())
    )
    return system_stats.join(medians, SYSTEM_KEY, "left").withColumn(
        "place", when(is_scored, rank)
    )


def system_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, ties and mean scores per system pair, using their latest scored submissions on shared documents."""
    scores = _materialize_system_scores(Corpus(spark, data_dir)).dropna(
        subset=["doc_id", "similarity"]
    )
    latest = top_n_per_group(
        scores, ["doc_id", *SYSTEM_KEY], [desc("submitted_at"), desc("pair_id")], 1
    )
    a, b = (
        latest.select("doc_id", "system_name", "similarity").toDF(
            "doc_id", f"system_{x}", x
        )
        for x in "ab"
    )
    return (
        a.join(b, "doc_id")
        .filter(col("system_a") < col("system_b"))
        .groupBy("system_a", "system_b")
        .agg(
            count("*").alias("n_documents"),
            count_if(round_score("a") > round_score("b")).alias("wins_a"),
            count_if(round_score("a") < round_score("b")).alias("wins_b"),
            count_if(round_score("a") == round_score("b")).alias("n_ties"),
            avg("a").alias("mean_a"),
            avg("b").alias("mean_b"),
        )
    )


def score_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between similarity scores and human ratings for each system."""
    corpus = Corpus(spark, data_dir)
    rated = materialize(
        _materialize_system_scores(corpus)
        .dropna(subset=["similarity"])
        .join(mean_ratings(corpus.table("summary_ratings")), "pair_id")
        .select(
            *SYSTEM_KEY,
            "pair_id",
            round_score("similarity").alias("similarity"),
            round_score("rating").alias("rating"),
        )
    )
    ranked = statistics.with_mean_ranks(
        rated,
        SYSTEM_KEY,
        ["pair_id"],
        similarity_rank="similarity",
        rating_rank="rating",
    )
    return ranked.groupBy(SYSTEM_KEY).agg(
        count("*").alias("n_pairs"),
        statistics.correlation("similarity", "rating").alias("pearson"),
        statistics.correlation("similarity_rank", "rating_rank").alias("spearman"),
    )


def system_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's mean score with a 95% bootstrap confidence interval."""
    intervals = statistics.bootstrap_means(
        _materialize_system_scores(Corpus(spark, data_dir)),
        SYSTEM_KEY,
        ["pair_id"],
        "similarity",
    )
    return intervals.withColumnsRenamed(
        {"n_values": "n_scored", "mean": "mean_similarity"}
    )


def _tokenize_pairs(corpus: Corpus) -> DataFrame:
    return repartition_small_input(corpus.table("summary_pairs")).select(
        "pair_id",
        tokens_or_empty("predicted_summary").alias("predicted"),
        tokens_or_empty("true_summary").alias("truth"),
    )


def _compute_pair_scores(corpus: Corpus, *extra_columns: str) -> DataFrame:
    scored_pairs = with_pair_similarity(
        repartition_small_input(corpus.table("summary_pairs")), corpus.analyzer
    )
    return distinct_pairs(
        scored_pairs.select("pair_id", "doc_id", *extra_columns, "similarity")
    )


def _materialize_system_scores(corpus: Corpus) -> DataFrame:
    """Score pairs with a non-null system name, materializing the result because the reports read it repeatedly."""
    return materialize(
        _compute_pair_scores(corpus, *SYSTEM_KEY, "submitted_at").dropna(
            subset=SYSTEM_KEY
        )
    )
