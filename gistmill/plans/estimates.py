"""Approximate queries that trade accuracy for cost, using sketches and candidate pair pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
)

from gistmill.operators.documents import split_documents
from gistmill.operators.related import find_related_documents
from gistmill.operators.similarity import (
    compute_distinct_cosine_pairs,
    deduplicate_sentences,
    find_pairs_above_threshold,
)
from gistmill.operators.skew import (
    repartition_by_keys,
    repartition_small_input,
    estimate_task_count,
    with_lanes,
)
from gistmill.operators.statistics import approx_weighted_percentiles
from gistmill.operators.textrank import summarize
from gistmill.operators.tfidf import compute_sentence_weights, explode_terms
from gistmill.sources.corpus import Corpus

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14
# A frequent-items sketch of this size bounds each term's count error at 0.022% of all occurrences.
_TRACKED_TERMS = 10_000


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term counts of each outlet's articles and summaries, for sizing term matrices."""
    corpus = Corpus(spark, data_dir)
    articles = corpus.articles("outlet")

    def estimate_distinct_terms(df: DataFrame, column: str) -> DataFrame:
        terms = with_lanes(
            explode_terms(df.select("outlet", column), corpus.analyzer, column)
        )
        sketches = terms.groupBy("outlet", "lane").agg(
            hll_sketch_agg("word", _SKETCH_BITS).alias("sketch")
        )
        return sketches.groupBy("outlet").agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"{column}_terms")
        )

    # With many outlets, each task sorts all its terms before aggregating, so a full file split is too large per task.
    n_tasks = estimate_task_count(articles)
    n_cores = spark.sparkContext.defaultParallelism
    repartitioned = (
        repartition_by_keys(articles, ["doc_id"], n_tasks)
        if n_tasks > n_cores
        else repartition_small_input(articles)
    )
    # Use a union because a join would not match rows with a null outlet.
    counts = (
        articles.groupBy("outlet")
        .agg(F.count("*").alias("n_articles"))
        .unionByName(
            estimate_distinct_terms(repartitioned, "text"), allowMissingColumns=True
        )
        .unionByName(
            estimate_distinct_terms(summarize(articles, corpus.analyzer), "summary"),
            allowMissingColumns=True,
        )
    )
    return (
        counts.groupBy("outlet")
        .agg(*[F.max(name).alias(name) for name in counts.columns[1:]])
        .fillna(0)
    )


def approx_similarity_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the positive sentence similarities per language, for choosing an edge threshold."""
    corpus = Corpus(spark, data_dir)
    keys = ["doc_id", "lang"]
    sentences = deduplicate_sentences(split_documents(corpus.articles("lang")), keys)
    pairs = compute_distinct_cosine_pairs(sentences, corpus.analyzer, keys)
    copies = col("src.copies").cast("bigint")
    n_pairs = when(col("src") == col("dst"), copies * (copies - 1) / 2).otherwise(
        copies * col("dst.copies")
    )
    quantiles = approx_weighted_percentiles(
        pairs, ["lang"], "similarity", n_pairs, percents
    )
    return quantiles.withColumnRenamed("n_values", "n_pairs")


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find summary terms with an estimated relative frequency of at least ``min_share``.

    Terms are counted in a single pass with fixed memory.
    """
    corpus = Corpus(spark, data_dir)
    summaries = summarize(corpus.articles(), corpus.analyzer).select("summary")
    partial_sketch = call_function(
        "approx_top_k_accumulate", "word", lit(_TRACKED_TERMS)
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(_TRACKED_TERMS))
    top_terms = call_function(
        "approx_top_k_estimate", "sketch", lit(int(1 / min_share) + 1)
    )
    return (
        with_lanes(explode_terms(summaries, corpus.analyzer, "summary"))
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n_terms"))
        # Without a grouping key, Spark fails on a partition that has no sketch to merge.
        .groupBy(lit("corpus"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_terms").alias("total_terms"))
        .select(inline(top_terms).alias("word", "n_occurrences"), "total_terms")
        .filter(col("n_occurrences") >= min_share * col("total_terms"))
    )


def approx_strong_edges(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find highly similar sentence pairs in each document without computing the full similarity matrix."""
    corpus = Corpus(spark, data_dir)
    weights = compute_sentence_weights(
        split_documents(corpus.documents()), corpus.analyzer
    )
    return find_pairs_above_threshold(weights, min_similarity)


def approx_related_articles(
    spark: SparkSession, data_dir: str, count: int = 3, min_similarity: float = 0.3
) -> DataFrame:
    """Find up to ``count`` similar articles per article, to display alongside its summary."""
    corpus = Corpus(spark, data_dir)
    return find_related_documents(
        corpus.articles(), corpus.analyzer, count, min_similarity
    )
