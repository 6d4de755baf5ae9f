"""Queries that run each operator with its default parameters on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from gistmill.llm.decontamination import with_benchmark_hits
from gistmill.llm.embedding_dedup import find_embedding_groups
from gistmill.llm.html_extraction import fit_labeller, with_main_text
from gistmill.llm.language_id import fit_languages, with_language
from gistmill.llm.line_dedup import remove_repeated_runs
from gistmill.llm.mixing import MixConfig, plan_mix
from gistmill.llm.near_dedup import find_near_duplicate_groups
from gistmill.llm.pii import fit_pii, redaction_edits, strict_pii_spans, with_pii_spans
from gistmill.llm.token_counts import TokenCounter, with_token_counts
from gistmill.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from gistmill.operators.skew import repartition_small_input
from gistmill.workspace import verbatim

DEFAULT_MIX = MixConfig(weights=(5, 2, 1))


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(verbatim(f"{corpus_dir}/{name}.parquet"))


def token_counts(
    spark: SparkSession, corpus_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after redacting well-formed PII."""
    documents = _read_documents(spark, corpus_dir).withColumn(
        "edits", redaction_edits(strict_pii_spans("text"))
    )
    return with_token_counts(
        documents, TokenCounter.load(spark, rank_file), "edits"
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        size("edits").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_redacted"),
        "n_chars_reencoded",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(_read_documents(spark, corpus_dir))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and count the lines removed per document."""
    return remove_repeated_runs(_read_documents(spark, corpus_dir))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matched item IDs."""
    hits = with_benchmark_hits(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page and return it with its length."""
    pages = repartition_small_input(read_table(spark, corpus_dir, "pages"))
    texts = with_main_text(pages, fit_labeller(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized mix, weighting the sources 5, 2, 1 in turn."""
    return plan_mix(_read_documents(spark, corpus_dir, "source"), DEFAULT_MIX)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% of labels marked ``held_out``."""
    documents = _read_documents(spark, corpus_dir)
    score = toxicity_model(documents, read_table(spark, corpus_dir, "labels")).score(
        "text"
    )
    scored = documents.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier on the 75% of labels outside the holdout set."""
    return fit_toxicity(documents, labels.filter(~_is_toxicity_holdout()))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and digest of well-formed PII, and all spans to redact as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("strict_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    documents = _read_documents(spark, corpus_dir)
    return with_pii_spans(documents, fit_pii(documents)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans("strict_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% of documents marked ``held_out``."""
    documents = _read_documents(spark, corpus_dir, "lang")
    is_holdout = _fold_id(5) == 0
    predictions = with_language(documents, fit_languages(documents.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "family"
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the one to keep."""
    return find_embedding_groups(read_table(spark, corpus_dir, "embeddings"))


def _read_documents(
    spark: SparkSession, corpus_dir: str, *extra_cols: str
) -> DataFrame:
    return repartition_small_input(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2
