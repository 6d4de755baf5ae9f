"""Queries that read article CSV files or write results to files."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.functions.grammar import lowercase_grammar_sentences
from gistmill.jobs.csv_folder import summarize_folder, with_record_ids
from gistmill.operators.documents import with_sentences
from gistmill.operators.evaluation import with_recall
from gistmill.operators.graphs import add_reverse_edges
from gistmill.operators.sentence_tables import (
    extract_feed_sentences,
    compute_normalized_weights,
)
from gistmill.operators.similarity import compute_cosine_pairs
from gistmill.operators.textrank import summarize
from gistmill.sources import article_csv, edge_csv, text_records
from gistmill.sources.corpus import Corpus
from gistmill.workspace import new_scratch_path, materialize_as_parquet, verbatim


def summarize_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch job on the uploaded CSV files and return the saved summaries joined with their scores."""
    corpus = Corpus(spark, data_dir)
    result = summarize_folder(
        spark,
        _prepare_upload_folder(corpus),
        output or new_scratch_path(spark, "job"),
        corpus.analyzer,
    )
    joined = article_csv.with_file_ids(result.summaries).join(result.scores, "doc_id")
    return joined.select(
        "file_id", "record_no", "doc_id", "summary", "headline", "recall"
    )


def summarize_csv_to_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run the batch job with the grammar-based splitter and text output.

    Returns each article's sentences, summary line and recall.
    """
    corpus = Corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "job")
    splitter = lowercase_grammar_sentences
    result = summarize_folder(
        spark,
        _prepare_upload_folder(corpus),
        output,
        corpus.analyzer,
        splitter=splitter,
        as_text=True,
        single_file=single_file,
    )
    joined = result.articles.join(result.summaries, "doc_id", "left").join(
        result.scores, "doc_id", "left"
    )
    articles = article_csv.with_file_ids(with_sentences(joined, splitter))
    return articles.select(
        "file_id", "record_no", "doc_id", "sentences", "summary_line", "recall"
    )


def read_article_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read articles from the uploaded CSV files, quarantining records without exactly three fields in ``output``."""
    records = article_csv.with_file_ids(
        article_csv.read_records(spark, _prepare_upload_folder(Corpus(spark, data_dir)))
    )
    article_csv.rejected_records(records).write.parquet(
        output or new_scratch_path(spark, "rejected")
    )
    return article_csv.filter_accepted_records(records)


def audit_article_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header and report malformed, empty-text and duplicate records before a run."""
    uploads = Corpus(spark, data_dir).table("article_files", "file_id", "content")
    return article_csv.audit_files(article_csv.parse_files(uploads), "file_id")


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique, deterministic ID that the batch job assigns to each uploaded article."""
    upload_dir = _prepare_upload_folder(Corpus(spark, data_dir))
    records = materialize_as_parquet(
        article_csv.filter_accepted_records(
            article_csv.read_records(spark, upload_dir)
        ).drop("title", "text")
    )
    records_with_ids = article_csv.with_file_ids(with_record_ids(records, upload_dir))
    return records_with_ids.select("file_id", "record_no", "doc_id", "headline")


def write_summary_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the summaries as ``(doc_id,(summary,headline))`` records and return the lines written."""
    corpus = Corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "summary-lines")
    text_records.write_summary_records(
        summarize(corpus.articles("headline"), corpus.analyzer), output, single_file
    )
    return text_records.read_lines(spark, output)


def write_score_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the headline recall scores as ``(doc_id,recall)`` records, then read them back as parsed rows."""
    corpus = Corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "score-lines")
    scores = with_recall(summarize(corpus.articles("headline"), corpus.analyzer))
    text_records.write_score_records(scores, output, single_file)
    return text_records.read_score_records(spark, output)


def export_similarity_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each live report's full similarity matrix as a CSV edge list and return the edges.

    Diagonal entries are excluded.
    """
    corpus = Corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "matrices")
    weights = compute_normalized_weights(
        extract_feed_sentences(corpus.table("live_sentences")), corpus.analyzer
    )
    edges = add_reverse_edges(
        compute_cosine_pairs(weights, node="sent_id", with_zeros=True)
    )
    edge_csv.write_edge_lists(
        edges.withColumnsRenamed({"src": "sent_id_1", "dst": "sent_id_2"}), output
    )
    return edge_csv.read_edge_lists(spark, verbatim(output))


def _prepare_upload_folder(corpus: Corpus) -> str:
    upload_dir = new_scratch_path(corpus.spark, "uploads")
    article_csv.write_uploads(corpus.table("article_files"), upload_dir)
    return verbatim(upload_dir)
