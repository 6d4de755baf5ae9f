"""End-to-end batch job that reads a folder of article CSV files and writes summaries and scores."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from gistmill.functions.boundaries import plain_sentences
from gistmill.functions.grammar import lowercase_grammar_sentences
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import Splitter, take_first_documents, with_doc_ids
from gistmill.operators.evaluation import with_recall
from gistmill.operators.summarizers import summarize_any_length
from gistmill.session import build_session
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.sources import text_records
from gistmill.sources.article_csv import (
    RECORD_KEY,
    filter_accepted_records,
    read_records,
    rejected_records,
    store_records,
)
from gistmill.sources.tables import write_table
from gistmill.workspace import (
    exists,
    get_glob_prefix_depth,
    materialize_as_parquet,
    temporary_tables,
)

USAGE = """usage: gistmill [options] <input path> <output folder> <iterations> <reset probability> <records, or 'all'>
  --grammar      split sentences by language rules instead of at every end mark
  --text         write summaries and scores as text records instead of Parquet
  --single-file  write one file for the summaries and one for the scores"""

_OPTIONS = {
    "--grammar": {"splitter": lowercase_grammar_sentences},
    "--text": {"as_text": True},
    "--single-file": {"single_file": True},
}


class Outputs(NamedTuple):
    """The three job outputs, each read back from the subfolder of the same name, and the input ``articles``."""

    summaries: DataFrame
    scores: DataFrame
    rejected: DataFrame
    articles: DataFrame


def with_record_ids(records: DataFrame, input_path: str) -> DataFrame:
    """Add a ``doc_id`` to the records read from ``input_path``. The ID is stable if the input folder is moved."""
    root_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{get_glob_prefix_depth(records.sparkSession, input_path)}}}"
    return with_doc_ids(
        records, [regexp_replace("file", root_pattern, ""), "record_no"], RECORD_KEY
    )


def summarize_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
    max_records: int | None = None,
    splitter: Splitter = plain_sentences,
    as_text: bool = False,
    single_file: bool = False,
) -> Outputs:
    """Summarize and score all articles, or the first ``max_records`` ordered by file and record number.

    The files are parsed once and their text is shuffled once. Outputs are Parquet, or the ``text_records`` formats if
    ``as_text`` is set. Raises ``FileExistsError`` before writing if ``output_folder`` contains a previous run's output.
    """
    output_paths = {
        name: f"{output_folder}/{name}" for name in ("summaries", "scores", "rejected")
    }
    for path in output_paths.values():
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists already; choose another output folder."
            )

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_table(df.repartition(1) if single_file else df, output_paths[name])

    records = store_records(read_records(spark, input_path))
    rejected = write_table(rejected_records(records), output_paths["rejected"])
    articles = with_record_ids(
        filter_accepted_records(records).drop("title"), input_path
    )
    if max_records is not None:
        articles = take_first_documents(articles, max_records, RECORD_KEY)
    summaries = summarize_any_length(articles, analyzer, settings, splitter=splitter)
    summaries = summaries.select("doc_id", *RECORD_KEY, "summary", "headline")
    summaries = (
        materialize_as_parquet(summaries)
        if as_text
        else write_output(summaries, "summaries")
    )
    scores = with_recall(summaries).select("doc_id", "recall")
    if not as_text:
        return Outputs(summaries, write_output(scores, "scores"), rejected, articles)
    text_records.write_summary_records(
        summaries, output_paths["summaries"], single_file
    )
    text_records.write_score_records(scores, output_paths["scores"], single_file)
    summary_lines = text_records.read_summary_lines(spark, output_paths["summaries"])
    return Outputs(
        summary_lines,
        text_records.read_score_records(spark, output_paths["scores"]),
        rejected,
        articles,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line with Spark's English stop words and return the exit code."""
    argv = sys.argv[1:] if argv is None else argv
    options = {
        name: value for flag in argv for name, value in _OPTIONS.get(flag, {}).items()
    }
    try:
        input_path, output_folder, iterations, reset_prob, record_limit = (
            arg for arg in argv if arg not in _OPTIONS
        )
        settings = RankSettings(int(iterations), float(reset_prob))
        max_records = None if record_limit == "all" else _parse_count(record_limit)
    except ValueError:
        print(USAGE, file=sys.stderr)
        return 2

    spark = build_session()
    analyzer = Analyzer(StopWordsRemover.loadDefaultStopWords("english"))
    try:
        with temporary_tables(spark):
            summarize_folder(
                spark,
                input_path,
                output_folder,
                analyzer,
                settings,
                max_records,
                **options,
            )
    except FileExistsError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _parse_count(text: str) -> int:
    if int(text) < 0:
        raise ValueError(f"A count cannot be negative: {text}")
    return int(text)
