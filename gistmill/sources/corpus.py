"""Read a corpus stored as a folder of Parquet tables, each named ``<table>.parquet``."""

from collections import defaultdict
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, explode

from gistmill.functions.text import ASCII_WORD, UNICODE_WORD, Analyzer, tokens
from gistmill.workspace import glob, verbatim

SCHEMAS = {
    "articles": (
        "doc_id bigint, headline string, title string, text string, lang string, outlet string, story_id bigint, "
        "published_at timestamp_ntz"
    ),
    "article_files": "file_id bigint, content string, received_at timestamp_ntz",
    "article_changes": (
        "change_id bigint, doc_id bigint, change_type string, outlet string, headline string, title string, "
        "text string, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "live_sentences": (
        "sent_id string, doc_id bigint, sent_pos int, sentence string, posted_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "sentence_picks": "sent_id string, editor string, picked boolean",
    "sentence_edges": "doc_id bigint, sent_id_1 string, sent_id_2 string, similarity double",
    "summary_pairs": (
        "pair_id bigint, doc_id bigint, system_name string, predicted_summary string, true_summary string, "
        "submitted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "summary_ratings": "rating_id bigint, pair_id bigint, rater string, score int",
    "feature_articles": "doc_id bigint, headline string, title string, text string",
    "boundary_marks": "mark_id bigint, doc_id bigint, char_pos int, kind string, ends_sentence boolean",
    "stop_words": "word string, lang string",
    "abbreviations": "abbreviation string",
}

DEFAULT_LANGUAGE = "en"

# Word lists become literals in the query plan, which is sent to every task. Lists longer than this are first
# filtered to the entries that occur in the corpus.
SHORT_LIST_ROWS = 50_000


class Corpus:
    """Reads the tables in ``folder`` using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, *columns: Column | str) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            verbatim(f"{self.folder}/{name}.parquet")
        )
        return df.select(*columns) if columns else df

    def articles(self, *columns: Column | str) -> DataFrame:
        """Read ``doc_id``, ``text`` and any additional columns from the article archive."""
        return self.table("articles", "doc_id", "text", *columns)

    def documents(self, *columns: Column | str) -> DataFrame:
        """Read ``doc_id``, ``text`` and any additional columns from the general documents, which have no headlines."""
        return self.table("documents", "doc_id", "text", *columns)

    @cached_property
    def stop_words(self) -> dict[str, list[str]]:
        """Stop words, keyed by language."""
        words_by_lang = defaultdict(list)
        for row in self._word_list("stop_words", ASCII_WORD, UNICODE_WORD):
            words_by_lang[row.lang].append(row.word)
        return dict(words_by_lang)

    @cached_property
    def analyzer(self) -> Analyzer:
        """The default analyzer, which extracts ASCII words and removes English stop words."""
        return Analyzer(self.stop_words.get(DEFAULT_LANGUAGE, []))

    @cached_property
    def abbreviations(self) -> list[str]:
        return [
            row.abbreviation
            for row in self._word_list("abbreviations", r"(?<![a-z.])(?:[a-z]*+\.)++")
        ]

    def _word_list(self, name: str, *patterns: str) -> list[Row]:
        """Collect a word list. If it is long, filter its first column to corpus tokens that match ``patterns``."""
        words_df = self.table(name)
        rows = words_df.take(SHORT_LIST_ROWS + 1)
        if len(rows) <= SHORT_LIST_ROWS:
            return rows
        other_names = [
            other
            for other in SCHEMAS
            if other != name and glob(self.spark, self.folder, f"{other}.parquet")
        ]
        tables = map(self.table, other_names)
        string_dfs = [
            df.select(column)
            for df in tables
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        text_df = reduce(DataFrame.union, string_dfs).toDF("text")
        tokens_df = text_df.select(
            explode(concat(*[tokens("text", regex) for regex in patterns])).alias(
                "used"
            )
        )
        return words_df.join(
            tokens_df.distinct(), words_df[0] == col("used"), "left_semi"
        ).collect()
