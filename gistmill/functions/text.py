"""Tokenization and stop word filtering."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    coalesce,
    collate,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from gistmill.functions.arrays import let

# In Java regexes, \w matches only ASCII letters, digits and the underscore.
ASCII_WORD = r"\w+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def lowercase(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` uses the JVM locale and may produce a dotless i."""
    return lower(collate(text, "UNICODE")).cast("string")


def tokens(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Split text into lowercase tokens, preserving order, duplicates and stop words."""
    return regexp_extract_all(lowercase(text), lit(pattern), 0)


def ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of ``words`` as space-separated strings."""
    if n == 1:
        return words
    return let(
        words,
        lambda arr: transform(
            F.slice(arr, n, size(arr)),
            lambda _, i: array_join(F.slice(arr, i + 1, n), " "),
        ),
    )


class Analyzer:
    """Extracts terms from text by tokenizing it and removing stop words.

    ``context`` lists the additional document columns that the stop word filter reads. ``summarize``,
    ``summarize_any_length`` and ``rank_sentences`` propagate these columns.
    """

    context: tuple[str, ...] = ()

    def __init__(self, stop_words: Iterable[str], pattern: str = ASCII_WORD):
        self.pattern = pattern
        # A SQL string sends the list to the JVM in one call, whereas ``isin`` would make several calls per word.
        self._listed = ", ".join(map(_sql_string, sorted({"", *stop_words})))

    def tokens(self, text: Column | str) -> Column:
        return tokens(text, self.pattern)

    def is_term(self, column: str) -> Column:
        return expr(self._condition(column))

    def without_stop_words(self, words: Column | str) -> Column:
        """Remove stop words, preserving order and duplicates, unlike ``array_except``."""
        return call_function(
            "filter", words, expr(f"token -> {self._condition('token')}")
        )

    def terms(self, text: Column | str) -> Column:
        return self.without_stop_words(self.tokens(text))

    def distinct_terms(self, text: Column | str) -> Column:
        """Return the distinct terms of a text, or an empty array for null."""
        return array_distinct(self.terms(coalesce(text, lit(""))))

    def _condition(self, token: str) -> str:
        return f"{token} NOT IN ({self._listed})"


class MultilingualAnalyzer(Analyzer):
    """Tokenizes text in any script and applies the stop word list for each row's language."""

    def __init__(
        self, stop_words: Mapping[str, Iterable[str]], language_column: str = "lang"
    ):
        tagged_stop_words = (
            f"{word} {language}"
            for language, words in stop_words.items()
            for word in words
        )
        super().__init__(tagged_stop_words, UNICODE_WORD)
        self.context = (language_column,)

    def _condition(self, token: str) -> str:
        return super()._condition(f"concat_ws(' ', {token}, `{self.context[0]}`)")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
