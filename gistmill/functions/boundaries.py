"""Rule-based splitters that turn a text into an array of sentences.

Only spaces, tabs and line breaks are ever dropped. A null text yields a null array.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace

from gistmill.functions.text import lowercase

# Matches runs of non-whitespace joined by spaces or tabs that do not follow terminal punctuation. Possessive
# quantifiers keep Java's regex engine from recursing, so a sentence may be of any length.
_PLAIN_SENTENCE = r"[^ \t\r\n]+(?:(?<![.!?])[ \t]++[^ \t\r\n]+)*+"
_TRIMMED_LINE = r"[^ \t\r\n](?:[^\r\n]*[^ \t\r\n])?"


def plain_sentences(text: Column | str) -> Column:
    """Split text into lowercase sentences at line breaks and at spaces or tabs after ``.``, ``!`` or ``?``."""
    return regexp_extract_all(lowercase(text), lit(_PLAIN_SENTENCE), 0)


def trimmed_lines(text: Column | str) -> Column:
    """Split text into lines, trim surrounding spaces and tabs, and drop empty lines."""
    return regexp_extract_all(text, lit(_TRIMMED_LINE), 0)


def news_sentences(text: Column | str, abbreviations: Iterable[str]) -> Column:
    """Split news text into sentences, preserving case.

    A sentence ends at a line break, or at terminal punctuation and any closing quotes or brackets when followed by
    a space, tab or capitalized word. The period in one of the ``abbreviations``, given in lowercase, is not a boundary.
    """
    abbreviation_pattern = any_word_pattern(
        abbr for abbr in abbreviations if re.fullmatch(r"[a-z.]*\.", abbr)
    )
    boundary_pattern = (
        rf"[.!?](?<!(?<![A-Za-z.]){abbreviation_pattern})[\"”’)]*+(?=[ \t]|[A-Z][a-z])"
    )
    return trimmed_lines(regexp_replace(text, boundary_pattern, "$0\n"))


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex matching any of ``words``. It never matches if ``words`` is empty."""
    return f"(?i:{'|'.join(map(re.escape, sorted(set(words)))) or '(?!)'})"
