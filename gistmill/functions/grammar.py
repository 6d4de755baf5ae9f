"""Sentence boundary detection for written English, using regexes composed from named rules.

The first pass protects punctuation inside quotations and parentheticals and after list numbers. The second splits at
the remaining punctuation. The protection marker is a carriage return, which is safe to use once all line breaks are
normalized to line feeds.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)

from gistmill.functions.arrays import let
from gistmill.functions.boundaries import any_word_pattern, trimmed_lines
from gistmill.functions.text import lowercase

# English abbreviations that introduce the following text and so never end a sentence.
PREFIX_ABBREVIATIONS = (
    "adm approx capt cf col dr e.g gen gov hon i.e lt maj messrs mr mrs ms mt pres prof rep rev sen sgt viz vs"
).split()

# Abbreviations that precede a number, as in "no. 5" or "Jan. 20".
NUMBER_ABBREVIATIONS = (
    "art ch eq est fig no nos para pp sec tel vol jan feb mar apr jun jul aug sep sept oct nov dec"
).split()

# Abbreviations that can appear anywhere, and end a sentence only before a capital letter or an unambiguous starter.
GENERAL_ABBREVIATIONS = (
    "al assn ave blvd bros co corp dept est etc inc jr ltd ph.d rd sr univ jan feb apr aug sep sept oct nov dec"
).split()

# Words that signal a new sentence even in lowercase, then other common starters that are not proper names.
UNAMBIGUOUS_STARTERS = "he she it they we then but this however".split()
SENTENCE_STARTERS = (
    UNAMBIGUOUS_STARTERS
    + "the an that these those there you his her its our their in on at if when".split()
)

# Reporting verbs that attach a quoted question or exclamation to the following words.
SPEECH_VERBS = "said says asked asks cried shouted replied wondered".split()

_PROTECTION_MARKER = "\r"


def _after_word(word: str) -> str:
    """Build a lookbehind that matches after the whole ``word`` followed by a period."""
    return rf"(?<=(?<![\p{{L}}\d.'’´])(?:{word})\.)"


def _before(words: list[str]) -> str:
    return rf"(?={_OPENERS}{any_word_pattern(words)}(?![\p{{L}}.]))"


def _any_of(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


def _enclosed(opener: str, closer: str, inner: str = "(?!)") -> str:
    opener = re.escape(opener)
    closer = re.escape(closer)
    return rf"{opener}(?:[^\n{opener}{closer}]++|{inner})*+{closer}"


_CLOSERS = r"[\"'”’»)\]]*+"
_OPENERS = r"[\r\"'“‘«„(\[¿¡]*+"
_ITEM_LABEL = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})"

_PARENTHETICAL = "(?<!:)" + _enclosed(
    "(", ")", _enclosed("(", ")", _enclosed("(", ")"))
)
_STRAIGHT_QUOTATION = r'(?<![\p{L}\d])"(?!\s)[^\n"]++(?<!\h)"'
_PROTECTED_SPAN = _any_of(
    _enclosed("“", "”"), _enclosed("«", "»"), _PARENTHETICAL, _STRAIGHT_QUOTATION
)
_PROTECTED_IN_SPAN = rf'[.!?…:;。！？](?![.!?…]|{_CLOSERS}\z)|\h(?=[•▪‣])|\A(?=")'

# Contexts in which a period may not be a sentence boundary.
_TITLE = _after_word(any_word_pattern(PREFIX_ABBREVIATIONS))
_NUMBER_WORD = _after_word(any_word_pattern(NUMBER_ABBREVIATIONS))
_ABBREVIATION = _after_word(
    _any_of(any_word_pattern(GENERAL_ABBREVIATIONS), r"(?:\p{L}\.){1,4}\p{L}")
)
_INITIAL = _after_word(r"(?:\p{Lu}\.){0,4}\p{Lu}|S[tT]")
_LOWERCASE_INITIAL = _after_word(r"[\p{Ll}&&[^ai]]|st")
_ELLIPSIS = r"(?<=\.\.|…|\. \.)"
_ITEM_NUMBER = (
    rf"(?m)(?:^|(?<=[.!?:;])(?!{_NUMBER_WORD}){_CLOSERS}\h)\h*+{_ITEM_LABEL}\.(?=\h)"
)

# Which of those exceptions apply depends on the text after the punctuation.
_GAP = rf"{_CLOSERS}\h++"
_GAP_UNLESS_IN_NAME = _any_of(
    rf"(?!{_INITIAL}\h){_GAP}", _GAP + _before(SENTENCE_STARTERS)
)
_BEFORE_CAPITAL = rf"{_GAP_UNLESS_IN_NAME}(?={_OPENERS}[\p{{Lu}}\p{{Lo}}])"
_BEFORE_UNSPACED_WORD = (
    rf'(?!{_INITIAL}){_CLOSERS}(?=(?:[“(]|\r")?\p{{Lu}}\p{{Ll}}(?!\p{{L}}*+[@/]))'
)
_BEFORE_NUMBER = (
    rf"(?!{_ABBREVIATION}|{_ELLIPSIS}|{_NUMBER_WORD}){_GAP}(?={_OPENERS}[^\p{{L}}.,;:])"
)
_BEFORE_UNAMBIGUOUS_STARTER = (
    rf"(?!{_INITIAL}|{_ABBREVIATION}|{_ELLIPSIS})\h++{_before(UNAMBIGUOUS_STARTERS)}"
)
_SPEECH_TAG = rf"(?<=[!?])[\"'”’»)]++\h++(?:\p{{L}}++\h++){{0,2}}{any_word_pattern(SPEECH_VERBS)}\b"
_BEFORE_LOWERCASE = _any_of(
    rf"(?!(?:{_INITIAL}|{_LOWERCASE_INITIAL}|{_ABBREVIATION}|{_ELLIPSIS})\h|{_SPEECH_TAG}){_GAP}(?={_OPENERS}\p{{Ll}})",
    _LOWERCASE_INITIAL + _GAP + _before(SENTENCE_STARTERS),
    _ABBREVIATION + _GAP + _before(UNAMBIGUOUS_STARTERS),
)
_CAPITALIZED_SENTENCE_START = rf"[.!?]{_GAP}{_OPENERS}\p{{Lu}}"

_FULLWIDTH_END_MARK = r"[。！？]++(?!\r)[”」』）]*+"
_BEFORE_LIST_ITEM = rf"[:;](?=\h++\(?{_ITEM_LABEL}[.)][\h\r])"
_BEFORE_BULLET = r"(?<=\h)(?=[•▪‣])"


def _boundary_pattern(lowercase_rule: str) -> str:
    right_context = _any_of(
        _BEFORE_CAPITAL, _BEFORE_UNSPACED_WORD, lowercase_rule, _BEFORE_NUMBER
    )
    end_mark = rf"[.!?…](?![.!?…])(?!{_TITLE}){right_context}"
    # The leading lookahead rejects most characters with one check instead of one per boundary type.
    return "(?![a-z ])" + _any_of(
        end_mark, _FULLWIDTH_END_MARK, _BEFORE_LIST_ITEM, _BEFORE_BULLET
    )


def grammar_sentences(text: Column | str) -> Column:
    """Split text into sentences, preserving case. Only spaces, tabs and line breaks are dropped.

    * Titles, decimals, URLs and list item numbers do not end a sentence.
    * An initial or "St." ends a sentence only before a common starter, and an ellipsis only before a capital letter.
    * In text with capitalized sentences, a period before a lowercase letter is treated as part of an abbreviation.
    * Closing quotes and brackets stay with their sentence, as do speech tags, as in ``"Why?" they asked.``
    * A quotation or parenthetical that closes on the same line is not split, regardless of length.
    * Inline list items are split into sentences, as are sentences with no space between them.
    """

    def mark_boundaries(protected: Column) -> Column:
        cased, uncased = (
            regexp_replace(protected, _boundary_pattern(rule), "$0\n")
            for rule in (_BEFORE_UNAMBIGUOUS_STARTER, _BEFORE_LOWERCASE)
        )
        return when(protected.rlike(_CAPITALIZED_SENTENCE_START), cased).otherwise(
            uncased
        )

    protected = let(replace(text, lit("\r"), lit("\n")), _protect_spans)
    lines = let(
        regexp_replace(protected, _ITEM_NUMBER, f"$0{_PROTECTION_MARKER}"),
        mark_boundaries,
    )
    return trimmed_lines(replace(lines, lit(_PROTECTION_MARKER), lit("")))


def lowercase_grammar_sentences(text: Column | str) -> Column:
    """Lowercase the text, then split it with ``grammar_sentences``."""
    return grammar_sentences(lowercase(text))


def _protect_spans(text: Column) -> Column:
    def append_protected_span(segment: Column, span: Column) -> Column:
        return concat_ws(
            "",
            segment,
            regexp_replace(span, _PROTECTED_IN_SPAN, f"$0{_PROTECTION_MARKER}"),
        )

    unprotected_segments = split(
        regexp_replace(text, _PROTECTED_SPAN, _PROTECTION_MARKER), _PROTECTION_MARKER
    )
    return array_join(
        zip_with(
            unprotected_segments,
            regexp_extract_all(text, lit(_PROTECTED_SPAN), 0),
            append_protected_span,
        ),
        "",
    )
