"""Extractive fragments: token spans that a summary copies verbatim from its article (Grusky et al., 2018)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    size,
    transform,
    try_divide,
)
from pyspark.sql.types import ArrayType, IntegerType

from gistmill.functions.arrays import array_sum
from gistmill.functions.batches import batch_function
from gistmill.functions.text import tokens
from gistmill.operators.skew import HotKeys

SIDES = ("predicted", "true")


def fragment_statistics(pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute ``pair_id, side, n_tokens, n_fragments, longest, coverage, density`` for distinct pairs with an article.

    Matching is greedy from the summary's first token: take the longest span found in the article, then resume after
    it. ``coverage`` is the sum of fragment lengths divided by the token count; ``density`` uses squared lengths.
    """

    def normalize_text(text_col: str) -> Column:
        return array_join(tokens(coalesce(text_col, lit(""))), " ")

    valid_pairs = pairs.filter(col("doc_id").isNotNull())
    summary_texts = array(*[normalize_text(f"{side}_summary") for side in SIDES])
    summaries = valid_pairs.select("pair_id", "doc_id", summary_texts.alias("both"))
    article_texts = articles.select("doc_id", normalize_text("text").alias("text"))
    fragment_lengths_udf = batch_function(
        _fragment_lengths, ArrayType(ArrayType(IntegerType()))
    )
    matched = HotKeys(valid_pairs, ["doc_id"]).join(
        summaries, article_texts.hint("merge"), ["pair_id"]
    )
    sides = arrays_zip(lit(list(SIDES)), "both", "found")
    with_fragments = matched.withColumn("found", fragment_lengths_udf("text", "both"))
    summary_rows = with_fragments.select(
        "pair_id", inline(sides).alias("side", "text", "lengths")
    )
    n_tokens = regexp_count("text", lit("[^ ]+"))
    return summary_rows.select(
        "pair_id",
        "side",
        n_tokens.alias("n_tokens"),
        size("lengths").alias("n_fragments"),
        coalesce(array_max("lengths"), lit(0)).alias("longest"),
        try_divide(array_sum(col("lengths")), n_tokens).alias("coverage"),
        try_divide(
            array_sum(transform("lengths", lambda length: length**2)), n_tokens
        ).alias("density"),
    )


def _fragment_lengths(articles: pa.Array, summaries: pa.Array) -> pa.Array:
    lengths, cached_article, transitions = [], None, []
    for article, pair_summaries in zip(articles, summaries):
        # The sort-merge join emits an article's pairs consecutively, so its automaton can be reused.
        if article != cached_article:
            cached_article, transitions = article, _build_suffix_automaton(
                article.as_py().split()
            )
        lengths.append(
            [
                list(_greedy_match_lengths(summary.split(), transitions))
                for summary in pair_summaries.as_py()
            ]
        )
    return pa.array(lengths, pa.list_(pa.list_(pa.int32())))


def _build_suffix_automaton(words: list[str]) -> list[dict[str, int]]:
    """Build a transition table whose paths from state 0 are exactly the spans of ``words`` (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[str, int], suffix_link: int, max_length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(transitions) - 1

    for word in words:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][word]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word], state = clone, suffix_links[state]
    return transitions


def _greedy_match_lengths(
    words: list[str], transitions: list[dict[str, int]]
) -> Iterator[int]:
    state = length = 0
    for word in [*words, None]:
        if length and word not in transitions[state]:
            yield length
            state = length = 0
        if word in transitions[state]:
            state = transitions[state][word]
            length = length + 1
