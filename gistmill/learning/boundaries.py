"""Unsupervised sentence boundary detection, based on Kiss and Strunk (2006).

A *starter* is a word that is normally lowercase, so capitalizing it signals a new sentence. An *abbreviation* is a
word whose trailing period does not indicate a boundary: by a likelihood-ratio test, it is followed by a lowercase
letter, a number or a proper noun significantly more often than periods in general. Longer words need more evidence.
All-uppercase and all-lowercase texts carry no case signal, so they are only split.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    count_distinct,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from gistmill.functions.boundaries import trimmed_lines
from gistmill.functions.text import lowercase
from gistmill.operators.documents import explode_sentences
from gistmill.operators.sentence_tables import collect_ordered
from gistmill.operators.skew import colocate, join_lookup
from gistmill.settings import DOC_KEY
from gistmill.workspace import materialize

# A word's threshold for twice the log-likelihood ratio: a base value plus an increment per letter.
MIN_LOG_LIKELIHOOD = 8.0
LOG_LIKELIHOOD_PER_LETTER = 1.0
MIN_PERIOD_RATIO = 0.8
MIN_LIFT = 4

_WORD = r"\p{L}++(?:\.\p{L}(?!\p{L}))*+"
# Matches a word, including its leading space if it is mid-sentence and any trailing period.
_WORD_OCCURRENCE = rf"(?:(?<=[\p{{L}},]) )?{_WORD}\.?"
_CANDIDATE_BOUNDARY = r"[.!?][\"”’)]*+(?=\h|\p{Lu}\p{Ll})"
_SEGMENT = (
    rf"(?s)(?=.)(?:[^.!?]++|(?!{_CANDIDATE_BOUNDARY}).)*+(?:{_CANDIDATE_BOUNDARY})?"
)
_NEXT_TOKEN_TYPES = ("name", "small", "number", "other", "caseless")
_WORD_BEFORE_FINAL_PERIOD = rf"(?<![\p{{L}}\d])({_WORD})\.\z"
_FIRST_WORD = r"\A[\h\"“‘(]*+(\p{L}++|\d)"


class BoundaryModel(NamedTuple):
    """Two lookup tables: sentence starters (``word``) and periods that do not end a sentence (``word, follower``).

    ``follower`` is the type of the next token: ``starter``, ``name``, ``small`` (lowercase), ``number``, ``other``,
    or ``caseless`` in a text without mixed case.
    """

    starters: DataFrame
    abbreviations: DataFrame


def learn_boundaries(documents: DataFrame) -> BoundaryModel:
    """Learn sentence starters and abbreviations from the documents' ``text`` column."""
    texts = colocate(documents.select("doc_id", "text"), DOC_KEY)
    word_stats = materialize(_compute_word_stats(texts))
    starters = word_stats.filter(col("small_lead") > 0).select("word")
    periods = _pieces(texts, starters).filter(
        (col("word") != "") & (col("follower") != "caseless")
    )
    # Deduplicate by phrase so that repeated text, such as a footer, counts only once.
    phrase_hash = xxhash64(substring_index("piece", " ", -2), "next_form")
    periods = materialize(
        periods.groupBy("word", "follower").agg(
            count_distinct(phrase_hash).alias("count")
        )
    )
    has_inner_period = col("word").contains(".")
    candidates = periods.join(word_stats, "word").withColumn(
        "holds", has_inner_period | _is_significant_collocation(periods, word_stats)
    )
    # If an abbreviation almost always has a period, that period ends a sentence only before a starter.
    requires_period = has_inner_period | (col("share_with_stop") >= MIN_PERIOD_RATIO)
    next_token_types = when(requires_period, lit(list(_NEXT_TOKEN_TYPES))).otherwise(
        array("follower")
    )
    abbreviations = candidates.filter("holds").select(
        "word", explode(next_token_types).alias("follower")
    )
    return BoundaryModel(starters, abbreviations.distinct())


def split_with_model(documents: DataFrame, model: BoundaryModel) -> DataFrame:
    """Explode the output of ``learned_sentences`` into ``doc_id, sent_pos, sentence`` rows."""
    return explode_sentences(learned_sentences(documents, model)).drop("n_sentences")


def learned_sentences(documents: DataFrame, model: BoundaryModel) -> DataFrame:
    """Return ``doc_id, sentences`` for each document that has text, preserving the original case.

    Sentences end at line breaks and at any terminal punctuation that the model does not attribute to an abbreviation.
    """
    segments = _pieces(
        colocate(documents.select("doc_id", "text"), DOC_KEY), model.starters
    )
    non_boundaries = model.abbreviations.withColumn("ending", lit(""))
    return (
        join_lookup(segments, non_boundaries, ["word", "follower"], DOC_KEY, "left")
        .withColumn("piece", concat("piece", coalesce("ending", lit("\n"))))
        .groupBy("doc_id")
        .agg(
            trimmed_lines(array_join(collect_ordered("piece", ["piece_no"]), "")).alias(
                "sentences"
            )
        )
    )


def _is_significant_collocation(
    period_counts: DataFrame, word_stats: DataFrame
) -> Column:
    """Test whether a word precedes a period and the row's next-token type significantly more often than expected."""
    count = col("count")
    n_periods = F.sum("count").over(Window.partitionBy("word"))
    base_rate = _next_token_base_rate(period_counts)
    period_rate = word_stats.agg(
        F.sum(col("share_with_stop") * col("n_sightings")) / F.sum("n_sightings")
    ).first()[0]
    period_score = count * greatest(
        log(col("share_with_stop") / lit(period_rate)), lit(0.0)
    )
    llr = 2 * (
        period_score
        + _log_likelihood_term(count, n_periods * base_rate)
        + _log_likelihood_term(n_periods - count, n_periods * (1 - base_rate))
    )
    # Proper nouns also start sentences, so after a normally lowercase word they are evidence only if the word is short.
    is_ambiguous = col("follower").isin("name", "other") & (col("small_lead") > 0)
    score = llr * when(
        is_ambiguous, exp(2 * least(2 - length("word"), lit(0)))
    ).otherwise(1.0)
    threshold = MIN_LOG_LIKELIHOOD + LOG_LIKELIHOOD_PER_LETTER * length("word")
    return (
        (col("follower") != "starter")
        & (count >= MIN_LIFT * n_periods * base_rate)
        & (score >= threshold)
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def _compute_word_stats(texts: DataFrame) -> DataFrame:
    """Compute each word's mid-sentence lowercase minus capitalized count, trailing-period rate and total count."""
    form, count = col("form"), col("count")
    return (
        texts.select(
            explode(regexp_extract_all("text", lit(_WORD_OCCURRENCE), 0)).alias("form")
        )
        .groupBy("form")
        .count()
        .groupBy(lowercase(btrim(form, lit(" ."))).alias("word"))
        .agg(
            F.sum(
                when(form.rlike(r"^ \p{Ll}"), count).when(form.startswith(" "), -count)
            ).alias("small_lead"),
            (F.sum(when(form.endswith("."), count)) / F.sum(count)).alias(
                "share_with_stop"
            ),
            F.sum(count).alias("n_sightings"),
        )
    )


def _next_token_base_rate(period_counts: DataFrame) -> Column:
    """Return the fraction of all periods that have the row's next-token type (one of five ``follower`` values)."""
    totals = dict(period_counts.groupBy("follower").agg(F.sum("count")).collect())
    rates = [
        when(col("follower") == token_type, n / sum(totals.values()))
        for token_type, n in totals.items()
    ]
    return coalesce(*rates, lit(0.0))


def _pieces(texts: DataFrame, starters: DataFrame) -> DataFrame:
    """Split texts at every candidate boundary, adding the ``word`` before a final period and the ``follower`` type."""
    last_word = regexp_extract(
        substring_index("piece", " ", -1), _WORD_BEFORE_FINAL_PERIOD, 1
    )
    is_cased = col("text").rlike(r"\p{Lu}") & col("text").rlike(r"\p{Ll}")
    next_form = regexp_extract("pair.next", _FIRST_WORD, 1)
    segments = (
        texts.select(
            "doc_id",
            is_cased.alias("cased"),
            regexp_extract_all("text", lit(_SEGMENT), 0).alias("piece"),
        )
        .withColumn("next", F.slice("piece", 2, size("piece")))
        .select(
            "doc_id",
            "cased",
            posexplode(arrays_zip("piece", "next")).alias("piece_no", "pair"),
        )
        .select(
            "doc_id", "cased", "piece_no", "pair.piece", next_form.alias("next_form")
        )
        .withColumns(
            {"word": lowercase(last_word), "next_word": lowercase("next_form")}
        )
    )
    starter_lookup = starters.select(
        col("word").alias("next_word"), lit(True).alias("is_starter")
    )
    next_token = col("next_form")
    next_token_type = (
        when(next_token.rlike(r"^\d"), "number")
        .when(~col("cased"), "caseless")
        .when(next_token.rlike(r"^\p{Ll}"), "small")
        .when(col("is_starter"), "starter")
        .when(next_token.rlike(r"^\p{Lu}"), "name")
        .otherwise("other")
    )
    joined = join_lookup(segments, starter_lookup, ["next_word"], DOC_KEY, "left")
    return joined.select(
        "doc_id",
        "piece_no",
        "piece",
        "word",
        "next_form",
        next_token_type.alias("follower"),
    )
