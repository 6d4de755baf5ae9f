"""Evaluate sentence splitters against proofreaders' labels for individual punctuation marks.

Splitters drop whitespace and may change case, so offsets in their sentences do not match offsets in the text. They do
preserve every punctuation mark, so the n-th mark of a text is aligned with the n-th mark of its sentences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    flatten,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    reverse,
    split,
    transform,
    when,
)

_END_PUNCTUATION_PATTERN = "[.!?]"


def score_splitters(
    documents: DataFrame, splitter_cols: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Score each splitter, returning ``splitter, kind, n_verdicts, n_true, n_missed, n_extra, agreement``.

    ``splitter_cols`` names the columns of ``documents`` that hold each splitter's sentences for ``text``. ``labels``
    has ``doc_id, char_pos, kind, ends_sentence``; labels that are null or not at a punctuation mark are ignored.
    A mark counts as a predicted sentence boundary if no letter or digit follows it in its sentence.
    """
    label_counts = labels.filter(col("ends_sentence").isNotNull()).groupBy(
        "doc_id", "char_pos", "kind"
    )
    label_counts = label_counts.agg(
        count("*").alias("n_verdicts"), count_if("ends_sentence").alias("n_true")
    )
    segment_lengths = transform(
        split("text", _END_PUNCTUATION_PATTERN), lambda segment: length(segment) + 1
    ).alias("stride")
    mark_entries = arrays_zip(
        segment_lengths,
        *[_get_boundary_flags(name).alias(name) for name in splitter_cols]
    )
    marks = documents.select(
        "doc_id", posexplode(mark_entries).alias("mark_no", "mark")
    )
    char_pos = (
        F.sum("mark.stride").over(Window.partitionBy("doc_id").orderBy("mark_no")) - 1
    )
    labelled_marks = marks.select("doc_id", char_pos.alias("char_pos"), "mark.*").join(
        label_counts, ["doc_id", "char_pos"]
    )
    labelled_marks = labelled_marks.unpivot(
        ["kind", "n_verdicts", "n_true"], list(splitter_cols), "splitter", "ends"
    ).dropna(subset=["ends"])
    scores = labelled_marks.groupBy("splitter", "kind").agg(
        F.sum("n_verdicts").alias("n_verdicts"),
        F.sum("n_true").alias("n_true"),
        F.sum(when(col("ends"), 0).otherwise(col("n_true"))).alias("n_missed"),
        F.sum(when(col("ends"), col("n_verdicts") - col("n_true")).otherwise(0)).alias(
            "n_extra"
        ),
    )
    return scores.withColumn(
        "agreement", 1 - (col("n_missed") + col("n_extra")) / col("n_verdicts")
    )


def _get_boundary_flags(sentences_col: str) -> Column:
    """Return one flag per punctuation mark in an array of sentences, indicating whether it ends its sentence."""

    def get_sentence_flags(sentence: Column) -> Column:
        n_trailing = regexp_count(
            regexp_extract(reverse(sentence), r"\A[^\p{L}\p{Nd}]*+", 0),
            lit(_END_PUNCTUATION_PATTERN),
        )
        n_internal = regexp_count(sentence, lit(_END_PUNCTUATION_PATTERN)) - n_trailing
        return concat(
            array_repeat(lit(False), n_internal), array_repeat(lit(True), n_trailing)
        )

    return flatten(transform(sentences_col, get_sentence_flags))
