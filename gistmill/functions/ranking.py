"""Helpers that rank a document's sentences by score and assemble its summary."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    rint,
    sort_array,
    struct,
    transform,
)

from gistmill.functions.arrays import elements_at

SEPARATOR = ". "

_NUDGE, _SCALE = 1e-12, 1e9


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimals for comparison, so that floating-point summation order cannot break a tie.

    A small epsilon moves values such as 0.1765625005, which lie exactly on a rounding boundary, safely to one side.
    """
    score = col(score) if isinstance(score, str) else score
    return rint((score + _NUDGE) * _SCALE) / _SCALE


def round_score_values(scores: np.ndarray) -> np.ndarray:
    """Round a NumPy array the same way as ``round_score``, for use inside UDFs."""
    return np.rint((scores + _NUDGE) * _SCALE) / _SCALE


def summary_size(n_nodes: Column) -> Column:
    """Return the summary length for ``n_nodes`` ranked sentences: ``ceil(n_nodes / 2) + 1``."""
    return ceil(n_nodes / 2) + 1


def best_first(scores: Column) -> Column:
    """Sort sentence scores in descending order as ``(sent_pos, score)`` structs, breaking ties by earliest position.

    Sentences with a null score are dropped.
    """
    entries = transform(
        scores,
        lambda score, i: struct(
            (-round_score(score)).alias("order"),
            i.alias("sent_pos"),
            score.alias("score"),
        ),
    )
    return sort_array(F.filter(entries, lambda entry: entry["score"].isNotNull()))


def top_positions(ranking: Column, count: Column) -> Column:
    """Return the positions of the top ``count`` sentences of a ``best_first`` ranking, in document order."""
    return sort_array(F.slice(ranking, 1, count.cast("int"))["sent_pos"])


def join_sentences(
    sentences: Column | str, positions: Column | str, separator: str = SEPARATOR
) -> Column:
    """Concatenate the sentences at ``positions``, preserving their punctuation."""
    return array_join(elements_at(sentences, positions), separator)
