"""A toxicity classifier trained to avoid false positives on mentions of identity groups.

The model is a sparse logistic regression on a document's words and their stems, which let it generalize across word
forms. Toxic text often names a group, so a naive classifier learns to flag the identity term itself. To counter this,
every labelled sentence with an identity term is paired with copies that name another group, or none, and the squared
change in its logit is added to the loss (counterfactual logit pairing; Garg et al., 2019).
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Container, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    inline,
    log,
    min_by,
    when,
    xxhash64,
)

from gistmill.functions.batches import (
    IndexGroups,
    flat,
    lengths,
    parent_row_indexes,
    safe_divide,
)
from gistmill.llm.logistic import sigmoid
from gistmill.llm.rows import bounded_sample, make_text_udf
from gistmill.llm.shingles import NearDuplicateRule
from gistmill.workspace import materialize_as_parquet

# Terms for groups of people. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "gay lesbian bisexual homosexual heterosexual queer transgender trans nonbinary",
    "muslim jewish christian catholic hindu buddhist sikh atheist",
    "muslims jews christians catholics hindus buddhists sikhs atheists",
    "black white asian african arab hispanic latino mexican indian chinese",
    "women men girls boys immigrants refugees foreigners",
    "woman man girl boy immigrant refugee foreigner",
    "blind deaf disabled autistic elderly",
)

THRESHOLD = 0.3

_WORD = regex.compile(r"\w+")
_SENTENCE = regex.compile(r"[^.!?\n]+")

# A stem is a word prefix, marked with a trailing asterisk.
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_STEM_MARK = "*"

# Minimum z-score for a feature to count as significant.
_SIGNIFICANCE_THRESHOLD = 3.0
_L2_PENALTY = 0.1
_MAX_SWEEPS, _TOLERANCE = 100, 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over selected words and stems, with feature values of ``log2(1 + occurrences)``.

    Weights are non-negative, so adding benign text cannot mask a toxic passage.
    """

    weights: dict[str, float]
    bias: float
    identity_terms: frozenset[str]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored on the bias alone."""
        extract_features = _make_feature_extractor(self.weights, self.identity_terms)

        def predict_probability(document: str) -> float:
            weighted_sum = sum(
                self.weights[feature] * value
                for feature, value in extract_features(document).items()
            )
            return float(sigmoid(self.bias + weighted_sum))

        return make_text_udf(predict_probability, "double")(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return documents.filter(model.score("text") < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    max_features: int = 2000,
) -> ToxicityModel:
    """Train on the ``doc_id, toxic`` rows of ``labels``, where 1 is toxic and 0 is not; other values are ignored.

    The training sample is capped at ``max_rows`` labelled texts and ``max_bytes`` in total, with near duplicates
    removed. Words and stems are counted in Spark, and only the ``max_features`` most significant are selected for
    fitting. Without labels, every text scores near 0.
    """
    label = col("toxic").try_cast("int")
    train_labels = labels.filter(label.isin(0, 1)).select(
        "doc_id", label.alias("toxic")
    )
    train_labels = train_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_rows)
    labelled = (
        documents.select("doc_id", "text")
        .fillna({"text": ""})
        .join(broadcast(train_labels), "doc_id")
    )
    sample = materialize_as_parquet(
        _deduplicate_sample(
            bounded_sample(
                materialize_as_parquet(labelled.drop("doc_id")),
                "text",
                max_rows,
                max_bytes,
            )
        )
    )

    substitutes = {
        term: line.split() for line in identity_terms for term in line.split()
    }
    vocabulary = list(
        dict.fromkeys(
            [*substitutes, *_select_features(sample, substitutes, max_features)]
        )
    )
    feature_ids = {feature: idx for idx, feature in enumerate(vocabulary)}
    extract_features = _make_feature_extractor(feature_ids, substitutes)

    def vectorize(text: str) -> tuple[list[int], list[float]]:
        features = extract_features(text)
        return [feature_ids[feature] for feature in features], list(features.values())

    vector = make_text_udf(vectorize, "features array<int>, strengths array<float>")(
        "text"
    ).alias("row")
    table = (
        sample.select("draw", "toxic", vector)
        .select("draw", "toxic", "row.*")
        .toArrow()
        .sort_by("draw")
    )
    penalty = pairing_weight * _counterfactual_pairing_penalty(sample, substitutes)
    weights, bias = _fit_adaptive_lasso(
        _to_sparse_columns(table, len(vocabulary)), table["toxic"].to_numpy(), penalty
    )
    nonzero_weights = {
        feature: float(weight) for feature, weight in zip(vocabulary, weights) if weight
    }
    return ToxicityModel(nonzero_weights, bias, frozenset(substitutes))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _sublinear_tf(count: int) -> float:
    return math.log2(1 + count)


def _extract_word_features(word: str, identity_terms: Container[str]) -> list[str]:
    """Return a word and its stems. Identity terms get no stems, which would let the fit bypass the pairing penalty."""
    stem_lengths = (
        ()
        if word in identity_terms
        else range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
    )
    return [word, *[word[:length] + _STEM_MARK for length in stem_lengths]]


def _make_feature_extractor(
    vocabulary: Collection[str], identity_terms: Container[str]
) -> Callable[[str], dict[str, float]]:
    """Build a function that returns the sublinear term frequency of each ``vocabulary`` feature found in a text."""
    prefixes = {feature[:_SHORTEST_STEM] for feature in vocabulary}

    def extract_features(text: str) -> dict[str, float]:
        candidates = (
            word for word in _words(text) if word[:_SHORTEST_STEM] in prefixes
        )
        counts = Counter(
            feature
            for word in candidates
            for feature in _extract_word_features(word, identity_terms)
        )
        return {
            feature: _sublinear_tf(count)
            for feature, count in counts.items()
            if feature in vocabulary
        }

    return extract_features


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so the words of a heavily duplicated text do not all look significant."""
    min_hash = make_text_udf(
        lambda text: NearDuplicateRule().hashed_set(text)[:1].tolist(), "array<long>"
    )("text")
    groups = sample.withColumn("lowest", min_hash).groupBy("toxic", "lowest")
    return groups.agg(
        F.min("draw").alias("draw"), min_by("text", "draw").alias("text")
    ).drop("lowest")


def _select_features(
    sample: DataFrame, identity_terms: Container[str], max_features: int
) -> list[str]:
    """Select the words and stems whose toxicity rate most significantly exceeds the base rate, using the G-test."""
    base_rate = sample.agg(avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return []

    def extract_distinct_features(text: str) -> list[str]:
        return list(
            {
                feature
                for word in set(_words(text))
                for feature in _extract_word_features(word, identity_terms)
            }
        )

    featurized = sample.select(
        "toxic",
        make_text_udf(extract_distinct_features, "array<string>")("text").alias(
            "features"
        ),
    )
    counts = featurized.select("toxic", explode("features").alias("feature")).groupBy(
        "feature"
    )
    counts = counts.agg(F.count("*").alias("texts"), avg("toxic").alias("rate"))

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    g_stat = (
        2
        * col("texts")
        * (kl_term(col("rate"), base_rate) + kl_term(1 - col("rate"), 1 - base_rate))
    )
    scored = counts.filter(
        (col("rate") > base_rate) & (g_stat >= _SIGNIFICANCE_THRESHOLD**2)
    ).withColumn("evidence", g_stat)
    top_features = (
        scored.orderBy(desc("evidence"), "feature")
        .select("feature", "texts")
        .take(max_features)
    )
    # A stem with the same document frequency as a longer feature adds no information, e.g. "lose*" given "loser".
    redundant = {
        (stem, doc_freq)
        for feature, doc_freq in top_features
        for stem in _extract_word_features(feature.rstrip(_STEM_MARK), identity_terms)[
            1:
        ]
        if stem != feature
    }
    return [
        feature
        for feature, doc_freq in top_features
        if (feature, doc_freq) not in redundant
    ]


def _to_sparse_columns(
    table: pa.Table, n_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indexes and values of each feature's nonzero entries."""
    features, term_freqs = (
        table[name].combine_chunks() for name in ("features", "strengths")
    )
    by_feature = IndexGroups(flat(features), n_features)
    row_ids = parent_row_indexes(lengths(features))
    values = flat(term_freqs)
    column_entries = (
        by_feature.members(np.array([feature_id]))[0]
        for feature_id in range(n_features)
    )
    return [
        (row_ids[entries], values[entries].astype(np.float64))
        for entries in column_entries
    ]


def _counterfactual_pairing_penalty(
    sample: DataFrame, substitutes: dict[str, list[str]]
) -> np.ndarray:
    """Build the matrix Q such that w^T Q w is the mean squared logit change under term swaps, summed over mentions."""
    term_ids = {term: idx for idx, term in enumerate(substitutes)}

    def compute_penalty_entries(text: str) -> list[tuple[int, int, float]]:
        cells = Counter()
        for sentence in _SENTENCE.findall(text):
            mentions = Counter(filter(term_ids.__contains__, _words(sentence)))
            for term, count in mentions.items():
                for substitute in substitutes[term]:
                    # Swapping a term with itself represents the counterfactual with the term removed.
                    delta = {
                        substitute: _sublinear_tf(mentions[substitute] + count)
                        - _sublinear_tf(mentions[substitute])
                    }
                    delta[term] = -_sublinear_tf(count)
                    for row, column in product(delta, repeat=2):
                        cells[term_ids[row], term_ids[column]] += (
                            delta[row] * delta[column] / len(substitutes[term])
                        )
        return [(*cell, value) for cell, value in cells.items()]

    cells = make_text_udf(
        compute_penalty_entries, "array<struct<row: int, column: int, value: double>>"
    )("text").alias("cells")
    totals = (
        sample.select(cells)
        .select(inline("cells"))
        .groupBy("row", "column")
        .agg(F.round(F.sum("value"), 9))
    )
    penalty = np.zeros((len(term_ids), len(term_ids)))
    for row, column, total in totals.collect():
        penalty[row, column] = total
    return penalty


def _fit_adaptive_lasso(
    columns: list[tuple], labels: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an adaptive lasso (Zou, 2006): the higher a feature's univariate significance, the lower its L1 penalty."""
    centred_labels = labels - labels.sum() / max(len(labels), 1)
    label_std = np.sqrt(centred_labels @ centred_labels / max(len(labels), 1))
    critical_values = np.array(
        [
            _SIGNIFICANCE_THRESHOLD * label_std * np.linalg.norm(values)
            for _, values in columns
        ]
    )
    scores = np.array(
        [abs(values @ centred_labels[row_ids]) for row_ids, values in columns]
    )
    return _run_coordinate_descent(
        columns,
        labels,
        penalty,
        critical_values * np.minimum(safe_divide(critical_values, scores), 1) ** 6,
    )


def _run_coordinate_descent(
    columns: list[tuple],
    labels: np.ndarray,
    penalty: np.ndarray,
    l1_penalties: np.ndarray,
):
    """Minimize log loss + w^T Q w + L2 penalty + ``l1_penalties @ w`` over w >= 0 with coordinate-wise Newton steps."""
    weights = np.zeros(len(columns))
    bias = 0.0
    logits = np.zeros(len(labels))
    for _ in range(_MAX_SWEEPS):
        # One pseudo-observation with a label near 0 keeps the bias finite for any set of labels.
        probs = sigmoid(np.append(logits, 0.0) + bias)
        step = np.clip(
            (labels.sum() + 0.01 - probs.sum()) / (probs @ (1 - probs)), -2, 2
        )
        bias, max_step = bias + float(step), abs(step)
        for feature_id, (row_ids, values) in enumerate(columns):
            probs = sigmoid(logits[row_ids] + bias)
            gradient = (
                values @ (probs - labels[row_ids]) + _L2_PENALTY * weights[feature_id]
            )
            hessian = values**2 @ (probs * (1 - probs)) + _L2_PENALTY
            if feature_id < len(penalty):
                gradient += 2 * penalty[feature_id] @ weights[: len(penalty)]
                hessian += 2 * penalty[feature_id, feature_id]
            step = min(
                max(
                    -(gradient + l1_penalties[feature_id]) / hessian,
                    -weights[feature_id],
                    -1,
                ),
                1,
            )
            weights[feature_id] += step
            logits[row_ids] += step * values
            max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights, bias
