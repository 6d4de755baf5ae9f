"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear SVMs on hashed character n-grams. A classifier trained on just two
related languages can focus on the features that distinguish them, and only the predicted family's language classifiers
are evaluated for each text.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from gistmill.llm.logistic import sigmoid
from gistmill.llm.rows import bounded_sample, make_text_udf, with_struct_fields

UNDETERMINED = "und"

# Language families, listed by two-letter ISO 639-1 code. Unlisted labels are clustered by n-gram similarity.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it la pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indo-iranian": "bn fa gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
}

MAX_LANGUAGES = 256

_FEATURE_BITS, _LONGEST_GRAM = 16, 4
_EXCERPT_WORDS = (1, 2, 4, 12)
_EPOCHS, _COST = 6, 2.0

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tournament:
    """A one-vs-one linear SVM classifier. ``weights`` has one row per feature and one column per pair of ``classes``."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, list[Vector]]) -> "Tournament":
        classes = sorted(examples)
        pair_weights = [
            _fit_linear_svm(examples[first], examples[second])
            for first, second in combinations(classes, 2)
        ]
        return cls(classes, np.array(pair_weights, np.float16).T.copy())

    def winner(self, vector: Vector) -> tuple[str, float]:
        """Return the class with the most votes and a confidence score based on its smallest pairwise margin."""
        n_classes = len(self.classes)
        if n_classes == 1:
            return self.classes[0], 1.0
        indices, values = vector
        votes = [0] * n_classes
        min_margins = [np.inf] * n_classes
        for (first, second), margin in zip(
            combinations(range(n_classes), 2), (values @ self.weights[indices]).tolist()
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best = max(range(n_classes), key=lambda i: (votes[i], min_margins[i]))
        return self.classes[best], float(sigmoid(4 * min_margins[best]))


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: Tournament
    languages: dict[str, Tournament]

    def predict(self, text: str) -> tuple[str | None, str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return None, UNDETERMINED, 0.0
        vector = _vector(text)
        family, family_confidence = self.families.winner(vector)
        language, language_confidence = self.languages[family].winner(vector)
        return family, language, family_confidence * language_confidence


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Set ``family``, ``lang_pred`` and a ``score`` between 0 and 1, predicted from the full text.

    Text that is null or has no letters gets a null family, ``und`` and 0, as does every row if the model is empty.
    """
    return with_struct_fields(
        documents,
        make_text_udf(model.predict, "family string, lang_pred string, score double")(
            "text"
        ),
    )


def fit_languages(
    documents: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    The sample is capped at ``max_rows`` distinct texts and ``max_bytes`` in total, split evenly across languages. It is
    augmented with short excerpts of each text, since a few words have a very different n-gram distribution from a page.
    """
    labelled = documents.select("lang", make_valid_utf8("text").alias("text")).filter(
        col("lang").isNotNull()
    )
    n_languages = max(labelled.select("lang").distinct().count(), 1)
    if n_languages > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"The column lang has {n_languages} values, too many for a machine between every two."
        )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    sample = bounded_sample(
        labelled, "text", max_rows // n_languages, max_bytes // n_languages, ["lang"]
    )
    sample = sample.toArrow().sort_by("draw")
    rng = np.random.default_rng(0)

    examples = defaultdict(list)
    for language, text in zip(sample["lang"].to_pylist(), map(str, sample["text"])):
        words = text.split()
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        excerpts = [
            " ".join(words[start : start + length])
            for start, length in zip(starts, _EXCERPT_WORDS)
        ]
        examples[language] += map(_vector, [text, *excerpts])
    examples_by_family = _group_by_family(examples, families)
    pooled = {
        family: sum(languages.values(), [])
        for family, languages in examples_by_family.items()
    }
    return LanguageModel(
        Tournament.fit(pooled),
        {
            family: Tournament.fit(examples_by_family[family])
            for family in examples_by_family
        },
    )


def _group_by_family(
    examples: Mapping[str, list[Vector]], families: Mapping[str, str]
) -> dict[str, dict[str, list[Vector]]]:
    """Group examples by family and language, greedily clustering unlisted languages by cosine similarity."""
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    profiles = {}
    for language in sorted(examples.keys() - family_by_language.keys()):
        feature_sums = np.bincount(
            *map(np.concatenate, zip(*examples[language])), minlength=1 << _FEATURE_BITS
        )
        profiles[language] = feature_sums / np.linalg.norm(feature_sums)
    cluster_size = math.ceil(math.sqrt(len(profiles)))
    while profiles:
        seed_language, seed_profile = next(iter(profiles.items()))
        for language in sorted(
            profiles, key=lambda other: -profiles[other] @ seed_profile
        )[:cluster_size]:
            family_by_language[language] = seed_language
            del profiles[language]
    examples_by_family = defaultdict(dict)
    for language, vectors in examples.items():
        examples_by_family[family_by_language[language]][language] = vectors
    return examples_by_family


def _vector(text: str) -> Vector:
    """Return a sparse vector of square-rooted relative n-gram frequencies. ASCII non-letters are treated as spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    code_points = np.delete(
        np.where(is_separator, np.uint32(ord(" ")), code_points),
        np.flatnonzero(is_separator[1:] & is_separator[:-1]),
    )
    counts = np.zeros(1 << _FEATURE_BITS, np.int32)
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_LONGEST_GRAM):
        ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        np.add.at(counts, ngram_hashes >> np.uint32(32 - _FEATURE_BITS), np.int32(1))
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _fit_linear_svm(positives: list[Vector], negatives: list[Vector]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on unit vectors, using dual coordinate descent (Hsieh et al., 2008)."""
    vectors = positives + negatives
    labels = [1.0] * len(positives) + [-1.0] * len(negatives)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    diagonal_term = 0.5 / _COST
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(vectors)).tolist():
            (indices, values), label, dual = vectors[i], labels[i], duals[i]
            gradient = (
                label * float(weights.take(indices) @ values) - 1 + diagonal_term * dual
            )
            if step := max(-gradient / (1 + diagonal_term), -dual):
                duals[i] += step
                weights[indices] += step * label * values
    return weights
