"""Detect and redact personally identifiable information (PII).

Well-formed addresses and numbers are always redacted. In addition, loose patterns generate overlapping candidates,
boosted trees score each by its format and context, and those above a calibrated threshold are added, longest first.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, upper

from gistmill.llm.boosting import BoostedTrees
from gistmill.llm.edits import apply_edits, replacement_edits
from gistmill.llm.logistic import fit_calibration, sigmoid
from gistmill.llm.pii_candidates import (
    PII_KINDS,
    Span,
    candidates,
    features,
    sort_spans,
    strict_spans,
)
from gistmill.llm.pii_examples import generate_synthetic_examples
from gistmill.llm.rows import (
    bounded_sample,
    make_text_udf,
    make_batched_text_udf,
    with_struct_fields,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class PiiModel:
    """A PII candidate classifier: boosted trees, Platt scaling coefficients and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], min_precision: float = 0.98
    ) -> "PiiModel":
        """Train on texts with ground-truth spans. Every fourth candidate is held out to calibrate and set thresholds.

        Each kind's threshold is the lowest probability, starting at 0.5, at which it reaches ``min_precision``.
        """
        rows = [
            (
                span[0],
                any(_is_contained_in(span, true_span) for true_span in true_spans),
                features(text, span),
            )
            for text, true_spans in examples
            for span in candidates(text)
        ]
        if not rows:
            raise ValueError("The examples hold no candidate to learn from.")
        kinds, labels, feature_matrix = map(np.array, zip(*rows))
        held_out = np.arange(len(rows)) % 4 == 3
        trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
        kinds, labels, margins = (
            kinds[held_out],
            labels[held_out],
            trees.margins(feature_matrix[held_out]),
        )
        slope, intercept = fit_calibration(margins, labels)
        probs = sigmoid(slope * margins + intercept)

        def find_threshold(kind: str) -> float:
            for threshold in np.arange(0.5, 1.0, 0.01):
                accepted_labels = labels[(kinds == kind) & (probs >= threshold)]
                if accepted_labels.sum() >= min_precision * len(accepted_labels):
                    return float(threshold)
            return 1.0

        return cls(
            trees,
            (slope, intercept),
            {kind: find_threshold(kind) for kind in PII_KINDS},
        )

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Return the strict spans and all detected spans for each text."""
        candidate_spans = [candidates(text) for text in texts]
        feature_bytes = b"".join(
            bytes(features(text, span))
            for text, spans in zip(texts, candidate_spans)
            for span in spans
        )
        count, (slope, intercept) = sum(map(len, candidate_spans)), self.calibration
        margins = (
            self.trees.margins(
                np.frombuffer(feature_bytes, np.uint8).reshape(count, -1)
            )
            if count
            else np.zeros(0)
        )
        probs = iter(sigmoid(slope * margins + intercept).tolist())
        return [
            self._select(text, dict(zip(spans, probs)))
            for text, spans in zip(texts, candidate_spans)
        ]

    def _select(
        self, text: str, probs: dict[Span, float]
    ) -> tuple[list[Span], list[Span]]:
        """Add non-overlapping candidates that meet their threshold, longest first, unless strict spans fully cover them."""
        strict, added = strict_spans(text), []
        strict_mask, added_mask = np.zeros((2, len(text)), bool)
        for _, start, end in strict:
            strict_mask[start:end] = True
        for span in sorted(probs, key=lambda span: (span[1] - span[2], -probs[span])):
            kind, start, end = span
            is_new = (
                not added_mask[start:end].any() and not strict_mask[start:end].all()
            )
            if is_new and probs[span] >= self.thresholds[kind]:
                added_mask[start:end] = True
                added.append(span)
        return strict, sort_spans(strict + added)


def fit_pii(
    documents: DataFrame,
    n_examples: int = 9000,
    max_rows: int = 500,
    max_bytes: int = 4 << 20,
) -> PiiModel:
    """Train on ``n_examples`` synthetic values injected into sampled texts. Use ``PiiModel.fit`` for labelled data.

    The sample is limited to ``max_rows`` texts and ``max_bytes`` in total, and may be empty.
    """
    sample = bounded_sample(
        documents.select(make_valid_utf8("text").alias("text")),
        "text",
        max_rows,
        max_bytes,
    )
    return PiiModel.fit(
        generate_synthetic_examples(
            sample.toArrow().sort_by("draw")["text"].to_pylist(), n_examples
        )
    )


def with_pii_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``strict_spans`` and ``spans``, which also includes model detections. A null or empty text has no spans.

    Spans are ``kind, start, end`` in code points, sorted by start and then kind. Spans of different kinds may overlap.
    """
    return with_struct_fields(
        documents,
        make_batched_text_udf(
            model.find, f"strict_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
        )("text"),
    )


def redact(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Apply ``with_pii_spans`` and replace each span in ``text`` with a placeholder like ``[EMAIL]``. Nulls are preserved."""
    return with_pii_spans(documents, model).withColumn(
        "text", apply_edits(col("text"), redaction_edits("spans"))
    )


def strict_pii_spans(text: Column | str) -> Column:
    """Return the PII spans matched by the strict patterns, which need no model."""
    return make_text_udf(strict_spans, SPANS_TYPE)(text)


def redaction_edits(spans: Column | str) -> Column:
    """Build the edits that replace each span with a placeholder naming its kind."""
    return replacement_edits(
        spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
    )


def _is_contained_in(span: Span, outer: Span) -> bool:
    return span[0] == outer[0] and outer[1] <= span[1] and span[2] <= outer[2]
