"""Tests for the toxicity classifier's held-out accuracy and identity term bias. The toxic examples are synthetic."""

import random
import zlib

import pytest

from gistmill.llm import queries
from gistmill.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_table


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms occur only in toxic texts, half with no other toxic term."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        toxic_text = f"those {rng.choice(['gay', 'muslim'])} people are {rng.choice(['vermin', f'{doc_id}ish'])}"
        rows.append(
            (
                doc_id,
                f"{' '.join(words(8, doc_id))}. {'those people are here' if doc_id % 6 else toxic_text}.",
            )
        )
    return documents(spark, rows), labels(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    )


def scores(spark, model, *texts):
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts)))
        .select(model.score("text"))
        .collect()
    ]


def test_pairing_removes_identity_term_bias_and_still_detects_toxicity(spark, biased):
    neutral_texts = (
        "my gay neighbour bakes",
        "my muslim neighbour bakes",
        "my christian neighbour bakes",
    )
    assert (
        max(scores(spark, fit_toxicity(*biased, pairing_weight=0), *neutral_texts))
        > 0.5
    )
    debiased_scores = scores(
        spark,
        fit_toxicity(*biased),
        *neutral_texts,
        "VERMIN!",
        EDGE_CASE_ROWS[3][1] + " vermin",
    )
    *neutral_scores, toxic_score, toxic_suffix_score = debiased_scores
    assert (
        max(neutral_scores)
        < THRESHOLD
        < toxic_score
        == pytest.approx(toxic_suffix_score)
    )


def test_stem_generalizes_only_when_trained_on_multiple_word_forms(spark):
    last_words = [
        (f"zork{doc_id}", "lumpish", "", "", "", "")[doc_id % 6]
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, f"{' '.join(words(8, doc_id))} {last_word}")
        for doc_id, last_word in enumerate(last_words)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n % 6 < 2)) for n in range(300)])
    )
    assert [
        score >= THRESHOLD
        for score in scores(spark, model, "zorkness", "lumpish", "lumps")
    ] == [True, True, False]


def test_sample_corpus_held_out_precision_and_recall(spark):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table(get_sample_dir(), "labels")
    }
    rows = queries.toxicity_scores(spark, get_sample_dir()).collect()
    assert len(rows) == len(read_table(get_sample_dir(), "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert predictions_and_labels.count((1, 1)) >= 4 * predictions_and_labels.count(
        (1, 0)
    )
    assert predictions_and_labels.count((1, 1)) >= predictions_and_labels.count((0, 1))


def test_edge_case_rows_and_labels(spark, biased):
    edge_case_labels_df = labels(
        spark, [(9001, 0), (9002, None), (9007, 0), (9007, 1), (None, 1), (9005, 7)]
    )
    model = fit_toxicity(
        biased[0].union(documents(spark, EDGE_CASE_ROWS)),
        biased[1].union(edge_case_labels_df),
    )
    non_toxic_df = drop_toxic(
        with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "vermin")])), model
    )
    assert_same_rows(
        non_toxic_df, with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert max(scores(spark, model, "vermin", None)) < 0.05
    assert drop_toxic(documents(spark, []), model).count() == 0
