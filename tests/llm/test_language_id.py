"""Test held-out accuracy of language identification on the sample corpus and on synthetic languages."""

import random
import zlib

from gistmill.llm import queries
from gistmill.llm.language_id import fit_languages, with_language
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table

# The first three languages share most of their syllables.
SYLLABLES = {
    "da": "en er det og ikke af øj",
    "no": "en er det og ikke av øy",
    "sv": "en er det och inte av äj",
    "ru": "то на ст ов ени",
    "made-up": "zu xa qo",
}


def generate_text(language, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(20)
    )


def test_accuracy_on_held_out_sample_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(get_sample_dir(), "documents")
    }
    rows = queries.languages(spark, get_sample_dir()).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)


def test_distinguishes_similar_languages_within_family(spark):
    train_rows = [
        (n, generate_text(language, n), language, "web")
        for language in SYLLABLES
        for n in range(40)
    ]
    model = fit_languages(
        with_clashing_columns(documents(spark, train_rows + EDGE_CASE_ROWS[:3]))
    )
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["da", "no", "sv"],
        "slavic": ["ru"],
        "made-up": ["made-up"],
    }
    assert all(
        model.predict(generate_text(language, n))[1] == language
        for language in SYLLABLES
        for n in range(100, 130)
    )
    assert model.predict(generate_text("ru", 0) + generate_text("sv", 0) * 200)[:2] == (
        "germanic",
        "sv",
    )


def test_groups_unknown_labels_by_similarity(spark):
    labels = {"a": "da", "b": "ru", "c": "no", "d": "made-up"}
    train_rows = [
        (n, generate_text(labels[label], n), label, "web")
        for label in labels
        for n in range(9)
    ]
    model = fit_languages(documents(spark, train_rows))
    assert [
        classifier.classes for _, classifier in sorted(model.languages.items())
    ] == [["a", "c"], ["b", "d"]]


def test_handles_edge_case_rows(spark):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 !? 😀")])
    )
    predictions_df = with_language(input_df, fit_languages(input_df))
    assert (
        predictions_df.filter("lang_pred in ('en', 'de')").count()
        == len(EDGE_CASE_ROWS) - 3
    )
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "family", "score"
    )
    assert_same_rows(
        undetermined_df, [(doc_id, None, 0.0) for doc_id in (1, 9001, 9002, 9003)]
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_languages(documents(spark, []))
    assert model.predict("some words") == (None, "und", 0.0)
    assert with_language(documents(spark, []), model).count() == 0
