"""Tests for strict PII spans against reference regexes and for the model on unseen values. All PII is synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from gistmill.llm import queries
from gistmill.llm.boosting import BoostedTrees
from gistmill.llm.pii import fit_pii, redact
from gistmill.llm.pii_candidates import strict_spans
from gistmill.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text):
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def pii_model(spark):
    return fit_pii(documents(spark, []))


def test_strict_spans_match_reference_regexes_on_random_text():
    rng = random.Random(1)
    fragments = [" ", *"a @ @b.c . .1 0 0007 25 300 - + ( 4111 é".split()]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert strict_spans(text) == brute_force_spans(text)


def test_sample_corpus_keeps_all_strict_spans(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, get_sample_dir()).collect()
    }
    for document in read_table(get_sample_dir(), "documents"):
        row, spans = results_by_id[document["doc_id"]], brute_force_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", document["text"]) or not row.spans


def test_accuracy_on_unseen_values(pii_model):
    prose = ["the meeting was moved to another room after lunch on the same day"]
    texts, labels = zip(*generate_synthetic_examples(prose, 2000, seed=9))
    results = list(zip(labels, pii_model.find(texts)))
    assert (
        np.mean(
            [true_spans[0] in spans for true_spans, (_, spans) in results if true_spans]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                strict != spans
                for true_spans, (strict, spans) in results
                if not true_spans
            ]
        )
        < 0.01
    )


def test_redaction_uses_context_for_ambiguous_formats(spark, pii_model):
    cases = {
        "😀 Call 4155550123 about order 7155550199 please.": "😀 Call [PHONE] about order 7155550199 please.",
        "Mail jo [at] example [dot] org or jo@example.org.": "Mail [EMAIL] or [EMAIL].",
        "SSN 078-05-1120, on 2021-03-14 in version 10.2.7": "SSN [NATIONAL_ID], on 2021-03-14 in version 10.2.7",
        f"token = {'9f3a' * 10} but a later commit {'1c7e' * 10}": f"token = [SECRET] but a later commit {'1c7e' * 10}",
        "Pay GB82 WEST 1234 5698 7654 32 from 2001:db8::8a2:7334": "Pay [IBAN] from [IP]",
    }
    result_df = redact(
        with_clashing_columns(documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])),
        pii_model,
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [*enumerate(cases.values()), *(row[:2] for row in EDGE_CASE_ROWS)],
    )
    assert redact(documents(spark, []), pii_model).count() == 0


@pytest.mark.parametrize(
    "unit", ["7", "a", "a.", "7.", "7 ", "a@", "+1", "a:", "a-", "a dot ", "(7)"]
)
def test_long_repetitive_input_takes_linear_time(pii_model, unit):
    start_time = time.process_time()
    pii_model.find([unit * 100_000 + " @ 1"])
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2000, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    model = BoostedTrees.fit(features[:1500], labels[:1500], trees=20)
    assert np.array_equal(model.margins(features[1500:]) > 0, labels[1500:])
