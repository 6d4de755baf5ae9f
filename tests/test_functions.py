"""Example-based tests for column expressions."""

import numpy as np
import pytest
from pyspark.sql.functions import size, split

from gistmill.functions import latent
from gistmill.functions.boundaries import news_sentences, plain_sentences
from gistmill.functions.grammar import grammar_sentences
from gistmill.functions.scores import headline_recall, text_similarity
from gistmill.functions.text import Analyzer, lowercase, ngrams
from gistmill.plans.sentences import split_sentences_by_grammar
from tests.support import assert_keeps_all_text


def evaluate(spark, expression, *rows):
    """Evaluate an expression over columns ``a`` and ``b`` and return one value per row."""
    pairs = [row if isinstance(row, tuple) else (row, None) for row in rows]
    df = spark.createDataFrame(pairs, "a string, b string")
    return [value for (value,) in df.select(expression).collect()]


GRAMMAR_CASES = [
    ["Dr. Abo met Mrs. Ilo on Mt. Kuo.", "They talked."],
    ["J. R. Abo joined the U.S. Navy.", "Nobody minded."],
    ["Prices rose 3.5 percent to $1,200.50.", "2024 was worse."],
    ["See fig. 3 and no. 12 of Jan. 20.", "The answer was no.", "Then it changed."],
    ["Abo Corp. said so at 9 a.m. on Monday.", "It bought Ilo Inc.", "Shares fell."],
    ["Take fruit, e.g. Apples, pears etc. and go."],
    ["It waited... and waited...", "Then it left."],
    ["It waited . . . and left."],
    ['"Why?" the mayor asked.', '"Because!"', "That was all."],
    ["The mayor said “It fell. It rose again.”", "Nobody listened."],
    ['The mayor said "It fell. It rose," and left.', '"Good," we said.'],
    ["It fell (see below. It is long) and rose.", "(That was new.)", "Fine."],
    ["1. Mix the flour.", "2. Add water.", "b) Wait."],
    ["You need:", "1. Flour;", "2. Water."],
    ["It costs 12.", "That is a lot."],
    ["• one thing", "• another"],
    ["Write to a.Abo@mail.example or see news.example/oil.", "Really?!", "Yes."],
    ["all lower case.", "still splits.", "but not after dr. abo."],
    ["It rained.", "She smiled :) We left."],
    ['he said "it fell."', "then he left.", "they left (at noon.)", "then it rained."],
    [
        "He chose plan B.",
        "Then he left.",
        "They live on Main St.",
        "The house is in St. Abo.",
    ],
    [
        "he chose plan b.",
        "then j. r. abo left at 6 p.m.",
        "it rained.",
        '"why?" they asked.',
        '"go!"',
        "nobody moved.",
    ],
    [
        f"She said “It fell. {'It rose again and again. ' * 40}So it goes.”",
        "Nobody listened.",
    ],
    [f"It fell (see (a. B) below. {'It is long. ' * 40}Really) and rose.", "Fine."],
    ["The admin. office shut.", "It was late."],
    ["Über Nacht fiel es.", "Цена упала.", "油价下跌。", "猫在睡觉！"],
]


def test_grammar_rules(spark):
    assert (
        evaluate(spark, grammar_sentences("a"), *map(" ".join, GRAMMAR_CASES))
        == GRAMMAR_CASES
    )


def test_grammar_rules_split_sentences_without_separating_spaces(spark):
    expected = ["Oil fell.", "Then “it rose.”", "Dr.Abo left", "Next"]
    text = "Oil fell.Then “it rose.”Dr.Abo left\r\nNext"
    assert evaluate(spark, grammar_sentences("a"), text, None) == [expected, None]


def test_list_items_may_be_indented_by_any_amount(spark):
    text = f"Steps:\n{' ' * 30}1. Mix it.{' ' * 30}2. Bake it."
    assert evaluate(spark, grammar_sentences("a"), text) == [
        ["Steps:", "1. Mix it.", "2. Bake it."]
    ]


def test_grammar_rules_preserve_all_text(spark, corpus_dir, model):
    assert_keeps_all_text(
        split_sentences_by_grammar(spark, corpus_dir), model.table("articles")
    )


def test_news_rules_with_and_without_abbreviations(spark):
    text = "Dr. Abo paid 3.5.Then left."
    assert evaluate(spark, news_sentences("a", ["dr."]), text) == [
        ["Dr. Abo paid 3.5.", "Then left."]
    ]
    assert evaluate(spark, news_sentences("a", []), text) == [
        ["Dr.", "Abo paid 3.5.", "Then left."]
    ]


@pytest.mark.parametrize(
    "splitter",
    [plain_sentences, grammar_sentences, lambda text: news_sentences(text, ["dr."])],
)
def test_splitters_handle_long_repetitive_input(spark, splitter):
    texts = [
        "word " * 200_000,
        "a" + " " * 200_000 + "b",
        "." * 200_000,
        "a." + ")" * 200_000,
        "(a“" * 70_000,
    ]
    assert evaluate(spark, size(splitter("a")), *texts) == [1] * len(texts)


def test_lowercase_ignores_the_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert evaluate(spark, lowercase("a"), "OIL É İ ΟΔΟΣ") == [
            "OIL É İ ΟΔΟΣ".lower()
        ]
    finally:
        locale.setDefault(original_locale)


def test_stop_words_may_contain_special_characters(spark):
    analyzer = Analyzer(["don't", "a\\b", "')"], pattern=r"\S+")
    assert evaluate(spark, analyzer.terms("a"), "Don't a\\b ') oil oil") == [
        ["oil", "oil"]
    ]
    assert evaluate(spark, Analyzer([]).terms("a"), "the oil") == [["the", "oil"]]


def test_ngrams(spark):
    assert evaluate(spark, ngrams(split("a", " "), 3), "a b c d", "a b") == [
        ["a b c", "b c d"],
        [],
    ]


def test_headline_recall(spark):
    summary = "oil prices fell.. prices fell as supply rose."
    cases = {
        "Oil prices fell.": 1,
        "Oil prices fell as oil glut grew": 4 / 7,
        '"Oil prices"': 2 / 3,
        "": 0,
        "!!": None,
        None: None,
    }
    rows = [(summary, headline) for headline in cases]
    assert evaluate(spark, headline_recall("a", "b"), *rows) == list(cases.values())


def test_text_similarity(spark, analyzer):
    cases = {
        ("oil prices fell", "oil prices rose"): 0.256236,
        ("Oil prices", "prices, oil"): 1,
        ("oil prices", "cats sleep"): 0,
        ("it is", "oil prices"): None,
        ("oil prices", None): None,
    }
    assert evaluate(
        spark, text_similarity("a", "b", analyzer), *cases
    ) == pytest.approx(list(cases.values()), abs=1e-6)


@pytest.mark.parametrize("shape", [(300, 500), (400, 6), (5, 900)])
def test_sparse_eigenpairs_match_dense_eigenpairs(monkeypatch, shape):
    rng = np.random.default_rng(1)
    matrix = rng.exponential(size=shape) * (rng.random(shape) < 0.02)
    matrix[np.arange(shape[0]), rng.integers(shape[1], size=shape[0])] = 1
    matrix[:6] *= 8
    coo_arrays = *np.nonzero(matrix), matrix[matrix > 0]
    dense_values, dense_vectors = latent.leading_eigenpairs(*coo_arrays, 0.25)
    monkeypatch.setattr(latent, "MAX_DENSE_CELLS", 0)
    values, vectors = latent.leading_eigenpairs(*coo_arrays, 0.25)
    assert values == pytest.approx(dense_values)
    assert np.sqrt(vectors**2 @ values) == pytest.approx(
        np.sqrt(dense_vectors**2 @ dense_values), abs=1e-7
    )
