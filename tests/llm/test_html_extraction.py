"""Test HTML parsing, BiLSTM gradients, and main-text extraction on unseen pages."""

import re
import time
from html import unescape

import numpy as np
import pytest

from gistmill.llm import queries
from gistmill.llm.html_blocks import read_blocks
from gistmill.llm.html_extraction import (
    fit_labeller,
    extract_main_texts,
    with_main_text,
)
from gistmill.llm.html_layouts import LayoutGenerator
from gistmill.llm.lstm import BiLstm
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, read_table, get_sample_folder

NEWS = "The council met on Monday and agreed to rebuild the old bridge before the winter storms arrive."
STORY = f"<p>{NEWS} {NEWS}</p><h2>Costs</h2><p>Low.</p><ul><li>Steel<li>Stone</ul><p>{NEWS}</p>"
STORY_TEXT = f"Bridge\n{NEWS} {NEWS}\nCosts\nLow.\nSteel\nStone\n{NEWS}"
COMMENT = "<p>I have crossed that bridge every day for twenty years, and I never thought that it needed any work.</p>"
PAGES = [
    "<header><h1>The Paper</h1></header><main><article><header><h1>Bridge</h1></header>"
    "<div class='advert'>Buy now</div>"
    f"{STORY}<form><label>Email</label><button>Go</button></form></article>"
    f"<section id='comments'><article>{COMMENT}</article></section></main><footer>Imprint</footer>",
    "<body class='has-sidebar'><div id=top><a href=/>Home</a> <a href=/>News</a></div>"
    "<div class=cookieBar>We use cookies."
    f"</div><div class=c1><h1>Bridge</h1>{STORY}</div><div class=sidebar><h3>More</h3>{COMMENT}</div>"
    f"<div class='comment-list'><div>{COMMENT}</div></div><div>&copy; 2020 The Paper</div>",
    f"<table><tr><td><a href=/>Home</a><br><a href=/>About</a><td><h1>Bridge</h1>{STORY}<tr><td>&copy; 1999</table>",
]


def pages(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(pages(spark, []))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P title='a>b'>x &amp;amp;\n <B>y</b>z&#233;<p>1 < 2<br>next",
            ["x &amp; yzé", "1 < 2", "next"],
        ),
        (
            "<title>t</title><script>a='</p>'</SCRIPT><style>p{}</style><!-- <p>c -->kept<![x]></div>",
            ["kept"],
        ),
        (
            "<div hidden>a</div><p style='display: none'>b<p>c<svg><text>d</text></svg><a href='e",
            ["c"],
        ),
        (f"&#{'9' * 5000}; <!-- never closed <p>x", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in read_blocks(html)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<div>x", "</p>", "<!--", "<a b='", "<b><p>", "&#"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    read_blocks(unit * 100_000)
    assert time.process_time() - start_time < 20


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        {
            name: values.astype(np.float64)
            for name, values in BiLstm.untrained(5, 3, rng).weights.items()
        }
    )
    features = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 6, 1])
    targets = rng.integers(0, 2, 9)

    def compute_loss(name, delta):
        logits = BiLstm({**model.weights, name: model.weights[name] + delta}).logits(
            features, lengths
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in model.gradients(features, lengths, targets).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


def test_extracts_text_from_handwritten_and_edge_case_pages(spark, labeller):
    long_page = f"<nav><a href=/>Home</a></nav><article>{f'<p>{NEWS}</p>' * 5000}</article><footer>Imprint</footer>"
    cases = [(html, STORY_TEXT) for html in PAGES]
    cases += [
        (long_page, "\n".join([NEWS] * 5000)),
        ("<p>Hello &amp; welcome", "Hello & welcome"),
    ]
    pages_without_article = (
        None,
        "",
        "<script>x</script>",
        "<nav><a href=/>Home</a></nav><footer>Imprint</footer>",
    )
    cases += [(html, "") for html in pages_without_article]
    extracted_df = with_main_text(
        with_clashing_columns(pages(spark, [html for html, _ in cases])), labeller
    )
    assert_same_rows(
        extracted_df.select("page_id", "text"), enumerate(text for _, text in cases)
    )
    assert with_main_text(pages(spark, []), labeller).count() == 0


def test_accuracy_on_unseen_layouts(labeller):
    generator = LayoutGenerator([NEWS] * 100, seed=7)
    html_pages, expected_texts = zip(*(generator.page() for _ in range(400)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    extract_main_texts(html_pages, labeller), expected_texts
                )
            ]
        )
        > 0.93
    )


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in read_table(get_sample_folder("sf0.1"), "pages"):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, get_sample_folder("sf0.1")), expected)
