"""Extract the main text of web pages with a bidirectional LSTM block labeller (based on Leonhardt et al., 2020).

A page's text blocks are encoded as a sequence of tag-path and hashed-word vectors, so each block is classified in the
context of the whole page: a short line inside the article is kept, while a long user comment after it is dropped.
"""

from collections.abc import Iterable
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from gistmill.llm.html_blocks import Block, block_vectors, read_blocks
from gistmill.llm.html_layouts import LayoutGenerator
from gistmill.llm.lstm import BiLstm
from gistmill.llm.rows import bounded_sample, make_batched_text_udf


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Set ``text`` to the article extracted from each row's full ``html``, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A null page, or one without an article,
    yields an empty string. Rows are processed independently, with no shuffle.
    """
    return pages.withColumn(
        "text",
        make_batched_text_udf(
            lambda html_batch: extract_main_texts(html_batch, labeller), "string"
        )("html"),
    )


def extract_main_texts(html_batch: list[str], labeller: BiLstm) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [read_blocks(html) for html in html_batch]
    lengths = np.array([len(blocks) for blocks in pages], np.int64)
    if not lengths.any():
        return [""] * len(pages)
    content_masks = np.split(
        labeller.logits(block_vectors(pages), lengths) > 0, np.cumsum(lengths)[:-1]
    )
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, content_masks)
    ]


def fit_labeller(
    pages: DataFrame,
    n_layouts: int = 2000,
    max_rows: int = 300,
    max_bytes: int = 16 << 20,
) -> BiLstm:
    """Train on an unlabelled, possibly empty sample of at most ``max_rows`` pages and ``max_bytes`` in total.

    Sampled pages with explicit article markup are labelled from that markup. The sampled text also fills ``n_layouts``
    synthetic layouts, most of which lack such markup. Use ``fit_on_examples`` to train on labelled pages instead.
    """
    sample = bounded_sample(
        pages.select(make_valid_utf8("html").alias("html")), "html", max_rows, max_bytes
    )
    parsed_pages = [
        read_blocks(html)
        for html in sample.toArrow().sort_by("draw")["html"].to_pylist()
    ]
    labelled_pages = [
        (blocks, [block.is_marked_as_article() for block in blocks])
        for blocks in parsed_pages
    ]
    generator = LayoutGenerator(
        [block.text for blocks in parsed_pages for block in blocks]
    )
    examples = [
        generator.page() if i % 10 else generator.fragment() for i in range(n_layouts)
    ]
    return _fit(
        [page for page in labelled_pages if any(page[1])]
        + [_label_blocks(*example) for example in examples]
    )


def fit_on_examples(examples: Iterable[tuple[str, str]]) -> BiLstm:
    """Train on ``(html, main_text)`` pairs, where ``main_text`` is the expected output of ``with_main_text``."""
    return _fit([_label_blocks(*example) for example in examples])


def _label_blocks(html: str, main_text: str) -> tuple[list[Block], list[bool]]:
    blocks = read_blocks(html)
    main_lines = set(main_text.split("\n"))
    return blocks, [block.text in main_lines for block in blocks]


def _fit(pages: list[tuple[list[Block], list[bool]]]) -> BiLstm:
    pages = [page for page in pages if page[0]]
    return BiLstm.fit(
        [block_vectors([blocks]) for blocks, _ in pages],
        [np.float32(labels) for _, labels in pages],
    )
