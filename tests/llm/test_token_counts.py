"""Tests that incrementally updated token counts match re-encoding the full text."""

import random

import pytest
from pyspark.sql.functions import expr

from gistmill.llm import queries
from gistmill.llm.edits import EDITS_TYPE, normalize_edits
from gistmill.llm.pii_candidates import strict_spans
from gistmill.llm.token_counts import SegmentTree, TokenCounter, with_token_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table

TEXT_FRAGMENTS = [
    *"the cat 's ' ll 12 . !? é \u0301 😀 語 。".split(),
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
]


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter.load(spark)


def spans_to_edits(spans):
    return [dict(zip(("start", "end", "replacement"), span)) for span in spans]


def brute_force_apply_edits(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


@pytest.mark.parametrize("leaf_chars", [1, 6, 40])
def test_segment_tree_sums_are_correct_after_random_edits(counter, leaf_chars):
    rng = random.Random(leaf_chars)

    def make_random_text(fragment_limit):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    for _ in range(300):
        tree = SegmentTree(text := make_random_text(80), None, counter, leaf_chars)
        for _ in range(8):
            starts = [rng.randint(-2, len(text) + 2) for _ in range(rng.randrange(4))]
            spans = [
                (
                    start,
                    start + rng.choice([0, 1, 3, 60]),
                    make_random_text(rng.choice([1, 4, 50])),
                )
                for start in starts
            ]
            tree.apply(edits := normalize_edits(spans_to_edits(spans), len(text)))
            text = brute_force_apply_edits(text, edits)
            assert (tree.text, tree.chars[1], tree.tokens[1]) == (
                text,
                len(text),
                counter(text),
            )
            assert all(
                tree.tokens[n] == sum(tree.tokens[2 * n : 2 * n + 2])
                for n in range(1, len(tree.tokens) // 2)
            )


def test_stored_tree_reencodes_only_edited_region(spark, counter, tmp_path):
    text = EDGE_CASE_ROWS[3][1]
    with_token_counts(documents(spark, [(1, text)]), counter).write.parquet(
        f"{tmp_path}/trees"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/trees")
    edits = expr(f"cast(array(struct(200000, 200010, 'new words')) as {EDITS_TYPE})")
    row = with_token_counts(stored_df, counter, edits, "token_tree").first()
    assert row.text == brute_force_apply_edits(text, [(200_000, 200_010, "new words")])
    assert (row.n_tokens_before, row.n_tokens) == (counter(text), counter(row.text))

    encoded_chunks = []
    stored_sums = stored_df.first().token_tree.asDict()
    tree = SegmentTree(
        text,
        stored_sums,
        lambda chunk: encoded_chunks.append(chunk) or counter(chunk),
        256,
    )
    assert (
        tree.apply([(200_000, 200_010, "new words")])
        == len("".join(encoded_chunks))
        == row.n_chars_reencoded
        < 600
    )


def test_invalid_edits_are_clamped_or_skipped():
    spans = [(3, 99, None), (None, 2, "x"), (-4, 5, "a"), (1, 0, "b")]
    edits = [None, *spans_to_edits(spans)]
    assert normalize_edits(edits, 8) == [(0, 5, "a"), (5, 5, "b"), (5, 8, "")]


def test_sample_corpus_matches_full_reencoding(spark, counter):
    expected = []
    for row in read_table(get_sample_dir(), "documents"):
        redactions = spans_to_edits(
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in strict_spans(row["text"])
        )
        redacted = brute_force_apply_edits(
            row["text"], normalize_edits(redactions, len(row["text"]))
        )
        expected.append(
            (row["doc_id"], counter(row["text"]), len(redactions), counter(redacted))
        )
    assert_same_rows(
        queries.token_counts(spark, get_sample_dir()).drop("n_chars_reencoded"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [*EDGE_CASE_ROWS, (1, "<|endoftext|>")]])
def test_edge_case_rows_and_empty_table(spark, counter, rows):
    counts_df = with_token_counts(
        with_clashing_columns(documents(spark, rows)), counter
    )
    assert_same_rows(
        counts_df.select("doc_id", "text", "n_tokens"),
        [(*row[:2], counter(row[1] or "")) for row in rows],
    )
