"""Tests for the suffix array and repeated line removal against brute-force reference implementations."""

import os
import random
from collections import Counter, defaultdict

import pytest

from gistmill.llm import queries, suffix_array
from gistmill.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from gistmill.workspace import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_table


def brute_force_deduplicate(rows, min_lines, min_chars):
    occurrences_by_run = defaultdict(list)
    for doc_id, text in sorted(rows):
        numbered_lines = [
            (line_no, stripped)
            for line_no, line in enumerate(text.split("\n"))
            if (stripped := line.strip(" \t\r"))
        ]
        for start in range(len(numbered_lines)):
            line_numbers, suffix = zip(*numbered_lines[start:])
            lengths = (
                n
                for n in range(min_lines, len(suffix) + 1)
                if sum(map(len, suffix[:n])) >= min_chars
            )
            if length := next(lengths, None):
                occurrences_by_run[suffix[:length]].append(
                    (doc_id, line_numbers, suffix)
                )
    removed_by_doc = defaultdict(set)
    for occurrences in occurrences_by_run.values():
        prefix_length = len(
            os.path.commonprefix([suffix for _, _, suffix in occurrences])
        )
        for doc_id, line_numbers, _ in occurrences[1:]:
            removed_by_doc[doc_id].update(line_numbers[:prefix_length])
    return [
        (
            doc_id,
            "\n".join(
                line for n, line in enumerate(text.split("\n")) if n not in removed
            ),
            len(removed),
        )
        for doc_id, text, removed in ((*row, removed_by_doc[row[0]]) for row in rows)
    ]


def test_ranks_and_common_prefixes_match_sorted_suffixes(spark):
    rng = random.Random(3)
    base = rng.choices("abc", k=70)
    sequences = [
        base,
        base[:50] + ["b"] * 9,
        base[11:],
        ["a"] * 40,
        ["a", "once", "a", "b"],
    ]
    sequences += [rng.choices("ab", k=rng.randrange(1, 25)) for _ in range(30)]
    rows = [
        (doc, pos, symbol)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    symbols_df = materialize_as_parquet(
        spark.createDataFrame(rows, "doc int, pos int, symbol string")
    )
    segments_df = materialize_as_parquet(
        suffix_array.find_repeated_segments(symbols_df)
    )
    rows_by_pos = {(row.doc, row.pos): row for row in segments_df.collect()}
    suffixes = {
        key: tuple(
            rows_by_pos[row.doc, row.pos + n].symbol for n in range(row.remaining)
        )
        for key, row in rows_by_pos.items()
    }
    sorted_suffixes = sorted(suffixes.values())
    suffix_counts = Counter(suffixes.values())
    assert len(sorted_suffixes) == len(rows) - 1

    ranked_df = suffix_array.rank_suffixes(segments_df)
    expected_ranks = [
        (*key, sorted_suffixes.index(suffix)) for key, suffix in suffixes.items()
    ]
    assert_same_rows(ranked_df.select("doc", "pos", "rank"), expected_ranks)
    expected_classes = [
        (
            sorted_suffixes.index(suffix),
            suffix_counts[suffix],
            len(os.path.commonprefix([previous, suffix])),
        )
        for previous, suffix in zip([(), *sorted(suffix_counts)], sorted(suffix_counts))
    ]
    assert_same_rows(
        suffix_array.suffix_classes(ranked_df).select("rank", "size", "lcp"),
        expected_classes,
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(5, 0), (2, 14)])
def test_random_runs_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "bb", " bb\r", "a longer line", "", "ccc"]
    texts = [rng.choices([*lines, f"own {i}"], k=rng.randrange(30)) for i in range(80)]
    texts += [texts[7] + texts[9], texts[7], ["a"] * 35]
    rows = [(100 - i, "\n".join(text)) for i, text in enumerate(texts)]
    result_df = remove_repeated_runs(documents(spark, rows), min_lines, min_chars).drop(
        "lang", "source"
    )
    assert_same_rows(result_df, brute_force_deduplicate(rows, min_lines, min_chars))


def test_sample_corpus_matches_brute_force_without_python_udfs(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(get_sample_dir(), "documents")
    ]
    result_df = queries.line_dedup(spark, get_sample_dir())
    assert_same_rows(result_df, brute_force_deduplicate(rows, 1, 50))
    assert "Python" not in get_physical_plan(result_df)


def test_reports_full_run_length(spark):
    runs_df = find_repeated_runs(
        documents(spark, [(2, "x\na\nb\nc\ny"), (1, "a\n\nb\nc"), (3, "c\na")]), 2, 0
    )
    expected = [
        (1, 0, 3, 2, True),
        (1, 2, 2, 2, True),
        (2, 1, 3, 2, False),
        (2, 2, 2, 2, False),
    ]
    assert_same_rows(runs_df.drop("run_id"), expected)


def test_preserves_edge_case_rows_and_empties_duplicate_text(spark, configure):
    configure({"spark.gistmill.broadcastByteLimit": 0})
    result_df = remove_repeated_runs(
        with_clashing_columns(
            documents(spark, [*EDGE_CASE_ROWS, (9100, EDGE_CASE_ROWS[3][1])])
        ),
        1,
        5,
    )
    expected_df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (9100, "")]))
    assert_same_rows(
        result_df.drop("n_lines_removed"), expected_df.drop("n_lines_removed")
    )


def test_empty_table(spark):
    assert remove_repeated_runs(documents(spark, [])).count() == 0
