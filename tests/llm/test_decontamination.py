"""Test benchmark contamination detection against brute-force n-gram matching."""

import hashlib
import re

import numpy as np
import pytest

from gistmill.llm import decontamination, queries
from gistmill.llm.decontamination import (
    drop_contaminated,
    remove_benchmark_spans,
    with_benchmark_hits,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_sample_dir,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_table

LONG_ITEM_WORDS = words(30, 1)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[5:16])),
]
BENCHMARK_ITEMS += [
    (3, "Größe, É"),
    (3, "same id"),
    (None, "no id"),
    (4, "?!"),
    (5, None),
]
TEXTS = [
    "start " + ", ".join(LONG_ITEM_WORDS[3:17]).upper() + " end",
    " ".join(LONG_ITEM_WORDS[:9]),
    " ".join(LONG_ITEM_WORDS[:10] + ["gap"] + LONG_ITEM_WORDS[20:]),
    "😀 größe É! größe é; no id same_id",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_hits(text, items):
    def tokenize(value):
        lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        if n := min(len(item := tokenize(item)), 10):
            ngrams = {
                tuple(item[start : start + n]) for start in range(len(item) - n + 1)
            }
            item_vocabulary = set(item)
            for start in range(len(tokens)):
                if (
                    tokens[start] in item_vocabulary
                    and tuple(tokens[start : start + n]) in ngrams
                ):
                    hit_positions.update(range(start, start + n))
                    matched_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 150])
def test_hits_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    hits_df = with_benchmark_hits(
        with_clashing_columns(documents(spark, rows)),
        benchmark(spark),
        shard_bytes=shard_bytes,
    )
    expected = [(row[0], *brute_force_hits(row[1], BENCHMARK_ITEMS)) for row in rows]
    assert_same_rows(hits_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    assert expected[0] == (0, 16, 14, ["10", "9"])


def test_sample_corpus_matches_brute_force(spark):
    items = [
        (row["item_id"], row["text"])
        for row in read_table(get_sample_dir(), "benchmark")
    ]
    expected = []
    for row in read_table(get_sample_dir(), "documents"):
        n_words, n_hit, item_ids = brute_force_hits(row["text"], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert_same_rows(queries.benchmark_contamination(spark, get_sample_dir()), expected)


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        decontamination, "word_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    ngram_index = decontamination._build_window_index(
        [("1", "red fox"), ("2", "red foxes")], 10
    )
    assert decontamination._find_hits("a red fox ran", *ngram_index) == (
        4,
        2,
        ["1"],
        [(2, 9)],
    )


def test_removing_spans_or_documents_preserves_clean_data(spark):
    def make_df(*texts):
        return with_clashing_columns(
            documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
        )

    input_df = make_df(TEXTS[1], TEXTS[0], TEXTS[3])
    assert_same_rows(drop_contaminated(input_df, benchmark(spark)), make_df(TEXTS[1]))
    assert_same_rows(
        remove_benchmark_spans(input_df, benchmark(spark)),
        make_df(TEXTS[1], "start  end", "😀 ! größe é; "),
    )


def test_handles_empty_inputs(spark):
    assert with_benchmark_hits(documents(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
