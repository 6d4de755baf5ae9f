"""Test data and helpers for the corpus operators. All texts here are synthetic."""

import random

from tests.support import get_sample_folder

SAMPLE_SCALE = "sf0.01"

# Nulls in every column, blank and very long texts, a duplicate row, and two different texts with the same id.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \n\t\r\n", None, "web"),
    (
        9004,
        " ".join(f"w{i % 30011}" + "\n" * (i % 97 == 0) for i in range(60_000)),
        "en",
        None,
    ),
    (9005, "x" * 100_000, "en", "books"),
    (9006, "Größe 😀 İstanbul 日本語\x00 nul", "de", "books"),
    (9007, "said twice", "en", "web"),
    (9007, "said twice", "en", "web"),
    (9008, "one text", "en", "web"),
    (9008, "and another text under its id", "en", "web"),
    (None, "a text without an id", "en", "web"),
]


def get_sample_dir():
    return get_sample_folder(SAMPLE_SCALE)


def documents(spark, rows):
    """Create a DataFrame from ``doc_id, text, lang, source`` rows, using defaults if the last two are omitted."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "key _record row hits spans score rank count draw label n_hit copy_no n_lines_removed a.b".split()
    return df.selectExpr("*", *[f"'{name}' as `{name}`" for name in names])


def words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def find_connected_components(nodes, edges):
    """Map each node to its connected component by running label propagation until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
