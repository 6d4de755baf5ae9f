"""Tests that estimates, approximate searches and random samples stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gistmill.operators import related, statistics
from gistmill.plans import estimates
from gistmill.plans.quality import review_sample
from gistmill.plans.systems import score_summary_pairs, system_score_intervals
from tests.brute_force import recall
from tests.odd_corpus import write_empty_corpus
from tests.support import articles, assert_same_rows, collect_rows


def test_vocabulary_sizes(spark, sample):
    article_counts = Counter()
    text_terms = defaultdict(set)
    summary_terms = defaultdict(set)
    for row in sample.table("articles"):
        article_counts[row["outlet"]] += 1
        text_terms[row["outlet"]].update(sample.terms(row["text"]))
    for row, document in sample.summarized:
        summary_terms[row["outlet"]].update(sample.terms(document.summary()))
    actual = collect_rows(estimates.approx_vocabulary_sizes(spark, sample.folder))
    assert_same_rows([row[:2] for row in actual], article_counts.items())
    for outlet, _, *counts in actual:
        assert counts == pytest.approx(
            [len(text_terms[outlet]), len(summary_terms[outlet])], rel=0.03
        )


def test_similarity_quantiles(spark, sample):
    similarities_by_lang = defaultdict(list)
    for row, document in sample.summarized:
        upper = np.triu(document.cosines)
        similarities_by_lang[row["lang"]].extend(upper[upper > 0])
    actual = collect_rows(estimates.approx_similarity_quantiles(spark, sample.folder))
    assert len(actual) == 5 * sum(map(bool, similarities_by_lang.values()))
    for lang, percentile, n_pairs, estimate in actual:
        exact = np.array(similarities_by_lang[lang])
        assert n_pairs == len(exact)
        assert 100 * np.mean(exact <= estimate + 1e-9) >= percentile - 0.5
        assert 100 * np.mean(exact < estimate - 1e-9) <= percentile + 0.5


def test_frequent_terms(spark, sample, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    counts = Counter(
        term
        for _, document in sample.summarized
        for term in sample.terms(document.summary())
    )
    actual = collect_rows(estimates.approx_frequent_terms(spark, sample.folder))
    total = counts.total()
    assert {word for word, _, _ in actual} >= {
        word for word, count in counts.items() if count >= 0.002 * total
    }
    for word, estimate, total_terms in actual:
        assert total_terms == total
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.0005 * total


def test_empty_corpus_has_no_frequent_terms(spark, corpus_dir, tmp_path):
    assert (
        estimates.approx_frequent_terms(
            spark, write_empty_corpus(tmp_path, corpus_dir)
        ).collect()
        == []
    )


def test_finds_all_strong_edges(spark, model):
    expected = []
    for row in model.table("documents"):
        document = model.document(row["text"])
        for a, b in zip(
            *np.nonzero(np.round(np.triu(document.cosines) + 1e-12, 9) >= 0.5)
        ):
            expected.append(
                (
                    row["doc_id"],
                    document.nodes[a],
                    document.nodes[b],
                    float(document.cosines[a, b]),
                )
            )
    assert_same_rows(estimates.approx_strong_edges(spark, model.folder), expected)


def test_related_articles(spark, sample):
    ids, vectors = sample.article_vectors
    index = {doc_id: i for i, doc_id in enumerate(ids)}
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    top_cosines = np.sort(cosines, axis=1)[:, -3:]
    actual = collect_rows(estimates.approx_related_articles(spark, sample.folder))
    assert len({row[:2] for row in actual}) == len(actual)
    assert max(Counter(doc_id for doc_id, _, _ in actual).values()) == 3
    for doc_id, related_id, similarity in actual:
        assert 0.3 - 1e-9 <= similarity <= 1
        assert similarity == pytest.approx(
            cosines[index[doc_id], index[related_id]], abs=1e-9
        )
    hits = sum(
        similarity >= top_cosines[index[doc_id], 0] - 1e-9
        for doc_id, _, similarity in actual
    )
    assert hits >= 0.96 * np.sum(top_cosines >= 0.3)


def test_finds_related_documents_sharing_only_low_weight_terms(
    spark, analyzer, monkeypatch
):
    """Each text shares its top-weighted terms with eight unrelated texts; its match relies on 40 low-weight terms."""
    monkeypatch.setattr(related, "BLOCK_SIZE", 4)
    monkeypatch.setattr(related, "FIRST_PASSES", 1)
    texts = []
    for i in range(1000):
        high_weight_terms = [
            f"h{start % 1000}x{step}"
            for step in (3, 5, 7, 9)
            for start in (i, i - step)
        ]
        texts.append(
            " ".join(
                2 * high_weight_terms + [f"l{i // 2}x{term}" for term in range(40)]
            )
        )
    actual = collect_rows(
        related.find_related_documents(articles(spark, *texts), analyzer, 3, 0.3)
    )
    assert all(related_id == doc_id ^ 1 for doc_id, related_id, _ in actual)
    assert len(actual) >= 0.9 * len(texts)


def test_score_intervals(spark, sample, configure):
    system_by_pair = {
        row["pair_id"]: row["system_name"] for row in sample.table("summary_pairs")
    }
    scores = defaultdict(list)
    for pair_id, _, similarity in collect_rows(
        score_summary_pairs(spark, sample.folder)
    ):
        if system_by_pair[pair_id] is not None and similarity is not None:
            scores[system_by_pair[pair_id]].append(similarity)
    actual = sorted(collect_rows(system_score_intervals(spark, sample.folder)))
    assert_same_rows(
        [row[:3] for row in actual],
        [(name, len(values), np.mean(values)) for name, values in scores.items()],
    )
    for name, count, _, low, high in actual:
        means = (
            np.random.default_rng(1).choice(scores[name], (20_000, count)).mean(axis=1)
        )
        bounds = np.percentile(means, [1, 5, 95, 99])
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9

    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(collect_rows(system_score_intervals(spark, sample.folder))) == actual


def test_multi_block_bootstrap_interval_has_expected_width(spark):
    size = 10 * statistics.BOOTSTRAP_BLOCK_SIZE
    uniform_df = spark.range(size).selectExpr(
        "'all' as key", "id", f"id / {size} as value"
    )
    row = statistics.bootstrap_means(uniform_df, ["key"], ["id"], "value").first()
    margin = 1.96 / np.sqrt(12 * size)
    assert [row["mean"] - row.ci_low, row.ci_high - row["mean"]] == pytest.approx(
        [margin, margin], rel=0.1
    )


def test_bootstrap_block_counts_are_multinomial():
    size = int(4.25 * statistics.BOOTSTRAP_BLOCK_SIZE)
    block_counts = np.array(
        [
            statistics._sample_block_counts(block, size, 4000, seed=1)
            for block in range(5)
        ]
    )
    probabilities = np.array([4, 4, 4, 4, 1]) / 17
    assert (block_counts.sum(axis=0) == size).all()
    assert block_counts.mean(axis=1) == pytest.approx(size * probabilities, rel=0.01)
    assert block_counts.var(axis=1) == pytest.approx(
        size * probabilities * (1 - probabilities), rel=0.1
    )


def test_review_sample(spark, sample, configure):
    bands = defaultdict(dict)
    for row, document in sample.summarized:
        if (score := recall(document.summary(), row["headline"])) is not None:
            bands[min(4, int(5 * score + 1e-9))][row["doc_id"]] = (
                score,
                document.summary(),
            )
    sampled = collect_rows(review_sample(spark, sample.folder))
    assert Counter(row[1] for row in set(sampled)) == {
        band: min(20, len(members)) for band, members in bands.items()
    }
    relative_ranks = []
    for doc_id, band, band_size, score, summary in sampled:
        assert (band_size, (score, summary)) == (len(bands[band]), bands[band][doc_id])
        relative_ranks.append((sorted(bands[band]).index(doc_id) + 0.5) / band_size)
    assert 0.35 < np.mean(relative_ranks) < 0.65

    configure({"spark.sql.shuffle.partitions": 7})
    assert_same_rows(review_sample(spark, sample.folder), sampled)
