"""Accuracy tests for trained models, using held-out rows and small synthetic corpora."""

import random
import re
import shutil
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gistmill.learning.boundaries import learn_boundaries, split_with_model
from gistmill.learning.topics import assign_topics
from gistmill.learning.word_vectors import learn_word_vectors, summarize_with_embeddings
from gistmill.operators.textrank import summarize
from gistmill.plans import learned
from gistmill.sources.corpus import Corpus
from tests.brute_force import recall, round_score, split_news, split_plain
from tests.support import (
    articles,
    assert_keeps_all_text,
    assert_same_rows,
    read_table,
    collect_rows,
    get_sample_folder,
)


def copy_corpus_with_table(source, target, name, rows):
    """Copy a corpus, replace the named table's contents with ``rows``, and return the new path."""
    shutil.copytree(source, target, ignore=shutil.ignore_patterns(f"{name}.parquet"))
    target.chmod(0o755)
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{source}/{name}.parquet")),
        target / f"{name}.parquet",
    )
    return str(target)


def test_sentence_picker_ranks_held_out_sentences(spark, sample, tmp_path):
    labels = defaultdict(bool)
    for pick in sample.table("sentence_picks"):
        if pick["picked"] is not None:
            labels[pick["sent_id"]] |= pick["picked"]
    expected = {
        (
            row["sent_id"],
            row["doc_id"],
            row["doc_id"] % 5 == 0,
            labels.get(row["sent_id"]),
        )
        for row in sample.table("live_sentences")
        if row["sentence"] is not None
    }
    scored = collect_rows(
        learned.learn_sentence_picker(spark, sample.folder, str(tmp_path / "model"))
    )
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(0 <= row[4] <= 1 for row in scored)
    positive_scores, negative_scores = (
        np.array([row[4] for row in scored if row[2:4] == (True, label)])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.72

    held_out = {row[0] for row in scored if row[2]}
    picks = [
        {**row, "picked": True} if row["sent_id"] in held_out else row
        for row in sample.table("sentence_picks")
    ]
    rerun_df = learned.learn_sentence_picker(
        spark,
        copy_corpus_with_table(
            sample.folder, tmp_path / "copy", "sentence_picks", picks
        ),
    )
    assert_same_rows(
        rerun_df.select("sent_id", "score"),
        [(row[0], row[4]) for row in scored],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("verdict", [True, False])
def test_sentence_picker_with_single_class_labels(spark, model, tmp_path, verdict):
    picks = [{**pick, "picked": verdict} for pick in model.table("sentence_picks")]
    scored = learned.learn_sentence_picker(
        spark,
        copy_corpus_with_table(
            model.folder, tmp_path / "copy", "sentence_picks", picks
        ),
    )
    assert collect_rows(scored.select("score").distinct()) == [(float(verdict),)]


def test_rating_predictor_beats_mean_baseline_on_held_out_pairs(
    spark, sample, tmp_path
):
    predictions = collect_rows(learned.learn_rating_predictor(spark, sample.folder))
    assert sorted(row[0] for row in predictions) == sorted(
        {row["pair_id"] for row in sample.table("summary_pairs")}
    )
    assert all(
        1 <= prediction <= 5 and held_out == (pair_id % 5 == 0)
        for pair_id, held_out, _, prediction in predictions
    )
    training, test = (
        np.array([row[2:] for row in predictions if row[1] == is_held_out and row[2]])
        for is_held_out in (False, True)
    )
    assert np.linalg.norm(test[:, 0] - test[:, 1]) <= 0.9 * np.linalg.norm(
        test[:, 0] - training[:, 0].mean()
    )

    altered_ratings = [
        {**row, "score": 1} if row["pair_id"] % 5 == 0 else row
        for row in sample.table("summary_ratings")
    ]
    folder = copy_corpus_with_table(
        sample.folder, tmp_path / "copy", "summary_ratings", altered_ratings
    )
    rerun_df = learned.learn_rating_predictor(spark, folder)
    assert_same_rows(
        rerun_df.select("pair_id", "predicted_rating"),
        [(row[0], row[3]) for row in predictions],
        tolerance=1e-6,
    )


def test_topics_are_coherent_and_digests_are_representative(spark, sample):
    summaries = {
        row["doc_id"]: document.summary() for row, document in sample.summarized
    }
    vectors = dict(zip(*sample.article_vectors))
    actual = collect_rows(learned.learn_topic_digests(spark, sample.folder))
    assert sorted(row[0] for row in actual) == sorted(summaries)

    def get_similarity_sum_and_pair_count(rows):
        vector_sum = sum(vectors[row[0]] for row in rows)
        return np.array(
            [vector_sum @ vector_sum - len(rows), len(rows) * (len(rows) - 1)]
        )

    topics = [
        members
        for topic in range(12)
        if (members := [row for row in actual if row[1] == topic])
    ]
    assert sum(map(len, topics)) == len(actual)
    within_topic = sum(map(get_similarity_sum_and_pair_count, topics))
    overall = get_similarity_sum_and_pair_count(actual)
    assert within_topic[0] / within_topic[1] >= 3 * overall[0] / overall[1]
    for members in topics:
        vector_sum = sum(vectors[row[0]] for row in members)
        representative_id = min(
            members, key=lambda row: (-round_score(row[2]), row[0])
        )[0]
        for doc_id, _, similarity, digest in members:
            assert similarity == pytest.approx(
                vectors[doc_id] @ vector_sum / np.linalg.norm(vector_sum), abs=1e-9
            )
            assert digest == (
                summaries[doc_id] if doc_id == representative_id else None
            )


def test_identical_documents_share_a_topic(spark, analyzer):
    topics = assign_topics(
        articles(spark, *["Oil fell. Oil rose."] * 3, "Too short."), analyzer, 12
    )
    assert_same_rows(topics.groupBy("topic").count().drop("topic"), [(3,)])


def test_topics_do_not_depend_on_partitioning(spark, corpus_dir, configure):
    corpus = Corpus(spark, corpus_dir)
    baseline = collect_rows(assign_topics(corpus.articles(), corpus.analyzer, 5))
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(assign_topics(corpus.articles(), corpus.analyzer, 5), baseline)


def test_word_vectors_make_synonyms_nearest_neighbors(spark):
    corpus = Corpus(spark, get_sample_folder("sf0.1"))
    headwords = {
        row["word"]: row["headword"] for row in read_table(corpus.folder, "thesaurus")
    }
    vectors = defaultdict(lambda: np.zeros(64))
    for word, dimension, weight in collect_rows(
        learn_word_vectors(corpus.table("feature_articles"), corpus.analyzer)
    ):
        vectors[word][dimension] = weight
    known_words = [word for word in headwords if word in vectors]
    matrix = np.array([vectors[word] for word in known_words])
    nearest = np.argmax(matrix @ matrix.T - np.eye(len(known_words)), axis=1)
    assert np.count_nonzero(matrix, axis=1).mean() > 16
    assert (
        np.mean(
            [
                headwords[word] == headwords[known_words[neighbor]]
                for word, neighbor in zip(known_words, nearest)
            ]
        )
        > 0.6
    )


def test_word_vectors_link_paraphrases(spark, analyzer):
    contexts = [
        "fast car engine.",
        "fast automobile engine.",
        "lazy cats purr.",
        "cold rain falls.",
        "warm bread bakes.",
    ]
    vectors = learn_word_vectors(articles(spark, *[" ".join(contexts)] * 3), analyzer)
    article_df = articles(spark, "Cats. Rain. Bread. The car. The automobile.")
    assert summarize(article_df, analyzer).first().scores == [0.15] * 5
    assert [
        node.sent_pos
        for node in summarize_with_embeddings(article_df, vectors, analyzer)
        .first()
        .ranking
    ] == [3, 4, 0, 1, 2]


def test_word_vector_headline_recall_is_comparable_to_baseline(spark, sample):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(learned.summarize_by_word_vectors(spark, sample.folder))
    }
    sizes = {
        row["doc_id"]: (len(document.nodes), document.size)
        for row, document in sample.summarized
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == sizes
    baseline = sum(
        recall(document.summary(), row["headline"]) or 0
        for row, document in sample.summarized
    )
    assert (
        sum(
            recall(actual[row["doc_id"]][2], row["headline"]) or 0
            for row, _ in sample.summarized
        )
        >= 0.95 * baseline
    )


def test_boundaries_are_learned_for_unknown_abbreviations(spark):
    rng = random.Random(1)
    vocabulary = (
        "oil water price market fell rose bank road farm city week plan".split()
    )

    def generate_sentence():
        words = rng.choices(vocabulary, k=6)
        if rng.random() < 0.2:
            words.insert(
                3,
                rng.choice(
                    ["Zmr. Abo", "Zmr. Ilo", "q.v.", "blk.", "subdivisn.", "plan. 7"]
                ),
            )
        return f"{rng.choice([*vocabulary, 'abo']).title()} {' '.join(words)}{rng.choice('....!?')}"

    texts = [[generate_sentence() for _ in range(10)] for _ in range(120)]
    corpus = articles(spark, *map(" ".join, texts))
    actual = split_with_model(
        corpus.filter("doc_id >= 100"), learn_boundaries(corpus.filter("doc_id < 100"))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *entry)
            for doc_id in range(100, 120)
            for entry in enumerate(texts[doc_id])
        ],
    )


def test_learned_boundaries_agree_with_the_abbreviation_list(spark, sample):
    sentences = learned.learn_sentence_boundaries(spark, sample.folder)
    assert_keeps_all_text(sentences, sample.table("articles"))
    actual, expected = (
        {(row[0], row[2]) for row in rows}
        for rows in (collect_rows(sentences), sample.split_news_sentences())
    )
    assert len(actual & expected) >= 0.95 * len(expected)
    assert sum(
        sentence.endswith((" Dr.", " Mrs.", " Prof.", " e.g."))
        for _, sentence in actual
    ) <= 0.001 * len(actual)


def test_sentence_final_words_are_not_misclassified_as_abbreviations(spark, sample):
    model = learn_boundaries(Corpus(spark, sample.folder).articles())
    abbreviations = {row.word for row in model.abbreviations.collect()}
    assert not abbreviations & {"waited", "slept", "day", "me"}
    assert abbreviations >= {"dept", "p.m", "mrs"}


def test_splitter_scores(spark, sample):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in sample.table("feature_articles") + sample.table("articles")
    }
    splitters = {
        "basic": split_plain,
        "news": lambda text: split_news(text, sample.abbreviations),
    }
    expected_counts = defaultdict(lambda: np.zeros(4, int))
    for annotation in sample.table("boundary_marks"):
        text, offset, label = (
            texts.get(annotation["doc_id"], ""),
            annotation["char_pos"],
            annotation["ends_sentence"],
        )
        if label is None or not 0 <= offset < len(text) or text[offset] not in ".!?":
            continue
        for name, split in splitters.items():
            suffixes = [
                sentence[match.end() :]
                for sentence in split(text)
                for match in re.finditer("[.!?]", sentence)
            ]
            predicted = not any(
                map(str.isalnum, suffixes[len(re.findall("[.!?]", text[:offset]))])
            )
            expected_counts[name, annotation["kind"]] += (
                1,
                label,
                label and not predicted,
                predicted and not label,
            )
    actual = collect_rows(learned.score_sentence_splitters(spark, sample.folder))
    expected = [
        (*key, *counts.tolist(), float(1 - counts[2:].sum() / counts[0]))
        for key, counts in expected_counts.items()
    ]
    assert_same_rows([row for row in actual if row[0] in splitters], expected)
    assert len(actual) == 2 * len(expected)

    def compute_accuracy(splitter, exclude_kinds=()):
        weights = [
            row[2] * (row[0] == splitter and row[1] not in exclude_kinds)
            for row in actual
        ]
        return np.average([row[6] for row in actual], weights=weights)

    # Fixed rules cannot detect publisher-specific abbreviations, and the labels on "odd" rows are arbitrary.
    assert compute_accuracy("grammar", exclude_kinds=("unlisted", "odd")) > 0.97
    assert (
        compute_accuracy("grammar")
        > compute_accuracy("learned")
        > compute_accuracy("news")
        > compute_accuracy("basic")
    )
