"""Brute-force Python reference implementations, using loops and dense matrices, for results SQL cannot express."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np

from tests.support import read_table

csv.field_size_limit(2**30)


def round_score(score):
    return round(float(score) + 1e-12, 9)


def words(text):
    return re.findall(r"[a-z0-9_]+", (text or "").lower())


def split_plain(text):
    sentences = (
        sentence.strip(" \t")
        for sentence in re.split(r"[\r\n]|(?<=[.!?])[ \t]", (text or "").lower())
    )
    return [sentence for sentence in sentences if sentence]


def split_news(text, abbreviations):
    sentences = []
    for line in re.split(r"[\r\n]", text or ""):
        start = 0
        for terminator in re.finditer(r'[.!?]["”’)]*', line):
            token_start = terminator.start()
            while token_start and re.match(r"[A-Za-z.]", line[token_start - 1]):
                token_start -= 1
            is_abbreviation = (
                line[token_start : terminator.start() + 1].lower() in abbreviations
            )
            if not is_abbreviation and re.match(
                r"[ \t]|[A-Z][a-z]", line[terminator.end() : terminator.end() + 2]
            ):
                sentences.append(line[start : terminator.end()])
                start = terminator.end()
        sentences.append(line[start:])
    return [sentence.strip(" \t") for sentence in sentences if sentence.strip(" \t")]


def recall(summary, headline):
    def tokenize(text):
        tokens = re.split(r"[^a-z0-9_]+", text.lower())
        while text and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    headline_tokens = [] if headline is None else tokenize(headline)
    return (
        len(set(headline_tokens) & set(tokenize(summary))) / len(headline_tokens)
        if headline_tokens
        else None
    )


def lcs_length(left, right):
    right, row = np.array(right, dtype=object), np.zeros(len(right) + 1, dtype=int)
    for word in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == word)))
    return int(row[-1])


def parse_csv(content):
    """Return the header type and the data records, each as (headline, title, text) or None if rejected."""
    text = content.removeprefix("\ufeff").replace("\r\n", "\n")
    records = [
        record for record in csv.reader(io.StringIO(text, newline="\n")) if record
    ]
    if not records:
        return "none", []
    expected = ["headline", "title", "text"]
    header = [name.lower() for name in records[0]]
    header_type = (
        "standard"
        if header == expected
        else "reordered" if sorted(header) == sorted(expected) else "unknown"
    )
    indices = (
        [header.index(name) for name in expected]
        if header_type == "reordered"
        else range(3)
    )
    return header_type, [
        tuple(record[i] or None for i in indices) if len(record) == 3 else None
        for record in records[1:]
    ]


def build_tfidf_matrix(term_counts, n_texts):
    """Build a TF-IDF matrix with one row per Counter in ``term_counts``."""
    doc_freq = Counter(word for counts in term_counts for word in counts)
    vocabulary = {word: i for i, word in enumerate(doc_freq)}
    matrix = np.zeros((len(term_counts), len(vocabulary)))
    for row, counts in enumerate(term_counts):
        for word, tf in counts.items():
            matrix[row, vocabulary[word]] = tf * math.log(
                (n_texts + 2) / (doc_freq[word] + 1)
            )
    return matrix


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_transition_matrix(weights):
    row_sums = weights.sum(axis=1, keepdims=True)
    return weights / np.where(row_sums > 0, row_sums, 1)


class Document:
    """A list of sentences with its full similarity matrix."""

    def __init__(self, sentences, stop_words, updates=11, reset_prob=0.15):
        term_counts = [
            Counter(word for word in words(sentence) if word not in stop_words)
            for sentence in sentences
        ]
        self.sentences = sentences
        self.nodes = [position for position, counts in enumerate(term_counts) if counts]
        self.weights = build_tfidf_matrix(
            [counts for counts in term_counts if counts], len(sentences)
        )
        self.cosines = np.minimum(
            normalize_rows(self.weights) @ normalize_rows(self.weights).T, 1
        )
        np.fill_diagonal(self.cosines, 0)
        ranks = np.ones(len(self.nodes)) / max(len(self.nodes), 1)
        transitions = build_transition_matrix(self.cosines)
        for _ in range(updates):
            ranks = reset_prob + (1 - reset_prob) * ranks @ transitions
        self.ranks = dict(zip(self.nodes, ranks.tolist()))
        self.best_first = sorted(
            self.nodes, key=lambda node: (-round_score(self.ranks[node]), node)
        )
        self.size = math.ceil(len(self.nodes) / 2) + 1
        self.chosen = sorted(self.best_first[: self.size])

    def similarity(self, left, right):
        return self.cosines[self.nodes.index(left), self.nodes.index(right)]

    def summary(self, positions=None, separator=". "):
        return separator.join(
            self.sentences[position] for position in sorted(positions or self.chosen)
        )


class ReferenceModel:
    """An in-memory corpus. Methods named after a query yield that query's expected rows."""

    def __init__(self, folder):
        self.folder = folder
        self.stop_words = {
            row["word"] for row in self.table("stop_words") if row["lang"] == "en"
        }
        self.abbreviations = {
            row["abbreviation"] for row in self.table("abbreviations")
        }

    def table(self, name):
        return read_table(self.folder, name)

    def terms(self, text):
        return [word for word in words(text) if word not in self.stop_words]

    def document(self, text):
        return Document(split_plain(text), self.stop_words)

    @cached_property
    def summarized(self):
        articles = ((row, self.document(row["text"])) for row in self.table("articles"))
        return [
            (row, document) for row, document in articles if len(document.nodes) >= 2
        ]

    @cached_property
    def article_vectors(self):
        """The ids and L2-normalized TF-IDF vectors of articles with at least one term, using corpus-wide IDF."""
        articles = self.table("articles")
        term_counts = {
            row["doc_id"]: Counter(terms)
            for row in articles
            if (terms := self.terms(row["text"]))
        }
        return list(term_counts), normalize_rows(
            build_tfidf_matrix(list(term_counts.values()), len(articles))
        )

    def read_article_csv(self):
        for upload in self.table("article_files"):
            for record_no, fields in enumerate(parse_csv(upload["content"])[1], 1):
                if fields:
                    yield upload["file_id"], record_no, *fields

    def rejected_records(self):
        for upload in self.table("article_files"):
            for record_no, fields in enumerate(parse_csv(upload["content"])[1], 1):
                if not fields:
                    yield upload["file_id"], record_no

    def audit_article_csv(self):
        for upload in self.table("article_files"):
            header_type, records = parse_csv(upload["content"])
            accepted = [fields for fields in records if fields]
            n_null_text = sum(text is None for _, _, text in accepted)
            n_duplicates = len(accepted) - len(set(accepted))
            yield upload["file_id"], header_type, len(records), len(records) - len(
                accepted
            ), n_null_text, n_duplicates

    def csv_summaries(self):
        for file_id, record_no, headline, _, text in self.read_article_csv():
            if len((document := self.document(text)).nodes) >= 2:
                yield file_id, record_no, document.summary(), headline, recall(
                    document.summary(), headline
                )

    def stream_csv_summaries(self):
        for file_id, record_no, summary, _, score in self.csv_summaries():
            yield file_id, record_no, summary, score

    def split_news_sentences(self):
        for row in self.table("articles"):
            for position, sentence in enumerate(
                split_news(row["text"], self.abbreviations)
            ):
                yield row["doc_id"], position, sentence

    def summarize_news_text(self):
        for row in self.table("articles"):
            document = Document(
                split_news(row["text"], self.abbreviations), self.stop_words
            )
            if len(document.nodes) >= 2:
                yield row["doc_id"], len(document.sentences), document.summary(
                    separator=" "
                )

    def summarize_word_budget(self):
        for row, document in self.summarized:
            selected, n_words = [], 0
            for node in document.best_first:
                if n_words + (length := len(words(document.sentences[node]))) <= 60:
                    selected.append(node)
                    n_words += length
            yield row["doc_id"], len(selected), n_words, (
                document.summary(selected) if selected else None
            )

    def summarize_without_repeats(self):
        for row, document in self.summarized:
            selected, n_skipped = [], 0
            for node in document.best_first:
                if len(selected) == document.size:
                    break
                if any(
                    round_score(document.similarity(node, other)) >= 0.5
                    for other in selected
                ):
                    n_skipped += 1
                else:
                    selected.append(node)
            yield row["doc_id"], len(selected), n_skipped, document.summary(selected)

    def summarize_repeatedly(self):
        for row, document in self.summarized:
            n_passes = 1
            while len(document.chosen) > 3:
                document = Document(
                    [document.sentences[position] for position in document.chosen],
                    self.stop_words,
                )
                n_passes += 1
            yield row["doc_id"], n_passes, document.summary()

    def greedy_headline_cover(self):
        for row, document in self.summarized:
            headline_terms = set(self.terms(row["headline"]))
            uncovered, selected = set(headline_terms), []
            while len(selected) < document.size:
                gains = [
                    len(uncovered & set(words(sentence)))
                    for sentence in document.sentences
                ]
                if not max(gains):
                    break
                selected.append(gains.index(max(gains)))
                uncovered -= set(words(document.sentences[selected[-1]]))
            yield row["doc_id"], len(headline_terms), selected, len(
                headline_terms - uncovered
            ), len(headline_terms & set(words(document.summary())))

    def latent_sentence_scores(self):
        for row, document in self.summarized:
            _, singular_values, singular_vectors = np.linalg.svd(
                document.weights, full_matrices=False
            )
            topics = singular_vectors[singular_values >= 0.499999 * singular_values[0]]
            for node, score in zip(
                document.nodes,
                np.linalg.norm(document.weights @ topics.T, axis=1).tolist(),
            ):
                yield row["doc_id"], node, len(topics), score if score >= 1e-4 else 0.0

    def subsequence_overlap_scores(self):
        for pair_id, row in {
            row["pair_id"]: row for row in self.table("summary_pairs")
        }.items():
            predicted = words(row["predicted_summary"])
            reference = words(row["true_summary"])
            lcs_len = lcs_length(predicted, reference)
            denominators = (
                len(predicted),
                len(reference),
                (len(predicted) + len(reference)) / 2,
            )
            yield pair_id, lcs_len, *(
                lcs_len / denominator if denominator else None
                for denominator in denominators
            )

    def copied_fragments(self):
        texts = {
            row["doc_id"]: f" {' '.join(words(row['text']))} "
            for row in self.table("articles")
        }
        pairs = {
            row["pair_id"]: row
            for row in self.table("summary_pairs")
            if row["doc_id"] in texts
        }
        for pair_id, row in pairs.items():
            for side in ("predicted", "true"):
                tokens, start, lengths = words(row[f"{side}_summary"]), 0, []
                while start < len(tokens):
                    end = start
                    while (
                        end < len(tokens)
                        and f" {' '.join(tokens[start : end + 1])} "
                        in texts[row["doc_id"]]
                    ):
                        end += 1
                    lengths += [end - start] if end > start else []
                    start = max(end, start + 1)
                coverage_and_density = [
                    sum(n**power for n in lengths) / len(tokens) if tokens else None
                    for power in (1, 2)
                ]
                yield pair_id, side, len(tokens), len(lengths), max(
                    lengths, default=0
                ), *coverage_and_density

    def converged_edge_ranks(self):
        graphs = defaultdict(list)
        for doc_id, source, target, similarity in (
            row.values() for row in self.table("sentence_edges")
        ):
            if source is not None and target is not None:
                graphs[doc_id].append(
                    (
                        source,
                        target,
                        similarity if similarity and 0 < similarity < math.inf else 0,
                    )
                )
        for doc_id, edges in graphs.items():
            index = {
                node: i
                for i, node in enumerate(
                    {endpoint for edge in edges for endpoint in edge[:2]}
                )
            }
            weights = np.zeros((len(index), len(index)))
            for source, target, weight in edges:
                weights[index[source], index[target]] += weight
            ranks = np.linalg.solve(
                np.eye(len(index)) - 0.85 * build_transition_matrix(weights).T,
                np.full(len(index), 0.15),
            )
            for node, rank in zip(index, ranks.tolist()):
                yield doc_id, node, rank
