"""Task-local word shingling: hashing, bottom-k sketches, and near-duplicate matching within a tile of texts."""

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import xxhash

from gistmill.functions.batches import IndexGroups, row_offsets, parent_row_indexes

# Odd constants of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` word hashes, or an empty array if there are too few."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for shift in range(1, width):
        windows *= _STEP
        windows += hashes[shift : shift + n_windows]
    return (windows ^ (windows >> np.uint64(31))) * _SCRAMBLE


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two texts are near duplicates if the
    Jaccard similarity of their sets is at least ``min_percent`` percent. The sketch prefilter misses such a pair with
    probability at most ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-8

    def min_shared(self) -> int:
        """Return how many values of the union's sketch must be in both sets.

        A pair at the similarity threshold shares fewer with probability at most ``miss_probability``.
        """
        size = self.sketch_size
        threshold = self.min_percent / 100
        cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(1, sum(probability <= self.miss_probability for probability in cdf))

    def hashed_set(self, text: str) -> np.ndarray:
        """Return a text's distinct shingle hashes in ascending order. The first ``sketch_size`` form its sketch."""
        words = text.encode().lower().split()
        sorted_hashes = np.sort(
            window_hashes(word_hashes(words), min(self.shingle_words, len(words))).view(
                np.int64
            )
        )
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def full_set(self, text: str) -> set[bytes]:
        """Return a text's set of unhashed shingles."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def describe(self, text: str) -> tuple[int, bytes, np.ndarray]:
        """Return the size, 128-bit fingerprint and sketch of a text's shingle set."""
        hashes = self.hashed_set(text)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            hashes[: self.sketch_size].copy(),
        )


class SketchIndex:
    """Inverted index over the sketches of a tile's texts."""

    def __init__(self, texts: list[str], rule: NearDuplicateRule):
        hashed_sets = [rule.hashed_set(text) for text in texts]
        self._rule = rule
        self._min_shared = rule.min_shared()
        self._set_sizes = np.array([len(hashes) for hashes in hashed_sets])
        self._sizes = np.minimum(self._set_sizes, rule.sketch_size)
        self._starts, self._owner = row_offsets(self._sizes), parent_row_indexes(
            self._sizes
        )
        sketch_values = np.concatenate(
            [hashes[: rule.sketch_size] for hashes in hashed_sets]
        )
        self._list_numbers = np.unique(sketch_values, return_inverse=True)[1]
        self._lists = IndexGroups(self._list_numbers)

    def candidates(self, text_idx: int, mask: np.ndarray) -> np.ndarray:
        """Return the indexes of texts in ``mask`` that pass the size and union-sketch filters against ``text_idx``."""
        min_sizes, max_sizes = (
            op(self._set_sizes, self._set_sizes[text_idx])
            for op in (np.minimum, np.maximum)
        )
        mask = mask & (100 * min_sizes >= self._rule.min_percent * max_sizes)
        postings, lengths = self._lists.members(
            self._list_numbers[self._starts[text_idx] : self._starts[text_idx + 1]]
        )
        selected = np.flatnonzero(mask[self._owner[postings]])
        selected = selected[np.argsort(postings[selected])]
        postings = postings[selected]
        query_ranks = parent_row_indexes(lengths)[selected]
        candidate_ids = self._owner[postings]
        overlaps = np.bincount(candidate_ids, minlength=len(mask))
        # A shared value's rank in the union is the sum of its ranks in both sketches, minus earlier shared values.
        n_shared_before = (
            np.arange(len(postings)) - row_offsets(overlaps)[candidate_ids]
        )
        in_union_sketch = (
            query_ranks + postings - self._starts[candidate_ids] - n_shared_before
            < self._rule.sketch_size
        )
        n_shared = np.bincount(candidate_ids[in_union_sketch], minlength=len(mask))
        union_sizes = self._sizes + self._sizes[text_idx] - overlaps
        return np.flatnonzero(
            (n_shared >= self._min_shared)
            | (100 * n_shared >= self._rule.min_percent * union_sizes)
        )


def merge_linked(
    texts: list[str],
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rule: NearDuplicateRule,
):
    """Return a copy of the group ``labels``, merged wherever a ``left`` text is a near duplicate of a ``right`` one.

    Texts that already share a label are not compared.
    """
    index = SketchIndex(texts, rule)
    labels = labels.copy()
    right = right.copy()
    vocabulary: dict[bytes, int] = {}

    @cache
    def get_shingle_ids(text_idx: int) -> np.ndarray:
        return np.array(
            [
                vocabulary.setdefault(shingle, len(vocabulary))
                for shingle in rule.full_set(texts[text_idx])
            ]
        )

    for text_idx in np.flatnonzero(left).tolist():
        right[text_idx] = False
        mask = right & (labels != labels[text_idx])
        if not mask.any() or not len(candidate_ids := index.candidates(text_idx, mask)):
            continue
        query_set, candidate_sets = get_shingle_ids(text_idx), [
            get_shingle_ids(idx) for idx in candidate_ids.tolist()
        ]
        in_query = np.zeros(len(vocabulary), bool)
        in_query[query_set] = True
        sizes = np.array([len(candidate_set) for candidate_set in candidate_sets])
        n_shared = np.add.reduceat(
            in_query[np.concatenate(candidate_sets)],
            row_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        matches = candidate_ids[
            100 * n_shared >= rule.min_percent * (len(query_set) + sizes - n_shared)
        ]
        labels_to_merge = np.append(labels[matches], labels[text_idx])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
