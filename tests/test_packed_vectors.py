"""Tests that the packed vectors shuffled by the related-document search are compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from gistmill.functions import packed_vectors
from gistmill.functions.packed_vectors import IdfRuns, SparseVectors, pack, unpack
from gistmill.operators import related, skew
from tests.support import articles, assert_same_rows


def test_packing_is_compact_and_lossless():
    terms = [[1, 64, 9000, 2**40], [7], list(range(3, 5000, 50))]
    counts = [[1, 300, 2, 1], [1], [1, 2] * 50]
    gaps, repeats = pack(pa.array(terms), pa.array(counts)).flatten()
    packed_table = pa.table({"gaps": gaps, "repeats": repeats, "norm": [2.0] * 3})
    vectors = unpack(packed_table, IdfRuns(np.array([1, 64]), np.array([1.0, 3.0])))
    assert vectors.sizes.tolist() == [4, 1, 100]
    assert np.array_equal(vectors.term, np.concatenate(terms))
    assert np.array_equal(
        vectors.weight, np.concatenate(counts) * np.where(vectors.term < 64, 0.5, 1.5)
    )
    assert len(gaps[2].as_py() + repeats[2].as_py()) <= 2 * len(terms[2])


def test_dot_products_over_common_and_rare_terms(monkeypatch):
    monkeypatch.setattr(packed_vectors, "_DENSE_COLUMNS", 16)
    monkeypatch.setattr(packed_vectors, "_CELLS_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 400)) * (rng.random((300, 400)) < 1 / np.arange(1, 401))
    expected = matrix @ matrix.T * (1 - np.eye(300))
    vectors = SparseVectors(
        np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )
    assert np.allclose(vectors.dot_products(), expected, rtol=0, atol=1e-12)


def test_widened_blocks_and_a_vocabulary_too_large_to_broadcast(
    spark, analyzer, configure, monkeypatch
):
    monkeypatch.setattr(related, "BLOCK_SIZE", 2)
    monkeypatch.setattr(related, "DOCUMENTS_PER_WIDENING", 100)
    configure({skew.BROADCAST_BYTE_LIMIT: 200})
    texts = [
        f"news pair{doc_id // 2} pair{doc_id // 2} own{doc_id}" for doc_id in range(400)
    ]
    common_idf_sq, pair_idf_sq, unique_idf_sq = np.log(402 / np.array([401, 3, 2])) ** 2
    cosine = float(
        (common_idf_sq + 4 * pair_idf_sq)
        / (common_idf_sq + 4 * pair_idf_sq + unique_idf_sq)
    )
    actual = related.find_related_documents(articles(spark, *texts), analyzer, 3, 0.3)
    assert_same_rows(actual, [(doc_id, doc_id ^ 1, cosine) for doc_id in range(400)])


@pytest.mark.parametrize("texts", [[], [None, "Oil fell.", "The"]])
def test_corpus_without_shared_terms_has_no_related_documents(spark, analyzer, texts):
    assert (
        related.find_related_documents(
            articles(spark, *texts), analyzer, 3, 0.3
        ).collect()
        == []
    )
