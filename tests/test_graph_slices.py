"""Tests that Python workers rank graphs in slices, so peak memory does not scale with batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from gistmill.functions.batches import MAX_SLICE_ELEMENTS, to_list_array
from gistmill.operators import graphs


def test_ranking_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    captured_funcs = []
    original_wrapper = graphs.batch_function
    monkeypatch.setattr(
        graphs,
        "batch_function",
        lambda func, return_type: captured_funcs.append(func)
        or original_wrapper(func, return_type),
    )
    graphs.rank_packed(
        graphs.pack_edges(
            spark.createDataFrame([], "doc_id long, src long, dst long, weight double")
        )
    )
    edges = np.arange(300)
    single_graph = [
        to_list_array(values, [len(edges)])
        for values in (edges % 20, edges % 17, edges / 300)
    ]
    expected_ranks = captured_funcs[0](*single_graph)

    def measure_peak_bytes(n_edges):
        n_graphs = n_edges // len(edges)
        columns = [pa.concat_arrays([column] * n_graphs) for column in single_graph]
        tracemalloc.start()
        try:
            assert captured_funcs[0](*columns).equals(
                pa.concat_arrays([expected_ranks] * n_graphs)
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(10 * MAX_SLICE_ELEMENTS) < 1.5 * measure_peak_bytes(
        2 * MAX_SLICE_ELEMENTS
    )
