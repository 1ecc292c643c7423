"""Tests for selecting the initial probe cells of a vector search query."""

from unittest import mock

import numpy as np
import pyarrow as pa

from nearshelf.learning import search_kernels


def test_cells_are_ranked_only_when_query_depth_exceeds_head_cell_size():
    cells = {
        "cell": np.array([search_kernels.HEAD, 0, 12]),
        "points": np.array([20, 30, 30]),
        "longest": np.array([3.0, 1.0, 1.0]),
        "direction": np.array([[1.0, 0.0], [1.0, 0.0], [0.0, 1.0]]),
    }
    vectors = pa.array([[0.0, 1.0]] * 100)
    depths = pa.array([20] * 99 + [21])
    bypass_arrow_udf = mock.patch.object(
        search_kernels.F, "arrow_udf", lambda return_type: lambda func: func
    )
    with bypass_arrow_udf, mock.patch.object(
        np, "argsort", wraps=np.argsort
    ) as argsort_spy:
        probe_cells = search_kernels.select_probe_cells(
            vectors, depths, mock.Mock(value=cells)
        )
    assert probe_cells.to_pylist() == [[search_kernels.HEAD]] * 99 + [
        [search_kernels.HEAD, 12]
    ]
    assert len(argsort_spy.call_args.args[0]) == 1
