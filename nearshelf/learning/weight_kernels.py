"""NumPy kernels for ``neighbor_weights``, run on the executors."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from nearshelf.learning.kernels import ridge_weights_from_gram
from nearshelf.operators.pair_kernels import sort_by_group
from nearshelf.operators.parcels import (
    Batches,
    Kernel,
    factorize,
    is_run_start,
    encode_pair_keys,
    concat_ranges,
    get_run_slices,
    get_batch_slices,
    deserialize_parcels,
)

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of an item's raters loaded into a dense matrix at once.
_MATRIX_ROWS = 4096


def _normal_equations(
    ratings: pa.Table, neighbor_lists: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index, Gram matrix and common-rater counts of each list whose item shares a rater with a neighbour.

    In the Gram matrix, variable 0 is the item itself and the neighbours follow in list order.
    """
    item_ids, item_codes = factorize(ratings["item_id"])
    values = ratings["value"].to_numpy()
    user_codes = ratings["opens"].to_numpy().cumsum(dtype=np.int32)
    rating_keys = encode_pair_keys(user_codes, item_codes)
    order = np.argsort(rating_keys, kind="stable")
    rating_keys = rating_keys[order]
    sizes = pc.list_value_length(neighbor_lists["neighbor_id"]).to_numpy()
    starts = sizes.cumsum() - sizes
    neighbor_codes = (
        pc.index_in(pc.list_flatten(neighbor_lists["neighbor_id"]), pa.array(item_ids))
        .fill_null(len(item_ids))
        .to_numpy()
    )
    row_to_list = (
        pc.index_in(pa.array(item_ids), neighbor_lists["item_id"])
        .fill_null(-1)
        .to_numpy()[item_codes]
    )
    target_rows = np.flatnonzero(row_to_list >= 0)

    matches = [np.empty((3, 0), np.int32)]
    for chunk in get_batch_slices(sizes[row_to_list[target_rows]]):
        chunk_lists = row_to_list[target_rows[chunk]]
        targets = np.repeat(target_rows[chunk], sizes[chunk_lists])
        edges = concat_ranges(starts[chunk_lists], sizes[chunk_lists])
        lookup_keys = encode_pair_keys(user_codes[targets], neighbor_codes[edges])
        search_start = np.searchsorted(user_codes, user_codes[target_rows[chunk.start]])
        search_stop = np.searchsorted(
            user_codes, user_codes[target_rows[chunk.stop - 1]], "right"
        )
        positions = search_start + np.searchsorted(
            rating_keys[search_start : search_stop - 1], lookup_keys
        )
        is_match = rating_keys[positions] == lookup_keys
        matches.append(
            np.stack(
                [targets[is_match], edges[is_match], order[positions[is_match]]],
                dtype=np.int32,
            )
        )
    matches = np.concatenate(matches, axis=1)
    targets, edges, inputs = matches[
        :, np.argsort(row_to_list[matches[0]], kind="stable")
    ]

    list_indices = row_to_list[targets]
    sample_ids = is_run_start(targets).cumsum()
    for run in get_run_slices(list_indices):
        list_idx = list_indices[run.start]
        width = sizes[list_idx] + 1
        variables = edges[run] - starts[list_idx] + 1
        block_ids, rows = np.divmod(
            sample_ids[run] - sample_ids[run.start], _MATRIX_ROWS
        )
        gram = np.zeros((width, width))
        for block in get_run_slices(block_ids):
            matrix = np.zeros((rows[block.stop - 1] + 1, width))
            matrix[rows[block], 0] = values[targets[run][block]]
            matrix[rows[block], variables[block]] = values[inputs[run][block]]
            gram += matrix.T @ matrix
        yield list_idx, gram, np.bincount(variables - 1)


def fit_lists(penalty: float) -> Kernel:
    """Build a kernel that returns each edge's ridge weight and common-rater count.

    Each shard must contain all raters of its items.
    """

    def fit_shard(batches: Batches) -> Batches:
        ratings, neighbor_lists = deserialize_parcels(batches, "groups", "lists")
        if not neighbor_lists:
            return
        sizes = pc.list_value_length(neighbor_lists["neighbor_id"]).to_numpy()
        starts = sizes.cumsum() - sizes
        weights = np.zeros(sizes.sum())
        common_raters = np.zeros(sizes.sum(), np.int64)
        for list_idx, gram, rater_counts in (
            _normal_equations(ratings, neighbor_lists) if ratings else ()
        ):
            edges = slice(starts[list_idx], starts[list_idx] + len(rater_counts))
            variables = slice(len(rater_counts) + 1)
            weights[edges], common_raters[edges] = (
                ridge_weights_from_gram(gram[variables, variables], penalty),
                rater_counts,
            )
        endpoints = [
            np.repeat(neighbor_lists["item_id"].to_numpy(), sizes),
            pc.list_flatten(neighbor_lists["neighbor_id"]),
        ]
        table = pa.table(
            [*endpoints, weights, common_raters],
            ["item_id", "neighbor_id", "weight", "common_raters"],
        )
        yield from table.combine_chunks().to_batches(2**16)

    return fit_shard


def partial_products(neighbor_lists: Broadcast) -> Kernel:
    """Build a kernel that emits partial Gram matrix entries for the broadcast lists from one partition's users."""

    def compute_partials(batches: Batches) -> Batches:
        if not (ratings := sort_by_group(batches)):
            return
        for list_idx, gram, rater_counts in _normal_equations(
            ratings, neighbor_lists.value
        ):
            mask = np.triu(gram != 0)
            mask[0] = np.isin(np.arange(len(gram)), np.flatnonzero(rater_counts) + 1)
            rows, columns = (axis.astype(np.int32) for axis in mask.nonzero())
            item_ids = np.full(
                len(rows), neighbor_lists.value["item_id"][list_idx].as_py()
            )
            entries = [
                item_ids,
                rows,
                columns,
                gram[mask],
                rater_counts.take(columns - 1, mode="clip") * (rows == 0),
            ]
            yield pa.record_batch(
                entries, ["item_id", "row", "column", "total", "samples"]
            )

    return compute_partials
