"""NumPy kernels that traverse item edges to find new candidate items for each owner in a shard."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from nearshelf.operators.parcels import (
    Arrays,
    Batches,
    Kernel,
    factorize,
    highest,
    top_k_indices,
    expand_seeds,
    is_run_start,
    encode_pair_keys,
    round_like_spark,
    deserialize_parcels,
)

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes the edges (seed columns plus ``similarity``) and, for each (owner, item) candidate, the offset of its first
# edge, its owner and whether it is eligible. Returns the candidates' aggregates and the indices of those selected.
TopKSelector = Callable[
    [Arrays, np.ndarray, np.ndarray, np.ndarray], tuple[Arrays, np.ndarray]
]


def top_k_by_weighted_mean(k: int, min_support: int) -> TopKSelector:
    """Build a selector that ranks by ``score`` (similarity-weighted mean ``rating``), then ``support`` (edge count)."""

    def select_top_k(
        edges: Arrays, offsets: np.ndarray, owners: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        weights = edges["similarity"]
        score = round_like_spark(
            np.add.reduceat(weights * edges["rating"], offsets)
            / np.add.reduceat(weights, offsets)
        )
        support = np.diff(offsets, append=len(weights))
        # Spark orders NaN above infinity.
        selected_idx = top_k_indices(
            owners,
            is_eligible & (support >= min_support),
            k,
            np.isnan(score).view(np.int8),
            score,
            support,
        )
        return {"score": score, "support": support}, selected_idx

    return select_top_k


def top_k_by_sum(k: int | None = None) -> TopKSelector:
    """Build a selector that ranks by ``score`` (summed similarity), or keeps all eligible items if ``k`` is unset."""

    def select_top_k(
        edges: Arrays, offsets: np.ndarray, owners: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        score = round_like_spark(np.add.reduceat(edges["similarity"], offsets))
        return {"score": score}, (
            np.sort(highest(owners, is_eligible, k, score))
            if k
            else np.flatnonzero(is_eligible)
        )

    return select_top_k


def top_k_by_path_strength(model_size: int) -> TopKSelector:
    """Build a selector that ranks by the ``strength`` of the best two-hop path.

    It selects enough items to fill a neighbor list that already has ``listed`` entries up to ``model_size``.
    """

    def select_top_k(
        edges: Arrays, offsets: np.ndarray, owners: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        path_strengths = round_like_spark(edges["first_step"] * edges["similarity"], 12)
        max_strength = np.maximum.reduceat(path_strengths, offsets)
        list_lengths = edges["listed"][offsets]
        is_strongest = path_strengths == np.repeat(
            max_strength, np.diff(offsets, append=len(path_strengths))
        )
        via_ids = np.minimum.reduceat(
            np.where(is_strongest, edges["item_id"], np.iinfo(np.int64).max), offsets
        )
        selected_idx = top_k_indices(
            owners,
            is_eligible,
            model_size - list_lengths.astype(np.int64),
            max_strength,
        )
        return {
            "strength": max_strength,
            "via_id": via_ids,
            "listed": list_lengths,
        }, selected_idx

    return select_top_k


def make_edge_traversal_kernel(
    owner: str, selector: TopKSelector, exclude_own: bool
) -> Kernel:
    """Build a kernel that returns each owner's top items from the neighbor lists of its ``followed`` seeds."""

    def traverse_edges(batches: Batches) -> Batches:
        seeds, neighbor_lists = deserialize_parcels(batches, "rows", "items")
        if not neighbor_lists:
            return
        seeds = seeds.sort_by([(owner, "ascending"), ("item_id", "ascending")])
        id_columns = (
            seeds["item_id"],
            neighbor_lists["item_id"],
            pc.list_flatten(neighbor_lists["neighbor_id"]),
        )
        item_ids, codes = factorize(
            pa.chunked_array(
                [chunk for column in id_columns for chunk in column.chunks]
            )
        )
        seed_codes, list_codes, neighbor_codes = np.split(
            codes, [len(seeds), len(seeds) + len(neighbor_lists)]
        )
        lengths = pc.list_value_length(neighbor_lists["neighbor_id"]).to_numpy()
        similarities = pc.list_flatten(neighbor_lists["similarity"])
        del id_columns, neighbor_lists
        similarities = similarities.to_numpy()

        length_by_code, start_by_code = np.zeros((2, len(item_ids)), np.int64)
        length_by_code[list_codes], start_by_code[list_codes] = (
            lengths,
            lengths.cumsum() - lengths,
        )
        seed_columns = {name: seeds[name].to_numpy() for name in seeds.column_names}
        owner_ids = seed_columns.pop(owner)
        edge_counts = length_by_code[seed_codes] * seed_columns.pop("followed")
        owner_codes = is_run_start(owner_ids).cumsum()
        seed_keys = encode_pair_keys(owner_codes, seed_codes)
        for seed_idx, entry_idx, offsets in expand_seeds(
            owner_codes, start_by_code[seed_codes], edge_counts, neighbor_codes
        ):
            first_seed_idx = seed_idx[offsets]
            candidate_codes = neighbor_codes[entry_idx[offsets]]
            candidate_keys = encode_pair_keys(
                owner_codes[first_seed_idx], candidate_codes
            )
            is_eligible = (
                seed_keys.take(np.searchsorted(seed_keys, candidate_keys), mode="clip")
                != candidate_keys
            ) | (not exclude_own)
            edges = {
                name: column[seed_idx] for name, column in seed_columns.items()
            } | {"similarity": similarities[entry_idx]}
            totals, selected_idx = selector(
                edges, offsets, owner_codes[first_seed_idx], is_eligible
            )
            candidates = {
                owner: owner_ids[first_seed_idx],
                "item_id": item_ids[candidate_codes],
                **totals,
            }
            yield pa.record_batch(
                {name: column[selected_idx] for name, column in candidates.items()}
            )

    return traverse_edges
