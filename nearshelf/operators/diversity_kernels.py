"""One turn of ``diversity`` for a shard of carts, by NumPy inside its task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from nearshelf.operators.parcels import (
    Batches,
    Kernel,
    coded,
    opens_run,
    pair_keys,
    parcel,
    rounded,
    unpack,
)

# These functions travel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resemblance(
    pool: pa.Table,
    carts: pa.Array,
    owners: np.ndarray,
    picks: pa.Table,
    lists: pa.Table,
) -> np.ndarray:
    """Each candidate's ``resemblance``, raised by any edge to it from the item that its cart picked last."""
    ids, items = coded(pool["item_id"])
    followed = lists.take(
        pc.index_in(picks["item_id"], lists["item_id"])
    ).combine_chunks()
    pickers = pc.index_in(picks["cart_id"], carts).take(
        pc.list_parent_indices(followed["neighbor_id"])
    )
    reached = pc.index_in(pc.list_flatten(followed["neighbor_id"]), pa.array(ids))
    keys = pair_keys(owners, items)
    edges = pair_keys(
        pickers.fill_null(len(carts)).to_numpy(), reached.fill_null(len(ids)).to_numpy()
    )
    places = np.searchsorted(keys[:-1], edges)
    in_pool = keys[places] == edges
    resemblance = pool["resemblance"].to_numpy().copy()
    np.fmax.at(
        resemblance,
        places[in_pool],
        pc.list_flatten(followed["similarity"]).to_numpy()[in_pool],
    )
    return resemblance


def take_turn(turn: int, turns: int, penalty: float) -> Kernel:
    """From a shard's ``pool``, its last ``picks`` and their ``lists``: parcels of the next picks and of the rest."""

    def take(batches: Batches) -> Batches:
        batches = list(batches)
        pool, picks, lists = unpack(batches, "pool", "picks", "lists")
        if not pool:
            return
        if turn == 1:
            pool = pool.combine_chunks().sort_by(
                [("cart_id", "ascending"), ("item_id", "ascending")]
            )
        shard = batches[0]["shard"][0].as_py()
        carts = pc.unique(pool["cart_id"])
        owners = pc.index_in(pool["cart_id"], carts).to_numpy()
        resemblance = (
            _resemblance(pool, carts, owners, picks, lists)
            if lists
            else pool["resemblance"].to_numpy()
        )
        gains = rounded(pool["score"].to_numpy() - penalty * resemblance)
        tied = np.flatnonzero(
            gains == np.fmax.reduceat(gains, np.flatnonzero(opens_run(owners)))[owners]
        )
        best = tied[opens_run(owners[tied])]
        pool = pool.drop_columns("resemblance")

        picks = pool.take(best).append_column(
            "rank", pa.array(np.full(len(best), turn))
        )
        yield parcel(shard, "picks", picks.append_column("gain", pa.array(gains[best])))
        if turn < turns and len(best) < len(pool):
            rest = np.delete(np.arange(len(pool)), best)
            yield parcel(
                shard,
                "pool",
                pool.append_column("resemblance", pa.array(resemblance)).take(rest),
            )

    return take
