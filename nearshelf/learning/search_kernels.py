"""The steps of a vector search that NumPy applies to Arrow batches inside tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from nearshelf.learning.kernels import as_matrix
from nearshelf.operators.parcels import top_k_indices, get_run_slices

# These functions travel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number of the cell that every query visits first.
HEAD = -1

# Products are ranked at nine decimals, so a bar is lowered by this much to let its ties through.
TIE_TOLERANCE = 2e-9

# The most inner products that a task holds at once.
_MAX_PRODUCTS = 2**21

# Dense products are taken in slabs this many times smaller, which stay in the processor's cache.
_CACHE_DIVISOR = 16

# An angle taken from a cosine near 1 is only this exact.
_ANGLE_ERROR = 1e-7


def _row_slices(rows: int, columns: int) -> list[slice]:
    step = max(_MAX_PRODUCTS // max(columns, 1), 1)
    return [slice(start, start + step) for start in range(0, rows, step)]


def _directions_and_norms(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    matrix = as_matrix(vectors, width)
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1), lengths


def _select_cells(
    cells: dict, rows: int, choose: Callable[[slice], np.ndarray]
) -> pa.Array:
    lists = []
    for slab in _row_slices(rows, len(cells["cell"])):
        chosen = choose(slab)
        offsets = np.append(0, chosen.sum(axis=1).cumsum()).astype(np.int32)
        lists.append(
            pa.ListArray.from_arrays(offsets, cells["cell"][chosen.nonzero()[1]])
        )
    return pa.concat_arrays(lists)


def nearest_pivot(vector: Column | str, pivots: Broadcast) -> Column:
    """The number of the ``pivot`` closest in direction, the ``cosine`` with it, and the vector's ``length``."""

    @F.arrow_udf("pivot bigint, cosine double, length double")
    def place(vectors: pa.Array) -> pa.Array:
        units, lengths = _directions_and_norms(vectors, pivots.value.shape[1])
        slabs = _row_slices(len(units), len(pivots.value))
        nearest = np.concatenate(
            [(units[slab] @ pivots.value.T).argmax(axis=1) for slab in slabs]
        )
        fields = [nearest, (units * pivots.value[nearest]).sum(axis=1), lengths.ravel()]
        return pa.StructArray.from_arrays(fields, ["pivot", "cosine", "length"])

    return place(vector)


def select_probe_cells(
    vector: Column | str, depth: Column | str, table: Broadcast
) -> Column:
    """The cells whose axes suit a query best, as many as it takes to hold ``depth`` points."""

    @F.arrow_udf("array<bigint>")
    def route(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        cells = table.value
        queries = as_matrix(vectors, cells["direction"].shape[1])
        is_head = cells["cell"] == HEAD

        def choose(slab: slice) -> np.ndarray:
            wanted = depths.to_numpy()[slab]
            deep = wanted > cells["points"][is_head].sum()
            chosen = np.tile(is_head, (len(wanted), 1))
            promise = np.where(
                is_head,
                np.inf,
                queries[slab][deep] @ cells["direction"].T * cells["longest"],
            )
            order = np.argsort(-promise, axis=1)
            sizes = cells["points"][order]
            chosen[np.flatnonzero(deep)[:, None], order] = (
                sizes.cumsum(axis=1) - sizes < wanted[deep, None]
            )
            return chosen

        return _select_cells(cells, len(queries), choose)

    return route(vector, depth)


def _candidate_queries_by_cell(
    cells: dict,
    places: np.ndarray,
    vectors: pa.Array | pa.ChunkedArray,
    bars: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Cell by cell, the queries with which one of its points could reach their bar. Bars may rise meanwhile."""
    units, lengths = _directions_and_norms(vectors, cells["direction"].shape[1])
    lengths = lengths.ravel()
    with np.errstate(all="ignore"):
        needed_lengths = np.where(bars > 0, bars / lengths * (1 - TIE_TOLERANCE), 0)
    order = np.argsort(needed_lengths)
    units, lengths = units[order], lengths[order]
    for place, count in zip(
        places,
        np.searchsorted(needed_lengths[order], cells["longest"][places], "right"),
    ):
        if count:
            radius = np.arccos(cells["cosine"][place].clip(-1, 1)) + _ANGLE_ERROR
            closest = np.cos(
                (
                    np.arccos((units[:count] @ cells["direction"][place]).clip(-1, 1))
                    - radius
                ).clip(0)
            )
            extent = np.where(
                closest > 0, cells["longest"][place], cells["shortest"][place]
            )
            yield place, order[:count][
                lengths[:count] * closest * extent >= bars[order[:count]]
            ]


def candidate_regions(vector: Column | str, bar: Column, table: Broadcast) -> Column:
    """The regions in which a point outside the head could have a product of at least ``bar`` with a query."""

    @F.arrow_udf("array<bigint>")
    def route(vectors: pa.Array, bars: pa.Array) -> pa.Array:
        cells = table.value
        regions, columns = np.unique(cells["region"], return_inverse=True)
        reached = np.zeros((len(vectors), len(regions)), bool)
        for place, rows in _candidate_queries_by_cell(
            cells, np.flatnonzero(cells["cell"] != HEAD), vectors, bars.to_numpy()
        ):
            reached[rows, columns[place]] = True
        return _select_cells(
            {"cell": regions}, len(vectors), lambda slab: reached[slab]
        )

    return route(vector, bar)


def top_k_in_cells(table: Broadcast, share: float):
    """Like ``best_points`` for points of many cells. A query skips those out of reach, and its finds raise its bar."""

    def select(queries: pa.Table, points: pa.Table) -> pa.Table:
        cells, none = table.value, np.empty(0, np.int64)
        width, found = cells["direction"].shape[1], [(none, none, np.empty(0))]
        if not len(queries) or not len(points):
            return pa.table(list(found[0]), ["id", "match_id", "product"])
        points = points.sort_by([("place", "ascending"), ("id", "ascending")])
        own = as_matrix(queries["vector"], width)
        others = as_matrix(points["vector"], width)
        places = points["place"].to_numpy()
        match_ids = points["id"].to_numpy()
        depths = queries["depth"].to_numpy()
        floors = queries["floor"].to_numpy().astype(float)
        bars = np.maximum(floors, floors / share)
        members = {places[run.start]: run for run in get_run_slices(places)}
        held = 0

        def best_so_far() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, matches, products = map(np.concatenate, zip(*found))
            kept = top_k_indices(
                rows,
                np.ones(len(rows), bool),
                depths[rows],
                np.floor(products * 1e9 + 0.5),
                -matches,
            )
            return rows[kept], matches[kept], products[kept]

        for place, reaching in _candidate_queries_by_cell(
            cells, np.array(list(members)), queries["vector"], bars
        ):
            vectors = others[members[place]]
            for slab in _row_slices(len(reaching), _CACHE_DIVISOR * len(vectors)):
                asking = reaching[slab]
                rows, columns, products = _top_k_per_row(
                    own[asking] @ vectors.T, depths[asking], floors[asking]
                )
                found.append(
                    (asking[rows], match_ids[members[place]][columns], products)
                )
                held += len(rows)
            if held > depths.sum():
                found, held = [best_so_far()], 0
                rows, _, products = found[0]
                counts = np.bincount(rows, minlength=len(queries))
                full = (counts >= depths) & (counts > 0)
                floors[full] = np.maximum(
                    floors[full], products[counts.cumsum()[full] - 1] - TIE_TOLERANCE
                )
                np.maximum(bars, floors, out=bars)
        rows, matches, products = best_so_far()
        return pa.table(
            [queries["id"].to_numpy()[rows], matches, products],
            ["id", "match_id", "product"],
        )

    return select


def dense_products(width: int) -> Callable[[pa.Table, pa.Table], np.ndarray]:
    """The products of queries by points for plain vectors."""
    return (
        lambda queries, points: as_matrix(queries["vector"], width)
        @ as_matrix(points["vector"], width).T
    )


def top_k_points(products_of: Callable[[pa.Table, pa.Table], np.ndarray]):
    """For a cogroup of queries with points: each query's ``depth`` best at or above its ``floor``."""

    def select(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("id")
        none = np.empty(0, np.int64)
        found = [(none, none, np.empty(0))]
        for slab in _row_slices(len(queries) if len(points) else 0, len(points)):
            ids, depths, floors = (
                queries[name].to_numpy()[slab] for name in ("id", "depth", "floor")
            )
            rows, columns, products = _top_k_per_row(
                products_of(queries[slab], points), depths, floors
            )
            found.append((ids[rows], points["id"].to_numpy()[columns], products))
        return pa.table(
            list(map(np.concatenate, zip(*found))), ["id", "match_id", "product"]
        )

    return select


def _top_k_per_row(
    products: np.ndarray, depths: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, column and value of each row's ``depths`` greatest products at or above its floor."""
    hopeful = np.flatnonzero(~(products.max(axis=1) < floors))
    products = products[hopeful]
    depths = depths[hopeful]
    wanted = products >= floors[hopeful, None]
    crowded = wanted.sum(axis=1) > depths
    if crowded.any():
        wanted[crowded] &= _top_k_mask(
            np.floor(products[crowded] * 1e9 + 0.5), depths[crowded, None]
        )
    rows, columns = np.divmod(np.flatnonzero(wanted), products.shape[1])
    return hopeful[rows], columns, products[rows, columns]


def _top_k_mask(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each row's ``counts`` greatest scores, ties to the earlier column."""
    last = np.take_along_axis(np.sort(scores, axis=1), scores.shape[1] - counts, axis=1)
    above, level = scores > last, scores == last
    return above | level & (
        level.cumsum(axis=1) <= counts - above.sum(axis=1, keepdims=True)
    )
