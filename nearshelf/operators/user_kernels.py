"""Executor-side NumPy kernels for ``find_similar_users``. Cosines are exchanged as fixed-point integers (``units``)."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from nearshelf.operators.pair_kernels import ShardReader
from nearshelf.operators.parcels import (
    Batches,
    Kernel,
    factorize,
    highest,
    is_run_start,
    encode_pair_keys,
    parcel,
    concat_ranges,
    run_positions,
    get_run_slices,
    get_batch_slices,
    stable_argsort,
    deserialize_parcels,
)
from nearshelf.operators.similarity import MIN_NORM

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed-point scale: the ``units`` value that represents a cosine of 1.
SIMILARITY_SCALE = 1e9

# Number of dot products that a task holds in memory at once.
_TILE_SIZE = 2**18

# An item rated by more than this fraction of a block's users is multiplied as a dense column.
_DENSITY_THRESHOLD = 1 / 16

# If two users share more items than this on average, comparing all users once is cheaper than comparing per item.
_SHARED_ITEMS_THRESHOLD = 8


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: matches per user (``size``), approximation ratio (``share``) and output partitions (``homes``)."""

    size: int
    share: float
    block_rows: int
    homes: int


class _UserMatcher:
    """Holds a task's users as unit vectors and tracks each user's top-k matches and the threshold for a new match."""

    def __init__(
        self,
        config: SearchConfig,
        ids: np.ndarray,
        sizes: np.ndarray,
        codes: np.ndarray,
        values: np.ndarray,
    ):
        self.search = config
        self.ids = ids
        self.sizes = sizes
        self.codes = codes
        self.starts = sizes.cumsum() - sizes
        self.owners = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        with np.errstate(all="ignore"):
            norms = np.sqrt(np.add.reduceat(values * values, self.starts))[self.owners]
            self.values = np.where(
                np.isfinite(norms) & (norms >= MIN_NORM), values / norms, 0.0
            )
        # A match is packed as its score (high bits) and its user's tag (low bits). Smaller ids have larger tags; no tag is 0.
        self.distinct, id_indices = np.unique(ids, return_inverse=True)
        self.tags = len(self.distinct) - id_indices
        self.best = np.zeros((len(ids), config.size), np.int64)
        self.bars = np.ones(len(ids), np.int64)
        self.slots = np.full(codes.max() + 1, -1, np.int32)

    def floors(self, users: np.ndarray) -> np.ndarray:
        """Return a lower bound per user, just below the smallest cosine that rounds to the user's threshold."""
        return (self.bars[users] - 0.6) / SIMILARITY_SCALE

    def entries(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each rating by these users, return the user's position in ``users`` and the rating's index."""
        sizes = self.sizes[users]
        return np.repeat(np.arange(len(users)), sizes), concat_ranges(
            self.starts[users], sizes
        )

    def cosines(
        self, queries: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of queries with their exact cosines to all points."""
        columns, point_entries = self.entries(points)
        order = stable_argsort(self.codes[point_entries])
        columns = columns[order]
        codes = self.codes[point_entries[order]]
        values = self.values[point_entries[order]]
        item_starts = np.flatnonzero(is_run_start(codes))
        counts = np.diff(item_starts, append=len(codes))
        is_dense = counts > _DENSITY_THRESHOLD * len(points)
        dense_indices = is_dense.cumsum() - 1
        is_dense_entry = np.repeat(is_dense, counts)
        right = np.zeros((dense_indices[-1] + 1, len(points)))
        right[
            np.repeat(dense_indices, counts)[is_dense_entry], columns[is_dense_entry]
        ] = values[is_dense_entry]
        counts[is_dense] = 0

        self.slots[codes[item_starts]] = np.arange(len(item_starts))
        batch_size = max(_TILE_SIZE // max(right.shape), 1)
        for query_batch in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            rows, query_entries = self.entries(query_batch)
            slots = self.slots[self.codes[query_entries]]
            shared = np.flatnonzero(slots >= 0)
            rows = rows[shared]
            slots = slots[shared]
            query_values = self.values[query_entries[shared]]
            left = np.zeros((len(query_batch), len(right)))
            dense_mask = is_dense[slots]
            sparse_counts = counts[slots]
            left[rows[dense_mask], dense_indices[slots[dense_mask]]] = query_values[
                dense_mask
            ]
            products = left @ right
            for chunk in get_batch_slices(sparse_counts):
                sparse_entries = concat_ranges(
                    item_starts[slots[chunk]], sparse_counts[chunk]
                )
                flat_indices = (
                    np.repeat(rows[chunk] * len(points), sparse_counts[chunk])
                    + columns[sparse_entries]
                )
                np.add.at(
                    products.ravel(),
                    flat_indices,
                    np.repeat(query_values[chunk], sparse_counts[chunk])
                    * values[sparse_entries],
                )
            yield query_batch, products
        self.slots[codes[item_starts]] = -1

    def offer(
        self, queries: np.ndarray, points: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Merge the points into each query's top-k matches, skipping self-matches and duplicates."""
        active_rows = np.flatnonzero(cosines.max(axis=1) >= self.floors(queries))
        size = self.search.size
        if not len(active_rows):
            return
        queries = queries[active_rows]
        keys = encode_pair_keys(
            cosines[active_rows] * SIMILARITY_SCALE + 0.5, self.tags[points]
        )
        keys.partition(max(len(points) - size - 1, 0), axis=1)
        keys = keys[:, -size - 1 :]
        current_keys = self.best[queries]
        excluded_tags = np.vstack([current_keys.T, self.tags[queries]]).astype(
            np.int32, order="C"
        )
        is_excluded = (
            (keys.T.astype(np.int32, order="C") == excluded_tags[:, None]).any(axis=0).T
        )
        self.best[queries] = top_keys = np.sort(
            np.hstack([current_keys, np.where(is_excluded, 0, keys)])
        )[:, -size:]
        self.bars[queries] = np.maximum(self.bars[queries], top_keys[:, 0] >> 32)

    def compare_with_all(self, users: np.ndarray) -> None:
        """Compare a small set of users with all users and update the matches on both sides."""
        for query_batch, cosines in self.cosines(np.arange(len(self.ids)), users):
            self.offer(query_batch, users, cosines)
            self.offer(users, query_batch, cosines.T)

    def audiences(
        self, rating_mask: np.ndarray, popularity: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each item's raters and their suffix norms, by descending norm, for the ratings in ``rating_mask``.

        Items with few raters are batched together.
        """
        ranks = np.argsort(np.argsort(popularity, kind="stable")).astype(np.int32)[
            self.codes
        ]
        order = stable_argsort(self.owners.astype(np.int64) * len(popularity) + ranks)
        cum_squares = np.append(0, (self.values[order] ** 2).cumsum())
        selected = np.flatnonzero(rating_mask[order])
        users = self.owners[selected]
        ranks = ranks[order[selected]]
        # The margin compensates for floating-point error in the cumulative sum.
        suffix_norms = np.sqrt(
            cum_squares[(self.starts + self.sizes)[users]]
            - cum_squares[selected]
            + 1e-9 * self.sizes[users]
        )
        order = stable_argsort(ranks)
        users = users[order]
        suffix_norms = suffix_norms[order]
        item_starts = np.flatnonzero(is_run_start(ranks[order]))
        counts = np.diff(item_starts, append=len(order))
        batch_size = (
            len(order)
            if (counts**2).sum() > _SHARED_ITEMS_THRESHOLD * len(self.ids) ** 2
            else self.search.block_rows // 12 + 1
        )
        for run in get_run_slices(np.repeat(item_starts // batch_size, counts)):
            norm_order = run.start + np.argsort(-suffix_norms[run], kind="stable")
            norm_order = norm_order[np.unique(users[norm_order], return_index=True)[1]]
            norm_order = norm_order[
                np.argsort(-suffix_norms[norm_order], kind="stable")
            ]
            yield users[norm_order], suffix_norms[norm_order]

    def scan(
        self,
        rating_mask: np.ndarray,
        popularity: np.ndarray,
        is_query: np.ndarray,
        is_point: np.ndarray,
    ) -> None:
        """Scan each audience's points in growing blocks, pruning queries whose norm bound falls below their threshold."""
        for users, suffix_norms in self.audiences(rating_mask, popularity):
            queries = users[is_query[users]]
            query_bounds = self.search.share * suffix_norms[is_query[users]]
            points = users[is_point[users]]
            point_norms = suffix_norms[is_point[users]]
            start = 0
            block_size = self.search.block_rows // 4 + 1
            while (
                start < len(points)
                and (
                    can_improve := query_bounds * point_norms[start]
                    >= self.floors(queries)
                ).any()
            ):
                queries = queries[can_improve]
                query_bounds = query_bounds[can_improve]
                point_block = points[start : start + block_size]
                for query_batch, cosines in self.cosines(queries, point_block):
                    self.offer(query_batch, point_block, cosines)
                start = start + block_size
                block_size = min(2 * block_size, 2 * self.search.block_rows)

    def matches(self) -> Batches:
        """Yield the positive matches as parcels, hash-partitioned by user id."""
        partition_ids = (
            (self.ids.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32) % self.search.homes
        ).astype(np.int64)
        users = np.lexsort([self.ids, partition_ids])
        users = users[self.best[users, -1] >> 32 > 0]
        for run in get_run_slices(partition_ids[users]):
            keys = self.best[users[run]].ravel()
            ids = np.repeat(self.ids[users[run]], self.search.size)
            scores, tags = np.divmod(keys[is_positive := keys >> 32 > 0], 2**32)
            columns = {
                "id": ids[is_positive],
                "match_id": self.distinct[-tags],
                "units": scores.astype(np.int32),
            }
            yield parcel(partition_ids[users[run.start]], "matches", pa.table(columns))


def make_shard_match_kernel(read_shard: ShardReader, config: SearchConfig) -> Kernel:
    """Build a kernel that finds the top matches among users who share an item assigned to the shard."""

    def match_shard(batches: Batches) -> Batches:
        if not (shard_data := read_shard(batches)):
            return
        members, item_attributes = shard_data
        sizes = np.diff(np.flatnonzero(members["opens"]), append=len(members["opens"]))
        matcher = _UserMatcher(
            config, members["owners"], sizes, members["codes"], members.pop("values")
        )
        # Re-reading a heavy rater's vector for each of its items would cost more than one pass over the shard.
        is_heavy_rater = (sizes > config.block_rows) & (
            sizes * np.bincount(matcher.owners[members["own"]]) > sizes.sum()
        )
        if is_heavy_rater.any():
            matcher.compare_with_all(np.flatnonzero(is_heavy_rater))
        matcher.scan(
            members["own"],
            item_attributes["popularity"],
            ~is_heavy_rater,
            ~is_heavy_rater,
        )
        yield from matcher.matches()

    return match_shard


def make_tile_match_kernel(hot_items: list[int], config: SearchConfig) -> Kernel:
    """Build a kernel that finds each query's top ``points`` among those that share a hot item and meet its threshold."""

    def match_tile(batches: Batches) -> Batches:
        queries, points = deserialize_parcels(batches, "queries", "points")
        if not queries or not points:
            return
        vectors = pa.concat_tables(
            [queries.drop_columns("bar"), points], promote_options="default"
        )
        sizes = pc.list_value_length(vectors["items"]).to_numpy()
        values = pc.list_flatten(vectors["values"]).to_numpy()
        items, codes = factorize(pc.list_flatten(vectors["items"]))
        matcher = _UserMatcher(config, vectors["id"].to_numpy(), sizes, codes, values)
        is_query = np.arange(len(vectors)) < len(queries)
        matcher.bars[is_query] = queries["bar"].to_numpy()
        matcher.scan(
            np.isin(items, hot_items)[codes], np.bincount(codes), is_query, ~is_query
        )
        yield from matcher.matches()

    return match_tile


def make_top_matches_kernel(size: int) -> Kernel:
    """Build a kernel that deduplicates a partition's ``matches`` and keeps each user's top ``size`` in rank order.

    For each user with a full list, it also emits the lowest score in ``bars`` as that user's threshold.
    """

    def select_top_matches(batches: Batches) -> Batches:
        batches = [batch for batch in batches if len(batch)]
        (matches,) = deserialize_parcels(batches, "matches")
        if not matches:
            return
        partition_id = batches[0]["shard"][0].as_py()
        scores = matches["units"].to_numpy()
        (_, user_codes), (match_ids, match_codes) = factorize(matches["id"]), factorize(
            matches["match_id"]
        )
        order = stable_argsort(
            pair_keys := user_codes.astype(np.int64) * len(match_ids) + match_codes
        )
        order = order[is_run_start(pair_keys[order])]
        top_indices = order[
            highest(user_codes[order], scores[order] > 0, size, scores[order])
        ]
        yield parcel(partition_id, "matches", matches.take(top_indices))
        kth_matches = matches.take(
            top_indices[run_positions(user_codes[top_indices]) == size]
        )
        yield parcel(
            partition_id,
            "bars",
            pa.table({"id": kth_matches["id"], "bar": kth_matches["units"]}),
        )

    return select_top_matches


def ranked_matches(batches: Batches) -> Batches:
    """Deserialize the matches produced by ``make_top_matches_kernel`` into rows with a ``rank`` column."""
    (matches,) = deserialize_parcels(batches, "matches")
    if matches:
        yield from matches.append_column(
            "rank", pa.array(run_positions(matches["id"].to_numpy()))
        ).to_batches(_TILE_SIZE)
