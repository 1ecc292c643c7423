"""The steps of ``item_shards`` that NumPy applies inside tasks."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from nearshelf.operators.parcels import (
    Arrays,
    Batches,
    Kernel,
    coded,
    highest,
    meetings,
    opens_run,
    pair_keys,
    parcel,
    ranges,
    rounded,
    run_positions,
    runs,
    unpack,
)
from nearshelf.operators.profile_kernels import unpack_profiles

# These functions travel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stands for the shard of an item that is too popular to belong to one.
HOT = -1

# Whose pairs a shard totals: those of its own items with all others, and those of the hot items with its own.
SIDES = ("own", "hot")

# What can be summed over the common groups of two items, from their values as columns or as arrays.
TERMS = {
    "dot": lambda own, other: own * other,
    "own_squares": lambda own, other: own * own,
    "other_squares": lambda own, other: other * other,
}

# Given the totals of pairs, which of them to return, as a mask or as places.
Choice = Callable[[Arrays], np.ndarray]

# Given a shard's parcels, its members and, by their ``codes``, the ascending ``id`` and the attributes of the items.
Reader = Callable[[Batches], tuple[Arrays, Arrays] | None]


def most_similar(
    size: int, similarity: Callable[[Arrays], np.ndarray] = lambda pairs: pairs["dot"]
) -> Choice:
    """The pairs that ``model.top_neighbors`` would keep, in the order of their ranks."""

    def choose(pairs: Arrays) -> np.ndarray:
        with np.errstate(all="ignore"):
            scores = rounded(similarity(pairs))
        return highest(
            pairs["item_id"], (scores > 0) & np.isfinite(scores), size, scores
        )

    return choose


def in_groups(batches: Batches) -> pa.Table | None:
    """A task's members group by group, with ``opens`` on each group's first. Equal values adjoin, to compress well."""
    if not (batches := list(batches)):
        return None
    table = pa.Table.from_batches(batches).combine_chunks()
    table = table.sort_by([("group_id", "ascending"), ("value", "ascending")])
    return table.append_column(
        "opens", pa.array(opens_run(table["group_id"].to_numpy()))
    ).drop_columns("group_id")


def pack_groups(batches: Batches) -> Batches:
    """Send each group once to every ``shard`` that one of its members names, with those members marked as ``own``."""
    if not (members := in_groups(batches)):
        return
    shards = members["shard"].to_numpy()
    opens = members["opens"].to_numpy()
    starts = np.flatnonzero(opens)
    sizes = np.diff(starts, append=len(members))
    wanted = np.sort(pair_keys(shards, opens.cumsum() - 1)[shards != HOT])
    targets, groups = np.divmod(wanted[opens_run(wanted)], 2**32)
    for run in runs(targets):
        target = targets[run.start]
        rows = ranges(starts[groups[run]], sizes[groups[run]])
        content = (
            members.drop_columns("shard")
            .take(rows)
            .append_column("own", pa.array(shards[rows] == target))
        )
        yield parcel(target, "groups", content)


def read_groups(attributes: Sequence[str], hot: list[int]) -> Reader:
    """For the parcels of ``pack_groups``, whose members carry their items' attributes."""

    def read(batches: Batches) -> tuple[Arrays, Arrays] | None:
        (members,) = unpack(batches, "groups")
        if not members:
            return None
        ids, codes = coded(members["item_id"])
        examples = pc.index_in(pa.array(ids), members["item_id"])
        traits = {"id": ids} | {
            name: members[name].take(examples).to_numpy() for name in attributes
        }
        flags = {name: members[name].to_numpy() for name in ("opens", "own")}
        if "owner" in members.column_names:
            flags["owners"] = members["owner"].to_numpy()[flags["opens"]]
        return {
            "codes": codes,
            "values": members["value"].to_numpy(),
            "hot": np.isin(ids, hot)[codes],
            **flags,
        }, traits

    return read


def read_profiles(
    catalog: Broadcast, layout: Broadcast, half_life: int | None
) -> Reader:
    """For the parcels of ``profile_kernels.pack_profiles``."""

    def read(batches: Batches) -> tuple[Arrays, Arrays] | None:
        if not (members := unpack_profiles(batches, half_life)):
            return None
        places = members.pop("places")
        members |= {
            "codes": layout.value["codes"][places],
            "hot": places < layout.value["bounds"][0],
        }
        return members, catalog.value

    return read


def read_hot(catalog: Broadcast, hot: list[int], half_life: int | None) -> Reader:
    """For the parcels of ``profile_kernels.code_groups``, where they lie: the hot items alone, as if they were own."""

    def read(batches: Batches) -> tuple[Arrays, Arrays] | None:
        (members,) = unpack(batches, "members")
        if (
            not members
            or not (
                kept := np.isin(catalog.value["id"], hot)[members["code"].to_numpy()]
            ).any()
        ):
            return None
        codes, values = (members[name].to_numpy()[kept] for name in ("code", "value"))
        opens = opens_run(members["opens"].to_numpy().cumsum()[kept])
        own = np.ones(len(codes), bool)
        if half_life is not None:
            values *= np.exp2(members["age"].to_numpy()[kept] / -half_life)
        return {
            "codes": codes,
            "values": values,
            "opens": opens,
            "own": own,
            "hot": ~own,
        }, catalog.value

    return read


class _Pairs(dict):
    """The totals of pairs. The id or an attribute of either item is looked up only if it is asked for."""

    def __init__(
        self, totals: Arrays, traits: Arrays, items: np.ndarray, neighbors: np.ndarray
    ):
        super().__init__(totals)
        self.traits = traits
        self.items_at = items
        self.neighbors_at = neighbors

    def __missing__(self, name: str) -> np.ndarray:
        if name == "rank":
            return run_positions(self.items_at)
        if name.startswith("neighbor_"):
            return self.traits[name.removeprefix("neighbor_")][self.neighbors_at]
        return self.traits["id" if name == "item_id" else name][self.items_at]

    def take(self, chosen: np.ndarray) -> "_Pairs":
        totals = {name: column[chosen] for name, column in self.items()}
        return _Pairs(
            totals, self.traits, self.items_at[chosen], self.neighbors_at[chosen]
        )


def total_pairs(
    read: Reader,
    columns: Sequence[str],
    unit: bool,
    half: bool,
    choose: Choice | None,
    sides: Sequence[str] = SIDES,
) -> Kernel:
    """Total the pairs of a shard's ``sides``. A column ``rank`` numbers each item's pairs as they were chosen."""

    def total(batches: Batches) -> Batches:
        if not (content := read(batches)):
            return
        members, traits = content
        codes = members["codes"]
        values = members.pop("values")
        own = members["own"]
        groups = members["opens"].cumsum(dtype=np.int32)
        if unit:
            values = values / traits["norm"][codes]

        for side in sides:
            is_seed = members[side]
            is_entry = slice(None) if side == "own" else own
            sizes = np.bincount(groups[is_entry], minlength=groups[-1] + 1)
            seeds = np.flatnonzero(is_seed)
            seeds = seeds[np.argsort(codes[seeds], kind="stable")]
            owners = codes[seeds]
            own_values = values[seeds]
            neighbors = codes[is_entry]
            other_values = values[is_entry]
            starts = (sizes.cumsum() - sizes)[groups[seeds]]
            counts = sizes[groups[seeds]]
            for left, right, firsts in meetings(
                owners, starts, counts, neighbors, np.less if half else np.not_equal
            ):
                totals = {"common_raters": np.diff(firsts, append=len(left))}
                for name in TERMS.keys() & columns:
                    totals[name] = np.add.reduceat(
                        TERMS[name](own_values[left], other_values[right]), firsts
                    )
                pairs = _Pairs(
                    totals, traits, owners[left[firsts]], neighbors[right[firsts]]
                )
                chosen = pairs.take(choose(pairs)) if choose else pairs
                yield pa.record_batch({name: chosen[name] for name in columns})

    return total
