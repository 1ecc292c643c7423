"""Executor-side NumPy kernels for ``item_layout``. An item's *code* is its index in the sorted item ids."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from nearshelf.operators.parcels import (
    Arrays,
    Batches,
    Kernel,
    is_run_start,
    encode_pair_keys,
    parcel,
    concat_ranges,
    get_run_slices,
    deserialize_parcels,
)

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_group_encoder(catalog: Broadcast) -> Kernel:
    """Build a kernel that encodes a task's members as one parcel, sorted by group, dropping items not in the catalogue."""

    def encode(batches: Batches) -> Batches:
        ids = catalog.value["id"]
        if not (batches := list(batches)) or not len(ids):
            return
        members = pa.Table.from_batches(batches).combine_chunks().sort_by("group_id")
        codes = np.searchsorted(ids[:-1], members["item_id"].to_numpy()).astype(
            np.int32
        )
        is_known = ids[codes] == members["item_id"].to_numpy()
        if members := members.append_column("code", pa.array(codes)).filter(is_known):
            is_group_start = pa.array(is_run_start(members["group_id"].to_numpy()))
            yield parcel(
                0,
                "members",
                members.drop_columns(["group_id", "item_id"]).append_column(
                    "opens", is_group_start
                ),
            )

    return encode


def _mode_by_owner(
    owners: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct owners and the most frequent label for each. Ties go to the larger label."""
    keys = np.sort(encode_pair_keys(owners, labels))
    key_starts = np.flatnonzero(is_run_start(keys))
    owners, labels = np.divmod(keys[key_starts], 2**32)
    owner_starts = np.flatnonzero(is_run_start(owners))
    mode_keys = np.maximum.reduceat(
        encode_pair_keys(np.diff(key_starts, append=len(keys)), labels), owner_starts
    )
    return owners[owner_starts].astype(np.int32), (mode_keys % 2**32).astype(np.int32)


def make_label_vote_kernel(labels: Broadcast, num_tasks: int) -> Kernel:
    """Build a kernel that sends each group's most frequent label to its items as a vote, skipping items with negative labels."""

    def emit_votes(batches: Batches) -> Batches:
        (members,) = deserialize_parcels(batches, "members")
        if not members:
            return
        codes = members["code"].to_numpy()
        groups = members["opens"].to_numpy().cumsum()
        group_labels = np.zeros(groups[-1] + 1, np.int32)
        is_eligible = labels.value[codes] >= 0
        codes = codes[is_eligible]
        groups = groups[is_eligible]
        np.put(group_labels, *_mode_by_owner(groups, labels.value[codes]))
        codes, votes = np.divmod(
            np.sort(encode_pair_keys(codes, group_labels[groups])), 2**32
        )
        targets = codes * num_tasks // len(labels.value)
        vote_table = pa.table(
            {"code": codes.astype(np.int32), "label": votes.astype(np.int32)}
        )
        for run in get_run_slices(targets):
            yield parcel(targets[run.start], "votes", vote_table[run])

    return emit_votes


def count_votes(batches: Batches) -> Batches:
    """Yield the ``label`` with the most group votes for each item ``code``."""
    (votes,) = deserialize_parcels(batches, "votes")
    if votes:
        yield pa.record_batch(
            list(_mode_by_owner(votes["code"].to_numpy(), votes["label"].to_numpy())),
            ["code", "label"],
        )


def _encode_base_offsets(
    values: np.ndarray, starts: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Losslessly encode values as a base per group plus an offset per value.

    Centred ratings vary between users, but their differences have low cardinality. The base is the group's first
    value, or zero if that would lose any precision.
    """
    with np.errstate(all="ignore"):
        first_values = values[starts][groups]
        is_exact = np.logical_and.reduceat(
            first_values + (values - first_values) == values, starts
        )
    bases = np.where(is_exact, values[starts], 0.0)
    return bases, values - bases[groups]


def make_profile_serializer(layout: Broadcast) -> Kernel:
    """Build a kernel that sends each group once to every shard that owns any of its items, delta-encoding layout positions."""

    def serialize(batches: Batches) -> Batches:
        (members,) = deserialize_parcels(batches, "members")
        if not members:
            return
        is_group_start = members["opens"].to_numpy()
        bounds = layout.value["bounds"]
        starts = np.flatnonzero(is_group_start)
        groups = is_group_start.cumsum() - 1
        positions = layout.value["places"][members["code"].to_numpy()]
        order = np.argsort(encode_pair_keys(groups, positions))
        positions, sizes = positions[order], np.diff(
            starts, append=len(positions)
        ).astype(np.int32)
        deltas = np.where(
            is_group_start, positions, np.diff(positions, prepend=positions[0])
        )
        bases, offsets = _encode_base_offsets(
            members["value"].to_numpy()[order], starts, groups
        )
        ages = (
            members["age"].to_numpy()[order] if "age" in members.column_names else None
        )
        owners = (
            members["owner"].to_numpy()[starts]
            if "owner" in members.column_names
            else None
        )

        shards = np.searchsorted(bounds, positions, "right") - 1
        shard_group_keys = np.sort(encode_pair_keys(shards, groups)[shards >= 0])
        targets, group_indices = np.divmod(
            shard_group_keys[is_run_start(shard_group_keys)], 2**32
        )
        for run in get_run_slices(targets):
            target = targets[run.start]
            rows = concat_ranges(starts[group_indices[run]], sizes[group_indices[run]])
            encoded_offsets = pa.array(offsets[rows]).dictionary_encode()
            arrays = {
                "bounds": bounds[target : target + 2],
                "sizes": sizes[group_indices[run]],
                "bases": bases[group_indices[run]],
            }
            arrays |= {
                "steps": deltas[rows],
                "offsets": encoded_offsets.dictionary,
                "choices": encoded_offsets.indices,
            }
            if ages is not None:
                age_unit = max(np.gcd.reduce(ages[rows]), 1)
                arrays |= {"age_unit": [age_unit], "ages": ages[rows] // age_unit}
            if owners is not None:
                arrays["owners"] = owners[group_indices[run]]
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
            yield parcel(target, "profiles", pa.table(list_columns))

    return serialize


def deserialize_profiles(batches: Batches, half_life: int | None) -> Arrays | None:
    """Decode members into ``places`` (layout positions), ``values``, and masks ``opens`` (group start) and ``own`` (in this shard)."""
    (profiles,), parts = deserialize_parcels(batches, "profiles"), []
    for row in range(len(profiles or ())):
        arrays = {
            name: profiles[name][row].values.to_numpy()
            for name in profiles.column_names
        }
        sizes = arrays["sizes"]
        prefix_sums = arrays["steps"].cumsum()
        starts = sizes.cumsum() - sizes
        is_group_start = np.zeros(len(prefix_sums), bool)
        is_group_start[starts] = True
        positions = (
            prefix_sums
            - np.repeat(prefix_sums[starts] - arrays["steps"][starts], sizes)
        ).astype(np.int32)
        values = (
            np.repeat(arrays["bases"], sizes) + arrays["offsets"][arrays["choices"]]
        )
        if half_life is not None:
            values *= np.exp2(arrays["ages"] * arrays["age_unit"] / -half_life)
        is_in_shard = (positions >= arrays["bounds"][0]) & (
            positions < arrays["bounds"][1]
        )
        parts.append(
            {
                "places": positions,
                "values": values,
                "opens": is_group_start,
                "own": is_in_shard,
            }
        )
        if "owners" in arrays:
            parts[-1]["owners"] = arrays["owners"]
    return (
        {
            name: np.concatenate([part.pop(name) for part in parts])
            for name in list(parts[0])
        }
        if parts
        else None
    )
