"""A counting quotient filter in the rank-and-select layout of Pandey et al. (2017), built in bulk."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from nearshelf.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets

# Maximum fraction of a filter's slots that may be occupied.
_MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """A compact multiset of fingerprints, each ``bits`` bits wide.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with
    the same quotient are stored in ascending order in a run that starts at the home slot or, if that is occupied,
    after the previous run. Three bit vectors mark the quotients present, the last slot of each run and the slots
    that hold the count of the preceding remainder. A count of one needs no counter slot.
    """

    bits: int
    remainder_bits: int
    slot_bytes: int
    occupieds: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter for one or more distinct, sorted fingerprints below ``2 ** bits`` (bits <= 63)."""
        slots_per_item = 1 + (counts > 1)
        remainder_bits = max(
            bits - int(slots_per_item.sum() / _MAX_LOAD_FACTOR).bit_length(), 0
        )
        home_slots = np.repeat(fingerprints >> remainder_bits, slots_per_item)
        values = np.repeat(fingerprints & ((1 << remainder_bits) - 1), slots_per_item)
        counter_indices = lengths_to_offsets(slots_per_item)[1:][counts > 1] - 1
        values[counter_indices] = counts[counts > 1]

        indices = np.arange(len(home_slots))
        positions = np.maximum.accumulate(home_slots - indices) + indices
        slots = np.zeros((positions[-1] + 1, 1), "<i8")
        slots[positions, 0] = values
        slot_bytes = max(-(-int(values.max()).bit_length() // 8), 1)
        bitmaps = (
            _pack_bits(set_bits, len(slots))
            for set_bits in (
                home_slots,
                positions[run_offsets(home_slots)[1:] - 1],
                positions[counter_indices],
            )
        )
        return cls(
            bits,
            remainder_bits,
            slot_bytes,
            *bitmaps,
            slots.view(np.uint8)[:, :slot_bytes].tobytes()
        )

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size, summing counts. Lossless, as quotient and remainder recover each fingerprint."""
        filters = list(filters)
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="mergesort")
        run_starts = run_offsets(fingerprints[order])[:-1]
        return cls.of_sorted(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            filters[0].bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th quotient's run ends at the n-th run-end bit."""
        quotients = np.flatnonzero(_unpack_bits(self.occupieds))
        ends = np.flatnonzero(_unpack_bits(self.run_ends)) + 1
        starts = np.maximum(quotients, np.append(0, ends[:-1]))
        used_slots = concat_ranges(starts, ends - starts)
        padded_bytes = np.zeros((len(used_slots), 8), np.uint8)
        padded_bytes[:, : self.slot_bytes] = np.frombuffer(
            self.slots, np.uint8
        ).reshape(-1, self.slot_bytes)[used_slots]
        values = padded_bytes.view("<i8").ravel()
        is_counter = _unpack_bits(self.counters)[used_slots]
        fingerprints = (
            np.repeat(quotients, ends - starts) << self.remainder_bits | values
        )
        counts = np.append(np.where(is_counter, values, 1)[1:], 1)
        return fingerprints[~is_counter], counts[~is_counter]


def _pack_bits(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _unpack_bits(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
