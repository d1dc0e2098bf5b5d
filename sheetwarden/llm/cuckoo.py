"""A static cuckoo hash table from 40-bit keys to 24-bit values, with vectorised lookups.

Each key is stored in one of two slots (Pagh and Rodler, "Cuckoo Hashing", 2004), so a lookup is
two gathers with no probing loop. The table is one array, with key and value packed into each slot.
"""

from __future__ import annotations

import itertools

import numpy as np

MISSING = (1 << 24) - 1

_VALUE_BITS = np.uint64(24)
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Odd multipliers with well-mixed bits, one for each candidate slot.
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_MAX_EVICTIONS = 200


def build_table(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a table from distinct `keys` and their `values`, which must be less than `MISSING`."""
    entries = keys.astype(np.uint64) << _VALUE_BITS | values.astype(np.uint64)
    attempts = (
        _try_build_table(1 << bits, entries)
        for bits in itertools.count(_min_table_bits(len(keys)))
    )
    return next(table for table in attempts if table is not None)


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the value for each unsigned 64-bit key, or `MISSING` if it is not found."""
    shifted_keys = keys << _VALUE_BITS
    first, second = (
        table.take(slots) ^ shifted_keys for slots in _candidate_slots(keys, len(table))
    )
    return np.minimum(
        np.minimum(first, second, out=first), np.uint64(MISSING), out=first
    )


def look_up_one(table: np.ndarray, key: int) -> int:
    """Scalar version of `look_up` that avoids array overhead."""
    shift = 65 - len(table).bit_length()
    slots = (key * int(multiplier) % 2**64 >> shift for multiplier in _HASH_MULTIPLIERS)
    return min(MISSING, *(table.item(slot) ^ key << int(_VALUE_BITS) for slot in slots))


def _min_table_bits(num_entries: int) -> int:
    """Return log2 of the minimum table size. Two slots per key need a load factor well below 0.5."""
    return (5 * num_entries // 2 + 2).bit_length()


def _candidate_slots(keys: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(65 - size.bit_length())
    return [
        (keys * multiplier >> shift).view(np.int64) for multiplier in _HASH_MULTIPLIERS
    ]


def _try_build_table(size: int, pending: np.ndarray) -> np.ndarray | None:
    table = np.full(size, _EMPTY_SLOT, np.uint64)
    slots = _candidate_slots(pending >> _VALUE_BITS, size)[0]
    for _ in range(_MAX_EVICTIONS):
        if not len(pending):
            return table
        unique_slots, first_indices = np.unique(slots, return_index=True)
        pending = pending.copy()
        table[unique_slots], pending[first_indices] = (
            pending[first_indices],
            table[unique_slots],
        )
        slots = slots[pending != _EMPTY_SLOT]
        pending = pending[pending != _EMPTY_SLOT]
        slots = sum(_candidate_slots(pending >> _VALUE_BITS, size)) - slots
    return None
