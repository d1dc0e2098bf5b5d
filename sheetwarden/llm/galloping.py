"""Unions and differences of sorted id lists using galloping (exponential) search.

A merge searches for each id from the position of the previous one, in steps that double and then
halve (Bentley and Yao, "An almost optimal algorithm for unbounded searching", 1976). Merging a
short list with a long one therefore skips most of the long list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Number of ids per lane. Each lane has its own cursor, and all cursors advance in lockstep.
_LANE_SIZE = 8
_SENTINEL = np.iinfo(np.int64).max


class MergeResult(NamedTuple):
    """The insertion point in `base` of each of `ids`, and whether it is `absent` from `base`."""

    base: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    absent: np.ndarray

    def difference(self) -> np.ndarray:
        """Return the sorted `ids` that are not in `base`."""
        return self.ids[self.absent]

    def union(self) -> np.ndarray:
        """Return the sorted union of `base` and `ids`."""
        return np.insert(self.base, self.places[self.absent], self.difference())


def galloping_merge(base: np.ndarray, lists: Sequence[np.ndarray]) -> list[MergeResult]:
    """Merge several lists against `base` at once. All must hold ascending ids below 2 ** 63 - 1."""
    starts = np.cumsum([0, *(-(-len(ids) // _LANE_SIZE) * _LANE_SIZE for ids in lists)])
    # Pad lanes with the minimum int64 value, which does not advance the cursor.
    targets = np.full(starts[-1], np.iinfo(np.int64).min)
    for start, ids in zip(starts, lists, strict=False):
        targets[start : start + len(ids)] = ids

    padded_base = np.append(base, _SENTINEL)
    lanes = targets.reshape(-1, _LANE_SIZE)
    lane_positions = np.empty_like(lanes)
    cursors = np.zeros(len(lanes), np.int64)
    for i in range(_LANE_SIZE):
        lane_positions[:, i] = cursors = _galloping_search(
            padded_base, cursors, lanes[:, i]
        )

    merges = []
    for start, ids in zip(starts, lists, strict=False):
        positions = lane_positions.ravel()[start : start + len(ids)]
        merges.append(MergeResult(base, ids, positions, padded_base[positions] != ids))
    return merges


def _galloping_search(
    padded_base: np.ndarray, cursors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the first id that is greater than or equal to its target."""
    cursors, active_lanes, lanes_by_level = cursors.copy(), np.arange(len(cursors)), []

    def advance(lanes: np.ndarray, step: int) -> np.ndarray:
        below_target = lanes[
            padded_base.take(cursors[lanes] + step - 1, mode="clip") < targets[lanes]
        ]
        cursors[below_target] += step
        return below_target

    while len(active_lanes := advance(active_lanes, 1 << len(lanes_by_level))):
        lanes_by_level.append(active_lanes)
    # Binary search phase: after its largest step, a lane has less than twice that distance left.
    while lanes_by_level:
        advance(lanes_by_level.pop(), 1 << len(lanes_by_level))
    return cursors
