"""Vectorised intersection of pairs of sorted token end offset lists, using galloping search.

Each offset in the shorter list is located in the longer one by exponential then binary search, resuming from the
previous result (Bentley and Yao, "An Almost Optimal Algorithm for Unbounded Searching", 1976). Offsets common to both
lists end a group, and the ranks of two consecutive offsets bound the tokens that overlap the token between them.
"""

from typing import NamedTuple

import numpy as np

from morrowatt.llm.ragged import Ragged

# Long lists are searched in parallel lanes of this many offsets, so longer lists need no extra NumPy calls.
_LANE = 32


class TokenOverlaps(NamedTuple):
    """Indices into the ``values`` of the first list (a) or the second (b), with one row per pair of lists."""

    last_a: Ragged
    last_b: Ragged
    linked_a: Ragged
    linked_b: Ragged


def intersect_end_offsets(a: Ragged, b: Ragged) -> TokenOverlaps:
    """Return each group's last token on both sides and all overlapping token pairs, in text order.

    Rows must be strictly increasing, and paired rows must end with the same value or both be empty.
    """
    ends = np.append(a.values, b.values)
    n_a = len(a.values)
    a_is_probe = a.sizes <= b.sizes
    a_starts = a.offsets[:-1]
    b_starts = b.offsets[:-1] + n_a
    probes = Ragged.ranges(
        np.where(a_is_probe, a_starts, b_starts), np.minimum(a.sizes, b.sizes)
    )
    search_starts = np.where(a_is_probe, b_starts, a_starts)
    targets = Ragged(ends[probes.values], probes.offsets)
    ranks = galloping_search(
        ends, targets, search_starts, search_starts + np.maximum(a.sizes, b.sizes) - 1
    )

    is_shared = ends[ranks] == targets.values
    overlap_starts = np.where(
        probes.positions == 0,
        probes.spread(search_starts),
        np.roll(ranks + is_shared, 1),
    )
    overlaps = Ragged.ranges(overlap_starts, ranks - overlap_starts + 1)

    def split_by_side(
        indices: np.ndarray, other_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[Ragged, Ragged]:
        return Ragged(np.minimum(indices, other_indices), offsets), Ragged(
            np.maximum(indices, other_indices) - n_a, offsets
        )

    group_ends = probes.where(is_shared)
    return TokenOverlaps(
        *split_by_side(group_ends.values, ranks[is_shared], group_ends.offsets),
        *split_by_side(
            overlaps.spread(probes.values),
            overlaps.values,
            overlaps.offsets[probes.offsets],
        ),
    )


def galloping_search(
    values: np.ndarray, targets: Ragged, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """For each target in row ``i``, find the first index in ``[first_idx[i], last_idx[i]]`` with value >= target."""
    lanes = Ragged.ranges(targets.offsets[:-1], -(-targets.sizes // _LANE), _LANE)
    target_idx = lanes.values
    cursor = lanes.spread(first_idx)
    last = lanes.spread(last_idx)
    stop = np.minimum(target_idx + _LANE, lanes.spread(targets.offsets[1:]))
    ranks = np.empty(len(targets.values), np.int64)
    while len(target_idx):
        ranks[target_idx] = cursor = _search(
            values, targets.values[target_idx], cursor, last
        )
        active = target_idx + 1 < stop
        target_idx = target_idx[active] + 1
        stop = stop[active]
        cursor = cursor[active]
        last = last[active]
    return ranks


def _search(
    values: np.ndarray, targets: np.ndarray, cursor: np.ndarray, last: np.ndarray
) -> np.ndarray:
    low, high, step = cursor.copy(), cursor.copy(), 1
    expanding = np.arange(len(targets))
    while len(
        expanding := expanding[
            (values[high[expanding]] < targets[expanding])
            & (high[expanding] < last[expanding])
        ]
    ):
        low[expanding] = high[expanding] + 1
        high[expanding] = np.minimum(high[expanding] + step, last[expanding])
        step *= 2
    pending = np.arange(len(targets))
    while len(pending := pending[low[pending] < high[pending]]):
        middle = (low[pending] + high[pending]) // 2
        is_below = values[middle] < targets[pending]
        low[pending[is_below]], high[pending[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return low
