"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized processing of document batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        return cls(values, running_total(np.asarray(sizes, np.int64)))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> "Ragged":
        """Build one range per row: ``sizes[i]`` values from ``starts[i]``, in increments of ``step``."""
        offsets = running_total(sizes)
        return cls(
            np.arange(0, step * offsets[-1], step)
            + np.repeat(starts - step * offsets[:-1], sizes),
            offsets,
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        offsets = list_array.offsets.to_numpy()
        return cls(
            list_array.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def to_arrow(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally substituting ``values`` of the same length."""
        return pa.ListArray.from_arrays(
            self.offsets, pa.array(self.values) if values is None else values
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per row to every value in that row."""
        return per_row.repeat(self.sizes)

    def total(self, per_value: np.ndarray) -> np.ndarray:
        """Sum integers or booleans by row."""
        return np.diff(running_total(per_value)[self.offsets])

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each row to one value. All rows must be non-empty."""
        return operation.reduceat(self.values, self.offsets[:-1])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.offsets[self.offsets < len(is_run_start)]] = True
        return sorted_rows.where(is_run_start)


def running_total(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum with a leading zero."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=totals.dtype, out=totals[1:])
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Group values by integer key, returning the distinct keys in ascending order and one row of values per key."""
    keys, order = _sort_with_positions(keys)
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], Ragged(values[order], np.append(starts, len(keys)))


def _sort_with_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    ``sort`` is several times faster than ``argsort``, so each key's high bits and its index are packed into one
    integer. The few keys that differ only in the truncated low bits are corrected by a second, stable sort, which
    is fast on nearly sorted input.
    """
    position_bits = len(keys).bit_length()
    excess_bits = max(int(keys.max(initial=0)).bit_length() + position_bits - 64, 0)
    packed = keys.astype(np.uint64) >> excess_bits << position_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = (packed & (1 << position_bits) - 1).view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        return keys[fixup_order], order[fixup_order]
    return keys, order


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open span ``[start, end)``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
