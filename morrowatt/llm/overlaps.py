"""Exact intersection sizes and Jaccard threshold checks for small groups of sets."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from morrowatt.llm.ragged import Ragged, run_start_mask

_BLOCK_SIZE = 4096


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so that rounding never rejects a similarity exactly equal to it."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def is_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check whether the Jaccard similarity is at least the threshold. Accepts NumPy arrays or Spark columns."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def overlap_matrix(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets in ``left`` and ``right`` by multiplying incidence matrices."""
    vocabulary, left_columns = np.unique(left.values, return_inverse=True)
    overlaps = np.zeros((len(left), len(right)), np.int32)
    if not len(vocabulary):
        return overlaps
    right_columns = np.minimum(
        np.searchsorted(vocabulary, right.values), len(vocabulary) - 1
    )
    is_match = vocabulary[right_columns] == right.values
    sides = (len(left), left.owners, left_columns), (
        len(right),
        right.owners[is_match],
        right_columns[is_match],
    )
    for start in range(0, len(vocabulary), _BLOCK_SIZE):
        a, b = (
            _incidence_matrix(*side, start, min(start + _BLOCK_SIZE, len(vocabulary)))
            for side in sides
        )
        overlaps += (a @ b.T).astype(np.int32)
    return overlaps


def find_similar_pairs_in_groups(
    hashes: Ragged, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the pairs of rows with similar hash sets within each group delimited by ``bounds``.

    The row index replaces the low bits of each hash, so one sort per group both deduplicates the hashes and makes
    rows with the same hash adjacent. Only hashes shared by multiple rows are added to the incidence matrices.
    """
    bits = len(hashes).bit_length()
    groups = Ragged(
        hashes.values.view(np.int64) >> bits << bits | hashes.owners,
        hashes.offsets[bounds],
    ).distinct()
    sizes = np.bincount(groups.values & (1 << bits) - 1, minlength=len(hashes))
    is_run_start = run_start_mask(groups.values >> bits)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    shared = groups.where(is_shared)
    row_indices = Ragged(shared.values & (1 << bits) - 1, shared.offsets)
    column_indices = Ragged(is_run_start[is_shared].cumsum(), shared.offsets)

    pairs = [np.empty((0, 2), np.int64)]
    for (start, end), rows, columns in zip(
        pairwise(bounds.tolist()), row_indices, column_indices
    ):
        if len(rows):
            blocks = pairwise(
                [*range(columns[0], columns[-1] + 1, _BLOCK_SIZE), columns[-1] + 1]
            )
            matrices = (
                _incidence_matrix(end - start, rows - start, columns, *block)
                for block in blocks
            )
            overlaps = sum((matrix @ matrix.T).astype(np.int64) for matrix in matrices)
            pairs.append(
                start
                + np.argwhere(
                    is_similar(
                        overlaps, sizes[start:end, None], sizes[start:end], threshold
                    )
                )
            )
    return np.concatenate(pairs).T


def _incidence_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, end: int
) -> np.ndarray:
    in_block = (columns >= start) & (columns < end)
    matrix = np.zeros((n_rows, end - start), np.float32)
    matrix[rows[in_block], columns[in_block] - start] = 1
    return matrix
