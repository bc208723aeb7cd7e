"""Compute MinHash LSH band keys from the character shingles of lines.

A single hash function produces the whole signature: it assigns a line's shingles to bins, and each bin keeps its
minimum. An empty bin copies the first non-empty bin in its own random probe sequence. This is one-permutation
hashing with the densification of Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from collections.abc import Sequence

import numpy as np

from morrowatt.llm.hashing import WHITESPACE, mix64
from morrowatt.llm.ragged import Ragged

_HASH_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | 1
_EMPTY_SENTINEL = 0xFFFFFFFF
_MIX_MULTIPLIER = 0x85EBCA6B


def character_shingles(
    lines: Sequence[str], width: int, dtype: type = np.uint64
) -> Ragged:
    """Hash every window of ``width`` code points in each stripped line. A shorter line yields one shingle."""
    padded = [line.strip(WHITESPACE).ljust(width, "\n") for line in lines]
    hashes = np.frombuffer(
        "".join([*padded, "\n" * (width - 1)]).encode("utf-32-le"), np.uint32
    )
    # Each step combines two hashes to double the window size, capped at the shingle width.
    multipliers = iter(_HASH_MULTIPLIERS.astype(dtype))
    window_size = 1
    while step := min(window_size, width - window_size):
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
        window_size = window_size + step
    sizes = np.array([len(line) for line in padded], np.int64)
    within_line = np.ones(len(hashes), bool)
    within_line[sizes.cumsum()[:, None] - np.arange(1, width)] = False
    return Ragged.of_sizes(hashes[within_line] * next(multipliers), sizes - width + 1)


class LshBanding:
    """LSH banding scheme for MinHash signatures.

    Lines with Jaccard similarity ``s`` share a band key with probability ``1 - (1 - s ** rows) ** bands``.
    With the defaults, that is 99.6% at 0.75 and 99.99% at 0.8.
    """

    def __init__(self, bands: int = 39, rows: int = 7):
        self.bands, self.rows = bands, rows
        n_bins = bands * rows
        random_values = mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        self._factors = random_values[0] | 1
        # One row per densification attempt, holding the offset from each bin to the bin it probes.
        self._steps = (random_values.argsort(axis=0) - np.arange(n_bins)).astype(
            np.int32
        )

    def signatures(self, lines: Sequence[str], width: int) -> np.ndarray:
        """Return a MinHash signature of ``bands * rows`` values for each line."""
        shingles = character_shingles(lines, width, np.uint32)
        n_bins = self.bands * self.rows
        hashes = (shingles.values ^ (shingles.values >> 15)) * _MIX_MULTIPLIER
        slots = shingles.spread(np.arange(len(lines)) * n_bins)
        slots += (hashes >> 16) * n_bins >> 16
        minima = np.full(len(lines) * n_bins, _EMPTY_SENTINEL, np.uint32)
        np.minimum.at(minima, slots, hashes >> 1)

        dense = minima.copy()
        empty_slots = np.flatnonzero(minima == _EMPTY_SENTINEL)
        bin_indices = empty_slots % n_bins
        for probe_offsets in self._steps:
            dense[empty_slots] = probed = minima[
                empty_slots + probe_offsets[bin_indices]
            ]
            still_empty = np.flatnonzero(probed == _EMPTY_SENTINEL)
            if not len(still_empty):
                break
            empty_slots = empty_slots[still_empty]
            bin_indices = bin_indices[still_empty]
        return dense.reshape(-1, n_bins)

    def keys(self, lines: Sequence[str], width: int) -> np.ndarray:
        """Return one row of band keys per line."""
        return mix64(
            (self.signatures(lines, width) * self._factors)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
        )
