"""Split batches of texts into words, lines and sliding windows, each identified by a 64-bit hash."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from morrowatt.llm.ragged import Ragged, running_total, run_start_mask

WHITESPACE = " \t\n\v\f\r"

# Odd multipliers for two independent rolling hashes.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95

CHUNK_BYTES = 1 << 18
_ROW_BYTES = 64


class Spans(NamedTuple):
    """Byte ranges within a batch. ``hashes`` has one row per text and one value per span."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def raw_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each binary value or UTF-8 string. Nulls become empty rows."""
    if not len(texts):
        return Ragged.of_sizes(np.empty(0, np.uint8), [])
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: Ragged) -> pa.LargeBinaryArray:
    """Convert each row of bytes to an Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int64, copy=False)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return one hash per binary value or string."""
    raw = raw_bytes(values)
    return _hash_spans(raw.values, raw.offsets[:-1], raw.offsets[1:])


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes to limit memory use. Texts are never split."""
    byte_offsets = raw_bytes(texts).offsets[:-1] + _ROW_BYTES * np.arange(len(texts))
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes))
    return (
        texts[start:end] for start, end in pairwise([0, *chunk_starts[1:], len(texts)])
    )


def split_words(texts: pa.Array) -> Spans:
    raw = raw_bytes(texts)
    return _split(raw, (raw.values != 32) & ((raw.values < 9) | (raw.values > 13)))


def split_lines(texts: pa.Array) -> Spans:
    """Split texts into non-empty lines."""
    raw = raw_bytes(texts)
    return _split(raw, raw.values != 10)


def runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask.values) + 1, bool)
    continues_run[1:-1] = mask.values[1:] & mask.values[:-1]
    continues_run[mask.offsets] = False
    return (
        np.flatnonzero(mask.values & ~continues_run[:-1]),
        np.flatnonzero(mask.values & ~continues_run[1:]) + 1,
    )


def _split(raw: Ragged, span_mask: np.ndarray) -> Spans:
    starts, ends = runs(Ragged(span_mask, raw.offsets))
    hashes = Ragged(
        _hash_spans(raw.values, starts, ends), np.searchsorted(starts, raw.offsets)
    )
    return Spans(raw.values, starts, ends, hashes)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks, mixing in each block's distance from the end of its span."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_starts = Ragged.ranges(starts, (ends - starts + 7) // 8, step=8)
    remaining = (block_starts.spread(ends) - block_starts.values).astype(np.uint64)
    blocks = uint64_view[block_starts.values] << 8 * (8 - np.minimum(remaining, 8))
    return block_starts.total(mix64(mix64(blocks) + remaining))


def window_starts(items: Ragged, width: int) -> Ragged:
    """Return the start offset in ``items.values`` of each sliding window of ``width`` items within a row."""
    return Ragged.ranges(items.offsets[:-1], np.maximum(items.sizes - width + 1, 0))


def sequence_hashes(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """Compute the rolling hash of each ``items[start:end]`` in constant time per slice, using prefix sums."""
    powers = np.full(len(items), base, np.uint64).cumprod()
    inverse_powers = np.full(len(items), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = running_total(items * powers)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def window_hashes(items: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` items in each row."""
    starts = window_starts(items, width)
    return Ragged(
        sequence_hashes(items.values, starts.values, starts.values + width),
        starts.offsets,
    )


def shingle_sets(items: Ragged, width: int) -> Ragged:
    """Return each row's distinct window hashes. Rows shorter than ``width`` have one shingle, or none if empty."""
    lengths = np.minimum(items.sizes, width)
    starts = Ragged.ranges(items.offsets[:-1], items.sizes - lengths + (lengths > 0))
    hashes = sequence_hashes(
        items.values, starts.values, starts.values + starts.spread(lengths)
    )
    return Ragged(hashes, starts.offsets).distinct()


def duplicate_mask(hashes: Ragged) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their row."""
    keys = hashes.values + mix64(hashes.owners.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
