"""Word paths with counts, used as trie input and as the exchange format between tasks.

Every word of a text starts one *path*: the language, that word, and the following words up to the maximum phrase
length or the end of the segment. A phrase's frequency is the number of paths that have it as a prefix, so one path
per word counts phrases of all lengths at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrowatt.llm.hashing import (
    HASH_BASE,
    to_binary_array,
    mix64,
    raw_bytes,
    runs,
    hash_values,
)
from morrowatt.llm.hat_trie import concat_counts
from morrowatt.llm.ragged import Ragged, group_by, running_total, run_start_mask

# Id 0 in every dictionary is the empty word, which pads paths shorter than the maximum length.
EMPTY_WORD = pa.array([b""], pa.large_binary())

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))
_CODEC = "zstd"


@dataclass(frozen=True)
class Paths:
    """Dictionary-encoded paths, with one column of ``ids`` and one count per path.

    Ids are indices into ``words`` rather than hashes, so they cannot collide. In a *sorted run* the words are in
    byte order, and the paths are distinct and sorted.
    """

    words: pa.LargeBinaryArray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, languages: pa.Array, max_words: int) -> "Paths":
        text_bytes = raw_bytes(pc.ascii_lower(texts))
        word_mask = _IS_WORD_BYTE[text_bytes.values]
        starts, ends = runs(Ragged(word_mask, text_bytes.offsets))
        text_indices = Ragged(
            starts, np.searchsorted(starts, text_bytes.offsets)
        ).owners
        boundaries = np.searchsorted(
            starts, np.flatnonzero(_IS_PHRASE_DELIMITER[text_bytes.values])
        )
        segment_ids = (
            text_indices
            + np.bincount(boundaries, minlength=len(starts) + 1)[:-1].cumsum()
        )

        words = to_binary_array(
            Ragged.of_sizes(text_bytes.values[word_mask], ends - starts)
        )
        encoded = pa.concat_arrays(
            [EMPTY_WORD, languages.cast(pa.large_binary()), words]
        ).dictionary_encode()
        language_ids, word_ids = np.split(
            encoded.indices.to_numpy()[1:], [len(languages)]
        )
        ids = np.zeros((1 + max_words, len(starts)), np.int32)
        ids[0], ids[1] = language_ids[text_indices], word_ids
        for offset in range(1, max_words):
            ids[1 + offset, :-offset] = word_ids[offset:] * (
                segment_ids[offset:] == segment_ids[:-offset]
            )
        return cls(encoded.dictionary, ids, np.ones(len(starts), np.int64))

    @classmethod
    def merged(cls, sorted_runs: list["Paths"]) -> "Paths":
        """Merge sorted runs into one, summing the counts of equal paths."""
        encoded = pa.concat_arrays(
            [run.words for run in sorted_runs]
        ).dictionary_encode()
        words, ranks = _sort_words(encoded.dictionary)
        id_maps = Ragged.of_sizes(
            ranks[encoded.indices.to_numpy()], [len(run.words) for run in sorted_runs]
        )
        ids, counts = concat_counts(
            [(id_map[run.ids], run.counts) for id_map, run in zip(id_maps, sorted_runs)]
        )
        # Remapping the ids keeps each run sorted, and NumPy's stable sort of byte strings merges presorted runs.
        order = (
            np.ascontiguousarray(ids.T, ">i4")
            .view(f"S{4 * len(ids)}")
            .ravel()
            .argsort(kind="stable")
        )
        sorted_paths = cls(words, ids.take(order, axis=1), counts[order])
        return sorted_paths.prefixes(len(ids) - 1)

    @classmethod
    def unpacked(cls, payload: bytes) -> "Paths":
        batch = pa.ipc.open_stream(
            pa.CompressedInputStream(pa.BufferReader(payload), _CODEC)
        ).read_next_batch()
        word_bytes, lengths, ids, counts = (
            column.values.to_numpy() for column in batch.columns
        )
        words = to_binary_array(Ragged.of_sizes(word_bytes, lengths))
        return cls(words, ids.reshape(-1, len(counts)), counts.astype(np.int64))

    def packed(self) -> bytes:
        """Serialize to a compressed Arrow IPC stream, dropping unused words from the dictionary."""
        used_ids, ids = np.unique(self.ids.ravel(), return_inverse=True)
        words = raw_bytes(self.words.take(np.union1d(0, used_ids)))
        arrays = words.values, words.sizes, ids + (used_ids[0] > 0), self.counts
        downcast_arrays = (
            array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
        )
        batch = pa.record_batch(
            [Ragged.of_rows([array]).to_arrow() for array in downcast_arrays],
            list("wlic"),
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        return pa.compress(sink.getvalue(), _CODEC, asbytes=True)

    def as_run(self) -> "Paths":
        """Convert to a sorted run. The paths must already be distinct."""
        words, ranks = _sort_words(self.words)
        ids = ranks[self.ids]
        order = np.arange(len(self.counts))
        for row in ids[::-1]:
            order = group_by(row[order], order)[1].values
        return Paths(words, ids, self.counts).take(order)

    def take(self, indices: np.ndarray) -> "Paths":
        return Paths(self.words, self.ids.take(indices, axis=1), self.counts[indices])

    def prefixes(self, n_words: int) -> "Paths":
        """Group a sorted run by language and first ``n_words`` words, summing the counts for each prefix."""
        ids = self.ids[: 1 + n_words]
        group_starts = np.flatnonzero(
            np.any([run_start_mask(row) for row in ids], axis=0)
        )
        totals = np.diff(
            running_total(self.counts)[np.append(group_starts, len(self.counts))]
        )
        return Paths(self.words, ids.take(group_starts, axis=1), totals)

    def prefix_hashes(self) -> np.ndarray:
        """Hash each path's prefixes, consistently across tasks. Row ``k`` covers the language and first ``k`` words."""
        hashes = hash_values(self.words)[self.ids]
        for previous, current in zip(hashes, hashes[1:]):
            current[:] = mix64(previous * HASH_BASE + current + 1)
        return hashes

    def spelled(self) -> tuple[pa.Array, pa.Array]:
        """Decode each path into its language and its space-separated phrase."""
        language, *words = (
            self.words.take(row).cast(pa.binary()).view(pa.string()) for row in self.ids
        )
        return language, (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(language))
        )


def _sort_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted words and the mapping from original index to sorted index."""
    order = pc.sort_indices(words).to_numpy()
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.arange(len(words))
    return words.take(order), ranks
