"""Substring deduplication: remove long passages that occur in an earlier document, using fixed-size block anchors.

Every text is split into blocks of half the minimum repeat length, so any repeat contains a whole block of its source.

1. Index and probe. The blocks are indexed, and every sliding window of the same length is looked up in the index.
2. Extend. Each hit and the block it matched are extended to the minimum repeat length, at every offset that still
   contains the anchor. Extensions are grouped by hash to find their earliest document. A passage that occurs in a
   million documents therefore costs a million extensions, with no pairwise comparison of hits and blocks.
3. Chain. Confirmed extensions that overlap or are adjacent are merged into maximal repeats, which are removed.

Extensions are compared by a 64-bit hash within buckets assigned by a second hash, so the false positive probability
per extension is about 1e-13 regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.functions import verbatim
from morrowatt.llm.bundles import (
    BUNDLE_BYTES,
    KeyedResponse,
    Bundles,
    KeyedRequest,
    build_fingerprint_request,
    compute_fingerprints,
)
from morrowatt.llm.frames import doc_key_columns, join_lookup, temp_column_name
from morrowatt.llm.hashing import (
    SECONDARY_HASH_BASE,
    Spans,
    runs,
    sequence_hashes,
    split_words,
    window_starts,
)
from morrowatt.llm.ragged import Ragged, coverage_mask, group_by, running_total

_INDEXED, _SHARED = 1, 2
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long, source_id: long>>, kept_text string"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and ``repeats``: the
    removed spans as half-open word ranges, each with the earliest document that contains part of it. Repeats are
    matched against the original input, not the deduplicated output.

    Null and empty texts produce an empty string. Repeats within a text, or between rows with the same id, are kept.
    A row with a null id is deduplicated against all other ids and is never a source. Other columns pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    # Pass the other columns through with the texts to avoid shuffling the texts again for a join.
    aliases = {
        name: temp_column_name("carried") for name in docs.columns if name != "text"
    }
    bundles = Bundles(
        docs,
        bundle_bytes,
        [verbatim(name).alias(temp_name) for name, temp_name in aliases.items()],
    )
    search = _AnchorSearch(min_words, bundles.count)

    hits = bundles.poll(search.index_and_probe, _find_anchor_hits, np.uint32, np.uint8)
    sources = bundles.poll(
        search.extend, _find_earlier_sources, np.uint64, np.int64, after=hits
    )
    deduplicated = bundles.apply(
        search.cut, sources, StructType([*bundles.schema, *result_schema]).toNullable()
    )
    if bundles.collapsed:
        return join_lookup(
            docs,
            deduplicated.select(*doc_key_columns(), *result_schema.names),
            doc_key_columns(),
        )
    return deduplicated.select(
        *(F.col(aliases.get(name, name)).alias(name) for name in docs.columns),
        *result_schema.names
    )


def _find_anchor_hits(flags: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Find the anchors that are an indexed block in one document and occur at any position in another."""
    merged = flags.spread(flags.reduce(np.bitwise_or) | _SHARED * (flags.sizes > 1))
    return merged, merged == _INDEXED | _SHARED


def _find_earlier_sources(holders: Ragged) -> tuple[np.ndarray, np.ndarray]:
    earliest_doc = holders.spread(holders.reduce(np.minimum))
    return earliest_doc, earliest_doc < holders.values


@dataclass(frozen=True)
class _AnchorSearch:
    """The three passes over a bundle: index and probe, extend the hits, and remove the repeats."""

    min_words: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def _probes(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        starts = window_starts(words, self.block)
        hashes = sequence_hashes(
            words.values, starts.values, starts.values + self.block
        )
        return starts, compute_fingerprints(hashes, self.n_buckets)

    def index_and_probe(self, batch: pa.RecordBatch) -> KeyedRequest:
        starts, probes = self._probes(split_words(batch["text"]).hashes)
        keys, row_indices = group_by(probes, starts.owners)
        flags = _SHARED * (
            row_indices.reduce(np.minimum) < row_indices.reduce(np.maximum)
        )
        blocks = probes[starts.positions % self.block == 0]
        flags[np.searchsorted(keys, blocks)] |= _INDEXED
        return build_fingerprint_request(keys, flags)

    def extend(self, batch: pa.RecordBatch, hits: KeyedResponse) -> KeyedRequest:
        words = split_words(batch["text"]).hashes
        starts, probes = self._probes(words)
        anchors = starts.values[hits.find(probes)[0]]
        has_anchor = coverage_mask(
            np.maximum(anchors + self.block - self.min_words, 0),
            anchors + 1,
            len(words.values),
        )
        extensions = window_starts(words, self.min_words)
        extensions = extensions.where(has_anchor[extensions.values])

        spans = words.values, extensions.values, extensions.values + self.min_words
        keys, groups = group_by(
            sequence_hashes(*spans), np.arange(len(extensions.values))
        )
        buckets = (
            sequence_hashes(*spans, SECONDARY_HASH_BASE)[groups.reduce(np.minimum)]
            % self.n_buckets
        )
        # For each key, send the first document as the candidate source, and the last to check whether any document
        # in this bundle has an earlier source.
        doc_orders = Ragged(
            extensions.spread(batch["doc_order"].to_numpy())[groups.values],
            groups.offsets,
        )
        first = doc_orders.reduce(np.minimum)
        last = doc_orders.reduce(np.maximum)
        is_shared = first < last
        return KeyedRequest(
            np.append(keys, keys[is_shared]),
            np.append(first, last[is_shared]),
            np.append(buckets, buckets[is_shared]),
        )

    def cut(self, batch: pa.RecordBatch, sources: KeyedResponse) -> pa.Table:
        spans = split_words(batch["text"])
        words = spans.hashes
        windows = window_starts(words, self.min_words)
        is_match, source = sources.find(
            sequence_hashes(
                words.values, windows.values, windows.values + self.min_words
            )
        )
        windows = windows.where(is_match)
        has_earlier_source = source < windows.spread(batch["doc_order"].to_numpy())
        starts = windows.values[has_earlier_source]
        removal_mask = Ragged(
            coverage_mask(starts, starts + self.min_words, len(words.values)),
            words.offsets,
        )
        result = {
            "n_words": words.sizes,
            "n_removed": removal_mask.total(removal_mask.values),
            "repeats": _find_maximal_repeats(
                removal_mask, starts, source[has_earlier_source]
            ),
            "kept_text": _join_words(spans, ~removal_mask.values),
        }
        return pa.table({name: batch[name] for name in batch.column_names} | result)


def _find_maximal_repeats(
    removal_mask: Ragged, extension_starts: np.ndarray, sources: np.ndarray
) -> pa.ListArray:
    starts, ends = runs(removal_mask)
    repeats = Ragged(starts, np.searchsorted(starts, removal_mask.offsets))
    doc_offsets = repeats.spread(removal_mask.offsets[:-1])
    earliest_source = np.minimum.reduceat(
        sources, np.searchsorted(extension_starts, starts)
    )
    fields = [starts - doc_offsets, ends - doc_offsets, earliest_source]
    return repeats.to_arrow(
        pa.StructArray.from_arrays(fields, ["start", "end", "source_id"])
    )


def _join_words(words: Spans, keep_mask: np.ndarray) -> pa.Array:
    offsets = np.append(
        np.column_stack([words.starts, words.ends]).ravel(), len(words.data)
    )
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
    )
    selected_words = segments.take(2 * np.flatnonzero(keep_mask)).cast(pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(
            running_total(keep_mask)[words.hashes.offsets], selected_words
        ),
        " ",
    )
