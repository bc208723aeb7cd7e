"""Remove exact and near-duplicate lines across a corpus.

Lines are bucketed by MinHash LSH band key. A line is a candidate only if it shares a bucket with a different line or
occurs more than once. Candidates in a bucket are linked by the exact Jaccard similarity of their character shingles.
Union-find merges the edges into connected components, and only the first occurrence in each component is kept.

Band keys are larger than their source texts, so the two are never on disk at the same time. Signatures are computed
map-side, and the text of the lines that need verification is fetched after the keys have been discarded.

No task processes an entire large bucket. It is split into tiles that are verified independently. Each band splits
differently, so this connects almost all of a large near-duplicate cluster. Only lines still outside their bucket's
largest component are then compared with its other tiles, so no edge that could merge two components is missed.

When many lines are outside the largest component, as with templated text, that comparison would be quadratic. The
lines in those buckets are instead rebucketed by their rarest shingles, using the exact prefix filters in
:mod:`morrowatt.llm.prefixes`. The template's own shingles are too frequent to produce candidate pairs.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from morrowatt.llm.bundles import BUNDLE_BYTES, compute_fingerprints
from morrowatt.llm.components import connected_components, find_local_roots
from morrowatt.llm.frames import (
    WORD_PATTERN,
    select_with_doc_key,
    doc_key_columns,
    join_group_summary,
    let,
    join_lookup,
    apply_text_udf,
    store,
    expand_struct,
)
from morrowatt.llm.hashing import to_binary_array, iter_chunks, raw_bytes
from morrowatt.llm.minhash import LshBanding, character_shingles
from morrowatt.llm.overlaps import exact_threshold, find_similar_pairs_in_groups
from morrowatt.llm.prefixes import (
    filter_candidate_entries,
    is_index_entry,
    prefix_entries,
)
from morrowatt.llm.ragged import Ragged, group_by, running_total
from morrowatt.workspace import release

_TILE_CHARACTERS = 1 << 19
_FREQUENCY_BITS = 20

# Flags in the two low bits of a line's tag: its band key is shared within its bundle; the record uses its digest key.
_CROWDED, _OWN_KEY = np.uint32(1), np.uint32(2)
_FLAGS = _CROWDED | _OWN_KEY

_ROLE_COLUMNS = ("bucket", "in_main", "hosts")
_LOCATION_SCHEMA = "struct<doc_order: long, text_hash: long, number: int>"
_CANDIDATE_SCHEMA = (
    f"node binary, buckets array<long>, places array<{_LOCATION_SCHEMA}>"
)
_MESSAGE_SCHEMA = "bundle long, bucket long, records binary"


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines whose ``width``-character shingle sets have a Jaccard similarity of at least ``threshold``.

    Exact duplicates always match, and near-duplicate recall depends on ``banding``. There are no false positives.
    Short shingles let a short line differ by a word. Unrelated lines also share some, but long bands filter out
    most of those pairs.
    """

    width: int = 5
    threshold: float = 0.75
    banding: LshBanding = LshBanding()
    tile_size: int = 128
    bundle_bytes: int = BUNDLE_BYTES

    def remove_duplicates(self, docs: DataFrame) -> DataFrame:
        """Add ``kept_text``, ``n_lines`` and ``removed_lines`` (the zero-based numbers of the removed lines).

        Text is split on line feeds. Each component keeps its first line, ordered by document id (nulls last) and
        then line number. Lines with no words are always kept, and null text counts as one empty line. Duplicate
        rows are treated as one document and get the same result. Other columns pass through.
        """
        candidates = store(self._suspects(docs))
        components = self._components(
            store(_near_duplicate_candidates(docs, candidates))
        )
        duplicates = store(_find_lines_to_remove(candidates, components))
        release(candidates, components)
        annotated = join_lookup(docs, duplicates, doc_key_columns()).withColumn(
            "removed_lines", F.coalesce("removed_lines", F.array())
        )

        def drop_duplicate_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
            )
            kept_text = F.array_join(
                F.transform(kept_indices, lambda i: lines[i]), "\n"
            )
            return F.struct(
                F.size(lines).cast("long").alias("n_lines"),
                kept_text.alias("kept_text"),
            )

        return expand_struct(annotated, let(_split_text_column(), drop_duplicate_lines))

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return one row per bundle and candidate line, with its digest (``node``) and occurrences (``places``).

        ``buckets`` lists the buckets that the line shares with a different line.
        """
        keyed_docs = select_with_doc_key(docs, F.col("text").cast("string"))
        n_bytes = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        search = _BandSearch(
            self.width,
            self.banding,
            math.ceil(n_bytes / self.bundle_bytes),
            self.bundle_bytes,
        )
        # Sort so that a retried task builds the same bundles.
        messages = keyed_docs.sortWithinPartitions(*doc_key_columns()).mapInArrow(
            search.report, _MESSAGE_SCHEMA
        )
        replies = messages.groupBy("bucket").applyInArrow(
            _filter_shared_keys, _MESSAGE_SCHEMA
        )
        return replies.groupBy("bundle").applyInArrow(
            _resolve_candidate_lines, _CANDIDATE_SCHEMA
        )

    def _components(self, lines: DataFrame) -> DataFrame:
        """Return ``(node, root)`` for each line linked to a different line, and release the stored ``lines``."""
        members = lines.withColumn("length", F.length("line"))
        members = members.select("node", "length", F.explode("buckets").alias("bucket"))
        large_buckets = store(self._large_groups(members, "bucket"))
        tiled = _assign_tiles(members, large_buckets, "bucket")
        cells = store(self._cells_within_tiles(tiled))
        initial_roots = connected_components(self._verify(cells, lines))
        release(cells)
        if large_buckets.isEmpty():
            release(lines, large_buckets)
            return initial_roots

        unresolved = store(
            _with_component_status(
                tiled.where(F.col("n_tiles") > 1).join(initial_roots, "node", "left")
            )
        )
        needs_rebucketing = F.col("n_strays") > self.tile_size
        members = unresolved.where(~needs_rebucketing).withColumn("hosts", F.lit(True))
        if not unresolved.where(needs_rebucketing).isEmpty():
            members = members.unionByName(
                self._by_rarest_shingles(unresolved.where(needs_rebucketing), lines)
            )
        cross_tile_cells = store(self._cells_across_tiles(members))
        release(large_buckets, unresolved)
        if cross_tile_cells.isEmpty():
            release(lines, cross_tile_cells)
            return initial_roots
        roots = connected_components(
            initial_roots.unionAll(self._verify(cross_tile_cells, lines))
        )
        release(lines, initial_roots, cross_tile_cells)
        return roots

    def _by_rarest_shingles(self, members: DataFrame, lines: DataFrame) -> DataFrame:
        """Return stored per-shingle buckets such that any two similar lines in different components share one."""
        threshold = exact_threshold(self.threshold)
        selected = store(
            lines.select("node", "line").join(
                members.select("node", "root", "length").distinct(), "node"
            )
        )
        prefixes = store(
            expand_struct(
                selected, _rare_shingle_prefix(selected, self.width, threshold)
            ).drop("line")
        )
        entries = prefix_entries(
            prefixes,
            threshold,
            "node",
            "root",
            "length",
            F.xxhash64("root").alias("component"),
        )
        candidates = filter_candidate_entries(entries, "component").withColumns(
            {"bucket": F.col("rank"), "hosts": is_index_entry()}
        )
        buckets = store(_with_component_status(candidates, "hosts"))
        release(selected, prefixes)
        return buckets

    def _large_groups(self, members: DataFrame, *keys: str) -> DataFrame:
        """Return ``n_tiles`` for each group that needs more than one tile."""
        tiles_needed = F.greatest(
            F.count("*") / self.tile_size, F.sum("length") / _TILE_CHARACTERS
        )
        return (
            members.groupBy(*keys)
            .agg(F.ceil(tiles_needed).alias("n_tiles"))
            .where(F.col("n_tiles") > 1)
        )

    def _cells_within_tiles(self, tiled: DataFrame) -> DataFrame:
        """Build a cell (a group of lines to compare pairwise) from each tile.

        Near duplicates collide in many bands, so small tiles with the same first line, one per band, are merged.
        """
        tiles = _aggregate_tiles(tiled)
        is_small = (F.size("nodes") <= self.tile_size / 4) & (
            F.col("length") <= _TILE_CHARACTERS / self.banding.bands
        )
        merged = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("nodes")))
        ).alias("nodes")
        return tiles.groupBy(
            F.when(is_small, F.slice("nodes", 1, 1))
            .otherwise(F.col("nodes"))
            .alias("key")
        ).agg(merged)

    def _cells_across_tiles(self, members: DataFrame) -> DataFrame:
        """Pair a bucket's tiles into cells, unless both are in its largest component or neither has ``hosts`` set."""
        tiles = _aggregate_tiles(
            _assign_tiles(
                members, self._large_groups(members, *_ROLE_COLUMNS), *_ROLE_COLUMNS
            ),
            *_ROLE_COLUMNS,
        )
        in_main = F.col("in_main")
        is_indexed = F.col("hosts")
        # Include the partner's role in the join key to avoid joining every pair of tiles and filtering afterwards.
        roles = F.array(
            *(F.struct(*map(F.lit, role)) for role in product((False, True), repeat=2))
        )
        partner_roles = F.filter(
            roles, lambda role: is_indexed | (role["col1"] & role["col2"])
        )
        probe_tiles = tiles.where(~in_main).select(
            "tile", "nodes", "bucket", F.inline(partner_roles)
        )
        cells = probe_tiles.toDF("own", "strays", *_ROLE_COLUMNS).join(
            tiles, list(_ROLE_COLUMNS)
        )
        cells = cells.where(in_main | ~is_indexed | (F.col("own") <= F.col("tile")))
        nodes = F.sort_array(F.array_union("strays", "nodes")).alias("nodes")
        return cells.select(nodes).where(F.size("nodes") > 1).distinct()

    def _verify(self, cells: DataFrame, lines: DataFrame) -> DataFrame:
        """Return enough edges to connect all similar lines within each cell's ``nodes``."""
        cell_id = F.xxhash64("nodes").alias("cell")
        members = cells.select(cell_id, F.explode("nodes").alias("node"))
        member_list = F.collect_list(F.struct("node", "line")).alias("members")
        texts = members.join(lines, "node").groupBy("cell").agg(member_list)
        texts = texts.select(
            F.col("members.node").alias("nodes"),
            F.array_join("members.line", "\n").alias("lines"),
        )
        find_edges = partial(_link_cells, self.width, exact_threshold(self.threshold))
        return texts.mapInArrow(find_edges, "node binary, partner binary")


def _near_duplicate_candidates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(node, line, buckets)`` per distinct line that shares a bucket, reading its first occurrence's text."""
    first_occurrence = F.min(
        F.struct(F.array_min("places").alias("place"), "buckets")
    ).alias("first")
    near_candidates = (
        candidates.where(F.size("buckets") > 0).groupBy("node").agg(first_occurrence)
    )
    line_refs = near_candidates.select(
        "first.place.*", "node", "first.buckets"
    ).groupBy(*doc_key_columns())
    line_refs = line_refs.agg(
        F.collect_list(F.struct("node", "number", "buckets")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: F.struct(ref["node"], lines[ref["number"]], ref["buckets"]),
        )

    texts = select_with_doc_key(docs, "text").dropDuplicates(list(doc_key_columns()))
    return (
        texts.join(line_refs, list(doc_key_columns()))
        .select(F.inline(let(_split_text_column(), extract_lines)))
        .toDF("node", "line", "buckets")
    )


def _assign_tiles(members: DataFrame, large_groups: DataFrame, *keys: str) -> DataFrame:
    tile_id = F.xxhash64(*keys, F.pmod(F.xxhash64(*keys, "node"), F.col("n_tiles")))
    return (
        join_group_summary(members, large_groups, keys, "left")
        .fillna(1, "n_tiles")
        .withColumn("tile", tile_id)
    )


def _with_component_status(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the members of buckets with multiple components, adding ``in_main`` and ``n_strays``.

    ``in_main`` flags members of the bucket's largest component, and ``n_strays`` counts the members outside it.
    """
    members = members.select(
        "bucket",
        "node",
        "length",
        F.coalesce("root", "node").alias("root"),
        *extra_columns,
    )
    sizes = members.groupBy("bucket", "root").count()
    main_root = F.max(F.struct("count", "root"))["root"]
    n_outside = F.sum("count") - F.max("count")
    summary = (
        sizes.groupBy("bucket")
        .agg(main_root.alias("main"), n_outside.alias("n_strays"))
        .where(F.col("n_strays") > 0)
    )
    return (
        join_group_summary(members, summary, ["bucket"])
        .withColumn("in_main", F.col("root") == F.col("main"))
        .drop("main")
    )


def _rare_shingle_prefix(lines: DataFrame, width: int, threshold: Fraction) -> Column:
    """Compute each line's ``size``, ``n_shared`` and ``prefix``, ordering shingles by their frequency in ``lines``.

    Prefix filtering is exact under any global order, so shingles are counted in a fixed-size table indexed by the
    high bits of their hashes.
    """
    shift = 64 - _FREQUENCY_BITS

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["line"])
        ):
            np.add.at(
                counts, character_shingles(chunk.to_pylist(), width).values >> shift, 1
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        lines.select("line")
        .mapInArrow(count_shingles, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(1 << _FREQUENCY_BITS, np.float32)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        sets = character_shingles(texts.to_pylist(), width).distinct()
        ordered = Ragged(
            sets.values[np.lexsort((frequencies[sets.values >> shift], sets.owners))],
            sets.offsets,
        )
        max_unmatched = (
            sets.sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefixes = ordered.where(ordered.positions <= ordered.spread(max_unmatched))
        fields = [
            sets.sizes,
            sets.sizes,
            prefixes.to_arrow(pa.array(prefixes.values.view(np.int64))),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "n_shared", "prefix"])

    return apply_text_udf(
        compute_prefixes, "size long, n_shared long, prefix array<long>", "line"
    )


def _link_cells(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["nodes"].flatten()
        for chunk in iter_chunks(batch["lines"]):
            roots = _find_cell_roots(
                [cell.split("\n") for cell in chunk.to_pylist()], width, threshold
            )
            yield pa.record_batch(
                {"node": nodes[: len(roots)], "partner": nodes.take(roots)}
            )
            nodes = nodes[len(roots) :]


def _find_cell_roots(
    cells: list[list[str]], width: int, threshold: Fraction
) -> np.ndarray:
    """Map each line to the first line of its component within its cell, using indices into the flattened cells."""
    shingles = character_shingles([line for cell in cells for line in cell], width)
    bounds = running_total(np.array([len(cell) for cell in cells]))
    return find_local_roots(
        len(shingles), *find_similar_pairs_in_groups(shingles, bounds, threshold)
    )


class _BundleIndex(NamedTuple):
    """Line metadata for a bundle of documents, excluding the text.

    ``digests`` identifies the distinct lines that contain a word. ``codes`` maps each document line to an index in
    ``digests``, or -1, and ``offsets`` gives the start of each document. ``crowded_lines`` and ``crowded_keys`` are
    parallel arrays of the lines and band keys that collide within the bundle.
    """

    digests: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    doc_order: np.ndarray
    text_hash: np.ndarray
    crowded_lines: np.ndarray
    crowded_keys: np.ndarray

    def packed(self) -> bytes:
        buffer = io.BytesIO()
        for values in self:
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def unpack(cls, payload: bytes) -> "_BundleIndex":
        buffer = io.BytesIO(payload)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def places(self, line_mask: np.ndarray) -> pa.ListArray:
        """Return the occurrences (document key and line number) of each line selected by ``line_mask``."""
        codes = Ragged(self.codes, self.offsets)
        indices = np.flatnonzero(line_mask[self.codes] & (self.codes >= 0))
        _, by_line = group_by(self.codes[indices], indices)
        doc_indices = codes.owners[by_line.values]
        line_numbers = codes.positions[by_line.values].astype(np.int32)
        fields = {
            "doc_order": self.doc_order[doc_indices],
            "text_hash": self.text_hash[doc_indices],
            "number": line_numbers,
        }
        return by_line.to_arrow(pa.record_batch(fields).to_struct_array())


def _digest_tags(digests: np.ndarray) -> np.ndarray:
    """Return the last 32 bits of each digest, with the flag bits cleared."""
    return digests.view(np.uint32)[:, 3] & ~_FLAGS


def _distinct_lines(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct lines that contain a word, and each text's dictionary codes (-1 for all other lines)."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(encoded.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    codes = np.where(has_word, has_word.cumsum() - 1, -1).astype(np.int32)[
        encoded.indices.to_numpy()
    ]
    return encoded.dictionary.filter(has_word), Ragged(codes, lines.offsets.to_numpy())


@dataclass(frozen=True)
class _BandSearch:
    """Hashes a task's texts in bundles of about ``bundle_bytes`` to find exact duplicates and band key collisions.

    Each bundle emits one message per bucket, whose records hold a key's low 32 bits followed by a tag. The bundle's
    index is emitted under a negative bucket id so that it can be grouped with the replies later.
    """

    width: int
    banding: LshBanding
    n_buckets: int
    bundle_bytes: int

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for bundle_number, bundle in enumerate(self._bundles(batches)):
            lines, codes = _distinct_lines(bundle["text"])
            if len(lines):
                bundle_id = partition_id << 32 | bundle_number
                index, keys, tags = self._sign(bundle, lines, codes)
                buckets, records = group_by(
                    (keys >> 32).view(np.int64), keys << 32 | tags
                )
                yield _build_message_batch(
                    np.full(len(buckets), bundle_id), buckets, records
                )
                index_bucket = -1 - hash((partition_id, bundle_number)) % self.n_buckets
                yield pa.record_batch(
                    {
                        "bundle": [bundle_id],
                        "bucket": [index_bucket],
                        "records": [index.packed()],
                    }
                )

    def _bundles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            for chunk in iter_chunks(batch["text"], math.ceil(self.bundle_bytes / 8)):
                buffered.append(batch[: len(chunk)])
                batch = batch[len(chunk) :]
                if sum(rows.nbytes for rows in buffered) >= self.bundle_bytes:
                    yield pa.concat_batches(buffered)
                    buffered = []
        if buffered:
            yield pa.concat_batches(buffered)

    def _keys(self, lines: pa.Array) -> Ragged:
        keys = [
            self.banding.keys(chunk.to_pylist(), self.width).ravel()
            for chunk in iter_chunks(lines)
        ]
        keys = compute_fingerprints(np.concatenate(keys), self.n_buckets)
        return Ragged.of_sizes(keys, np.full(len(lines), self.banding.bands))

    def _sign(
        self, bundle: pa.RecordBatch, lines: pa.Array, codes: Ragged
    ) -> tuple[_BundleIndex, np.ndarray, np.ndarray]:
        """Return the bundle's index, the keys to emit and their tags.

        Each distinct band key appears once, with the tag of one of its lines. Each line's tag also appears under a
        digest key, which detects exact duplicates in other bundles.
        """
        digests = b"".join(map(xxh3_128_digest, lines.cast(pa.binary()).to_pylist()))
        digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        tags = _digest_tags(digests)
        bands = self._keys(lines)
        band_keys, postings = group_by(bands.values, bands.owners.astype(np.int32))
        is_shared = postings.sizes > 1
        band_tags = tags[postings.values[postings.offsets[:-1]]] | is_shared * _CROWDED

        collisions = postings.values[postings.spread(is_shared)], band_keys[
            is_shared
        ].repeat(postings.sizes[is_shared])
        doc_keys = bundle["doc_order"].to_numpy(), bundle["text_hash"].to_numpy()
        index = _BundleIndex(
            digests, codes.values, codes.offsets, *doc_keys, *collisions
        )
        digest_keys = compute_fingerprints(digests[:, 0], self.n_buckets)
        return (
            index,
            np.concatenate([band_keys, digest_keys]),
            np.concatenate([band_tags, tags | _OWN_KEY]),
        )


def _build_message_batch(
    bundles: np.ndarray, buckets: np.ndarray, records: Ragged
) -> pa.RecordBatch:
    payloads = to_binary_array(
        Ragged(records.values.view(np.uint8), records.offsets * 8)
    ).cast(pa.binary())
    return pa.record_batch({"bundle": bundles, "bucket": buckets, "records": payloads})


def _records(parcels: pa.Table) -> Ragged:
    payloads = raw_bytes(parcels["records"].combine_chunks())
    return Ragged(payloads.values.view(np.uint64), payloads.offsets // 8)


def _filter_shared_keys(parcels: pa.Table) -> pa.Table:
    """Keep the records whose band key is shared by different lines or whose digest key occurs more than once."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    records = _records(parcels)
    _, by_key = group_by(
        (records.values >> 32).astype(np.uint32), np.arange(len(records.values))
    )
    sizes = by_key.sizes
    shared_indices = by_key.values[(sizes > 1).repeat(sizes)]
    tags = Ragged.of_sizes(
        records.values[shared_indices].astype(np.uint32), sizes[sizes > 1]
    )
    tags_differ = tags.spread(tags.reduce(np.minimum) < tags.reduce(np.maximum))
    flags = tags.values & _FLAGS

    reply_mask = np.zeros(len(records.values), bool)
    reply_mask[shared_indices] = (flags == _OWN_KEY) | (
        tags_differ & (flags != _CROWDED)
    )
    replies = records.where(reply_mask)
    reply_batch = _build_message_batch(
        parcels["bundle"].to_numpy(), parcels["bucket"].to_numpy(), replies
    )
    return pa.Table.from_batches([reply_batch.filter(replies.sizes > 0)])


def _resolve_candidate_lines(parcels: pa.Table) -> pa.Table:
    """Use a bundle's index and replies to find its lines that are duplicated or share a band key."""
    is_index = parcels["bucket"].to_numpy() < 0
    index = _BundleIndex.unpack(parcels["records"].filter(is_index)[0].as_py())
    replies = parcels.filter(~is_index)
    records = _records(replies)
    tags = _digest_tags(index.digests)
    n_lines = len(index.digests)
    keys = (
        records.spread(replies["bucket"].to_numpy().astype(np.uint64)) << 32
        | records.values >> 32
    )
    unique_tags, postings = group_by(tags, np.arange(n_lines))
    tag_indices = np.searchsorted(
        unique_tags, records.values.astype(np.uint32) & ~_FLAGS
    )
    # On a tag collision, the reply applies to every line with that tag.
    matches = Ragged.ranges(postings.offsets[tag_indices], postings.sizes[tag_indices])
    lines = postings.values[matches.values]
    is_band_key = matches.spread(records.values & _OWN_KEY == 0)

    band_lines = np.concatenate([lines[is_band_key], index.crowded_lines])
    keys = np.concatenate([matches.spread(keys)[is_band_key], index.crowded_keys])
    n_shared = np.bincount(band_lines, minlength=n_lines)
    is_candidate = (n_shared > 0) | (np.bincount(index.codes[index.codes >= 0]) > 1)
    is_candidate[lines] = True
    return pa.table(
        {
            "node": pa.array(
                [digest.tobytes() for digest in index.digests[is_candidate]],
                pa.binary(),
            ),
            "buckets": Ragged.of_sizes(
                keys[np.lexsort((keys, band_lines))].view(np.int64),
                n_shared[is_candidate],
            ).to_arrow(),
            "places": index.places(is_candidate),
        }
    )


def _split_text_column() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _aggregate_tiles(tiled: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``nodes`` and ``length`` per tile. Grouping by tile alone distributes a bucket across tasks."""
    nodes = F.sort_array(F.collect_list("node")).alias("nodes")
    return tiled.groupBy("tile").agg(
        nodes,
        F.sum("length").alias("length"),
        *(F.first(key).alias(key) for key in keys),
    )


def _find_lines_to_remove(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``removed_lines`` per affected document. Even a very frequent line takes only one row per bundle."""
    lines = candidates.join(components, "node", "left").select(
        "places", F.coalesce("root", "node").alias("root")
    )
    first_occurrences = lines.groupBy("root").agg(
        F.min(F.array_min("places")).alias("first")
    )
    duplicates = join_group_summary(lines, first_occurrences, ["root"]).select(
        F.inline(F.array_remove("places", F.col("first")))
    )
    return duplicates.groupBy(*doc_key_columns()).agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )
