"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). N-grams are
globally ordered by ascending frequency, and the ordering is range-partitioned into fragments. Each set is split into
one segment per fragment. Overlaps are counted per fragment in separate tasks and then summed per pair.

Three exact filters reduce the number of pairs to compare:

- An n-gram unique to one document contributes to no overlap. Documents with the same set size and the same remaining
  n-grams form an *equivalence class*, so any number of exact duplicates or templated documents is compared once.
- Similar sets share one of their rarest n-grams (prefix filtering, see :mod:`morrowatt.llm.prefixes`). These n-grams
  assign classes to *candidate groups* (the ``family`` column), and only tiles that could contain a similar pair are
  compared. Shared boilerplate alone produces no candidate tile pairs.
- Classes close enough to the core of a large group to guarantee pairwise similarity form a *clique*, and are linked
  without being compared.

Candidate groups are split into tiles of bounded size. Each tile pair stores its overlap counts in one matrix, and
emits a link count and one connecting edge per class. Cost is quadratic only in a group's non-clique members.
N-grams are identified by a 57-bit hash; a collision matters only between two sets that are being compared.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.llm.bundles import (
    BUNDLE_BYTES,
    KeyedResponse,
    Bundles,
    KeyedRequest,
    build_fingerprint_request,
    compute_fingerprints,
)
from morrowatt.llm.components import connected_components, find_local_roots
from morrowatt.llm.frames import (
    MAX_DOC_ID,
    doc_key_columns,
    join_group_summary,
    join_lookup,
    row_hash,
    temp_column_name,
    store,
)
from morrowatt.llm.hashing import iter_chunks, shingle_sets, split_words
from morrowatt.llm.overlaps import exact_threshold, is_similar, overlap_matrix
from morrowatt.llm.prefixes import (
    filter_candidate_entries,
    is_index_entry,
    filter_prefix,
    prefix_entries,
)
from morrowatt.llm.ragged import Ragged
from morrowatt.workspace import release

# An n-gram's global rank is the log2 of its frequency, followed by this many hash bits.
_HASH_BITS = 57
_TILE_NGRAMS = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text shorter than ``width`` words is a single n-gram. A null or empty text has no
    n-grams and is never linked. The other settings affect performance only, not the result.
    """

    width: int = 5
    threshold: float = 0.75
    fragments: int = 8
    tile_size: int = 256
    bundle_bytes: int = BUNDLE_BYTES

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``n_links`` (the number of other similar rows) and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component, including its own, or null if there is
        none. Duplicate rows and rows with a null id are linked like any others. Other columns pass through.
        """
        component = F.nullif(F.col("leader.doc_order"), F.lit(MAX_DOC_ID)).alias(
            "component_id"
        )
        return join_lookup(
            docs,
            self._link(docs).select(
                *doc_key_columns(), "n_shingles", component, "n_links"
            ),
            doc_key_columns(),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, with its columns unchanged.

        Duplicate rows are reduced to one. Texts without words are singleton components, so they are also kept.
        """
        canonical_keys = (
            self._link(docs)
            .where(F.col("leader") == F.struct(*doc_key_columns()))
            .select(*doc_key_columns())
        )
        key_col = temp_column_name("key")
        row_num_col = temp_column_name("turn")
        keyed = docs.withColumn(
            key_col,
            F.struct(
                *(column.alias(name) for name, column in doc_key_columns().items())
            ),
        )
        window = Window.partitionBy(key_col).orderBy(row_hash(docs.drop("text")))
        deduped = keyed.withColumn(row_num_col, F.row_number().over(window)).where(
            F.col(row_num_col) == 1
        )
        return deduped.join(
            canonical_keys.select(F.struct(*doc_key_columns()).alias(key_col)),
            key_col,
            "semi",
        ).drop(key_col, row_num_col)

    def _link(self, docs: DataFrame) -> DataFrame:
        """Return each distinct document's set size, link count and canonical document key (``leader``)."""
        threshold = exact_threshold(self.threshold)
        bundles = Bundles(docs, self.bundle_bytes)
        order = _GlobalOrder(self.width, threshold, bundles.count)
        frequencies = bundles.poll(order.count, _frequency_levels, np.uint32, np.uint8)
        sets = store(bundles.apply(order.rank, frequencies, _RANKED_SET_SCHEMA))

        classes = store(_build_equivalence_classes(sets))
        candidate_groups = store(_assign_candidate_groups(classes, threshold))
        members = store(
            _split_out_cliques(candidate_groups, classes, threshold, self.tile_size)
        )
        links = self._links(members, classes, threshold)
        roots = connected_components(links.select("node", "partner"))
        linked_docs = store(
            _expand_to_documents(
                sets, _summarize_class_links(classes, links, roots, threshold)
            )
        )
        release(sets, classes, candidate_groups, members, links, roots)
        return linked_docs

    def _links(
        self, members: DataFrame, classes: DataFrame, threshold: Fraction
    ) -> DataFrame:
        """Return materialized ``(node, partner, n_links)`` rows from the cliques and all candidate tile pairs."""
        tiled = store(_assign_tiles(members, self.tile_size))
        pairs = store(_candidate_tile_pairs(tiled, classes, threshold))

        segments = _build_segments(
            tiled.join(classes.select("node", "ranks"), "node"),
            _compute_pivots(classes, self.fragments),
        )
        segment_pairs = pairs.join(
            segments.toDF("left", "fragment", "left_segments"), "left"
        )
        segment_pairs = segment_pairs.join(
            segments.toDF("right", "fragment", "right_segments"), ["right", "fragment"]
        )
        overlap_counts = F.arrow_udf(_partial_overlaps, "array<int>")(
            "left_segments", "right_segments"
        )
        partials = segment_pairs.select("left", "right", overlap_counts.alias("counts"))
        partials = partials.groupBy("left", "right").agg(
            F.collect_list("counts").alias("partials")
        )

        tile_members = tiled.groupBy("tile").agg(
            F.sort_array(F.collect_list(F.struct("node", "size", "n_docs")))
        )
        enriched = pairs.join(tile_members.toDF("left", "left_roster"), "left")
        enriched = enriched.join(
            tile_members.toDF("right", "right_roster"), "right"
        ).join(partials, ["left", "right"])
        tile_links = enriched.mapInArrow(
            partial(_sum_and_link, threshold),
            "node binary, partner binary, n_links long",
        )
        links = store(tile_links.unionByName(_clique_links(members)))
        release(tiled, pairs)
        return links


_RANKED_SET_SCHEMA = "doc_order long, text_hash long, n_rows long, size long, node binary, ranks array<long>"


@dataclass(frozen=True)
class _GlobalOrder:
    """Ranks a bundle's n-grams by corpus-wide frequency in two passes: count, then rank."""

    width: int
    threshold: Fraction
    n_buckets: int

    def _sets(self, batch: pa.RecordBatch) -> Ragged:
        word_hashes = (
            split_words(pc.ascii_lower(chunk)).hashes
            for chunk in iter_chunks(batch["text"])
        )
        return Ragged.of_rows(
            [row for chunk in word_hashes for row in shingle_sets(chunk, self.width)]
        )

    def count(self, batch: pa.RecordBatch) -> KeyedRequest:
        """Count the rows containing each n-gram, weighting deduplicated rows by their original row count."""
        sets = self._sets(batch)
        n_duplicates = batch["n_rows"].to_numpy() - 1
        fingerprints = compute_fingerprints(sets.values, self.n_buckets)
        keys, counts = np.unique(fingerprints, return_counts=True)
        duplicated = Ragged(fingerprints, sets.offsets).where(
            sets.spread(n_duplicates > 0)
        )
        np.add.at(
            counts,
            np.searchsorted(keys, duplicated.values),
            duplicated.spread(n_duplicates),
        )
        # The join is exact under any ordering shared by all documents, so a one-byte count per bundle is enough.
        return build_fingerprint_request(keys, np.minimum(counts, 255))

    def rank(self, batch: pa.RecordBatch, levels: KeyedResponse) -> pa.Table:
        """Return each set's size and, if it shares enough n-grams to link, its class and sorted shared n-gram ranks."""
        sets = self._sets(batch)
        is_shared, level = levels.find(
            compute_fingerprints(sets.values, self.n_buckets)
        )
        shared = sets.where(is_shared)
        ranks = level.astype(np.int64) << _HASH_BITS | (
            shared.values >> 64 - _HASH_BITS
        ).astype(np.int64)
        is_candidate = (sets.sizes > 0) & is_similar(
            shared.sizes, shared.sizes, sets.sizes, self.threshold
        )
        sorted_ranks = (
            Ragged(ranks, shared.offsets).where(shared.spread(is_candidate)).distinct()
        )
        nodes = [
            (
                hashlib.blake2b(size.tobytes() + row.tobytes(), digest_size=16).digest()
                if len(row)
                else None
            )
            for size, row in zip(sets.sizes, sorted_ranks)
        ]
        # Only one representative document per class needs to store the n-gram ranks.
        is_representative = np.isin(
            np.arange(len(nodes)),
            list({node: row for row, node in enumerate(nodes)}.values()),
        )
        class_ranks = sorted_ranks.to_arrow().take(
            pa.array(np.arange(len(nodes)), mask=~is_representative)
        )
        new_columns = {
            "size": sets.sizes,
            "node": pa.array(nodes, pa.binary()),
            "ranks": class_ranks,
        }
        return pa.table(
            {name: batch[name] for name in ("doc_order", "text_hash", "n_rows")}
            | new_columns
        )


def _frequency_levels(counts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    levels = counts.spread(
        np.ceil(np.log2(counts.total(counts.values))).astype(np.uint8)
    )
    return levels, levels > 0


def _build_equivalence_classes(sets: DataFrame) -> DataFrame:
    class_columns = [
        F.first(name, ignorenulls=True).alias(name) for name in ("size", "ranks")
    ]
    first_doc = F.min(F.struct(*doc_key_columns())).alias("first_doc")
    classes = (
        sets.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n_docs"), first_doc, *class_columns)
    )
    return classes.withColumn("n_shared", F.size("ranks").cast("long"))


def _assign_candidate_groups(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the classes that may link to another class, each with its candidate group id (``family``).

    Each class gets an even hash (``ticket``). Its group id is the minimum hash among the index entries for its prefix
    n-grams. ``kin`` is the same minimum over only the n-grams it is indexed under, and serves as a secondary sort key
    that keeps near-duplicates adjacent among the classes that joined a group through a probe entry.
    """
    class_hash = F.shiftleft(F.xxhash64(F.lit("ticket"), "node"), 1).alias("ticket")
    entries = prefix_entries(
        classes.select("*", filter_prefix(threshold)), threshold, "node", class_hash
    )
    candidates = filter_candidate_entries(
        entries,
        "ticket",
        F.min(F.when(is_index_entry(), F.col("ticket"))).alias("lowest"),
    )
    sort_key = F.min(F.when(is_index_entry(), F.col("lowest"))).alias("kin")
    assignments = candidates.groupBy("node").agg(
        F.min("lowest").alias("family"), sort_key
    )
    return classes.select("node", "n_docs", "size", "n_shared").join(
        assignments, "node"
    )


def _in_clique() -> Column:
    return F.col("family").bitwiseAND(1) == 1


def _split_out_cliques(
    members: DataFrame, classes: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Move the classes of a large group that are guaranteed to be pairwise similar to the next (odd) group id.

    A group's core is the set of n-grams present in more than half of its classes. Two sets containing ``a`` and ``b``
    of the ``c`` core n-grams overlap by at least ``a + b - c``. The similarity test is linear, so if each set passes
    it against itself using this lower bound, the pair passes too.
    """
    large_groups = (
        members.groupBy("family")
        .agg(F.count("*").alias("n_classes"))
        .where(F.col("n_classes") > tile_size)
    )
    ngrams = join_group_summary(members, large_groups, ["family"]).join(
        classes.select("node", "ranks"), "node"
    )
    ngrams = ngrams.select(
        "family", "n_classes", "node", "size", F.explode("ranks").alias("rank")
    )
    core = (
        ngrams.groupBy("family", "n_classes", "rank")
        .count()
        .where(2 * F.col("count") > F.col("n_classes"))
    )
    core_sizes = core.groupBy("family").agg(F.count("*").alias("core_size"))
    core_overlaps = (
        join_group_summary(ngrams, core, ["family", "rank"], "semi")
        .groupBy("family", "node", "size")
        .count()
    )
    meets_bound = is_similar(
        2 * F.col("count") - F.col("core_size"), F.col("size"), F.col("size"), threshold
    )
    clique_members = (
        join_group_summary(core_overlaps, core_sizes, ["family"])
        .where(meets_bound)
        .select("node", F.lit(1).alias("step"))
    )
    new_group_id = F.col("family") + F.coalesce("step", F.lit(0))
    return (
        members.join(clique_members, "node", "left")
        .withColumn("family", new_group_id)
        .drop("step")
    )


def _clique_links(members: DataFrame) -> DataFrame:
    clique_members = members.where(_in_clique())
    cliques = clique_members.groupBy("family").agg(
        F.min("node").alias("partner"), F.sum("n_docs").alias("n_all")
    )
    n_links = (F.col("n_all") - F.col("n_docs")).alias("n_links")
    return join_group_summary(clique_members, cliques, ["family"]).select(
        "node", "partner", n_links
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Add an even ``tile`` id by range-partitioning and sorting the groups, then splitting each into bounded tiles."""

    def add_tile_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_id = TaskContext.get().partitionId() << 34
        current_group_id = None
        n_classes = 0
        n_ngrams = 0
        for batch in batches:
            tile_ids = []
            for group_id, n_shared in zip(
                batch["family"].to_pylist(), batch["n_shared"].to_pylist()
            ):
                if (
                    group_id != current_group_id
                    or n_classes == tile_size
                    or n_ngrams >= _TILE_NGRAMS
                ):
                    tile_id = tile_id + 2
                    current_group_id = group_id
                    n_classes = 0
                    n_ngrams = 0
                n_classes = n_classes + 1
                n_ngrams = n_ngrams + n_shared
                tile_ids.append(tile_id)
            yield batch.append_column("tile", pa.array(tile_ids, pa.int64()))

    sort_keys = "family", "kin", "size", "node"
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_members.mapInArrow(
        add_tile_ids, StructType([*members.schema]).add("tile", "long")
    )


def _candidate_tile_pairs(
    tiled: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct ``(left, right)`` tile pairs to compare.

    Tiles in the same clique need no comparison, so each clique is treated as one unit and expanded to tiles at the end.
    """
    units = tiled.withColumn(
        "unit", F.when(_in_clique(), F.col("family")).otherwise(F.col("tile"))
    )
    entries = prefix_entries(
        units.join(classes.select("node", filter_prefix(threshold)), "node"),
        threshold,
        "unit",
    )
    unit_entries = entries.groupBy("rank", "unit").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.bool_or(is_index_entry()).alias("hosts"),
        ((F.count("*") > 1) & (F.col("unit") % 2 == 0)).alias("meets_itself"),
    )
    index_entries = unit_entries.where("hosts").select(
        "rank", F.struct("unit", "size", "reach").alias("host")
    )
    indexed, unit = F.col("host"), F.col("unit")
    size_filter = (indexed["size"] <= F.col("reach")) & (
        F.col("size") <= indexed["reach"]
    )
    matches = unit_entries.join(index_entries, "rank").where(
        size_filter & ((indexed["unit"] != unit) | F.col("meets_itself"))
    )
    pairs = (
        matches.select(
            F.least(indexed["unit"], unit), F.greatest(indexed["unit"], unit)
        )
        .toDF("left", "right")
        .distinct()
    )
    tiles = units.select("unit", "tile").distinct()
    for side in ("left", "right"):
        pairs = join_group_summary(pairs, tiles.withColumnRenamed("unit", side), [side])
        pairs = (
            pairs.withColumn(side, F.col("tile"))
            .select("left", "right")
            .hint("rebalance", side)
        )
    return pairs


def _compute_pivots(classes: DataFrame, n_fragments: int) -> list[int]:
    """Return the rank boundaries of evenly sized fragments. Hashes are uniform within each of the 64 levels."""
    levels = (
        classes.select(F.explode("ranks").alias("rank"))
        .groupBy(F.shiftright("rank", _HASH_BITS))
        .count()
    )
    counts = np.zeros(65)
    for level, count in levels.collect():
        counts[level + 1] = count
    quantiles = np.interp(
        np.arange(1, n_fragments) * counts.sum() / n_fragments,
        counts.cumsum(),
        np.arange(65),
    )
    return [
        0,
        *(min(int(quantile * 2**_HASH_BITS), MAX_DOC_ID) for quantile in quantiles),
        MAX_DOC_ID,
    ]


def _build_segments(tiled: DataFrame, pivots: list[int]) -> DataFrame:
    """Return ``(tile, fragment, segments)`` rows holding each class's ranks within the fragment, ordered by node."""

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))

    exploded = F.posexplode(
        F.array(*(filter_ranks(*bounds) for bounds in pairwise(pivots)))
    ).alias("fragment", "segment")
    grouped = tiled.select("tile", "node", exploded).groupBy("tile", "fragment")
    segments = grouped.agg(
        F.sort_array(F.collect_list(F.struct("node", "segment")))["segment"].alias(
            "segments"
        )
    )
    return segments.where(F.exists("segments", lambda segment: F.size(segment) > 0))


def _partial_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    matrices = [
        overlap_matrix(Ragged.from_arrow(a.values), Ragged.from_arrow(b.values))
        for a, b in zip(left, right)
    ]
    return pa.array([matrix.ravel() for matrix in matrices], pa.list_(pa.int32()))


def _sum_and_link(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name] for name in ("left_roster", "right_roster", "partials"))
        if links := [
            _tile_links(a.values, b.values, counts.values, threshold)
            for a, b, counts in zip(*columns)
        ]:
            yield pa.concat_batches(links)


def _tile_links(
    left: pa.Array, right: pa.Array, partials: pa.Array, threshold: Fraction
) -> pa.RecordBatch:
    """Sum the per-fragment overlaps of two tiles and reduce their similar pairs to one row per linked class."""
    members = pa.concat_arrays([left, right])
    n_left = len(left)
    nodes = members.field("node")
    sizes = members.field("size").to_numpy()
    n_docs = members.field("n_docs").to_numpy()
    overlaps = (
        Ragged.from_arrow(partials)
        .values.reshape(-1, n_left, len(right))
        .sum(axis=0, dtype=np.int64)
    )
    similar = is_similar(
        overlaps, sizes[:n_left, None], sizes[None, n_left:], threshold
    )
    a, b = np.nonzero(np.triu(similar, 1) if nodes[0] == nodes[n_left] else similar)
    b = b + n_left
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, np.append(a, b), n_docs[np.append(b, a)])
    local_roots = nodes.take(find_local_roots(len(members), a, b))
    return pa.record_batch(
        {"node": nodes, "partner": local_roots, "n_links": n_links}
    ).filter(n_links > 0)


def _summarize_class_links(
    classes: DataFrame, links: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(node, n_links, leader)`` for classes with at least one link, including links within the class."""
    external_links = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    similar_within_class = is_similar(
        F.col("n_shared"), F.col("size"), F.col("size"), threshold
    )
    n_links = F.coalesce("outside", F.lit(0)) + F.when(
        similar_within_class, F.col("n_docs") - 1
    ).otherwise(0)
    linked = classes.join(external_links, "node", "left").join(roots, "node", "left")
    linked = linked.select(
        "node",
        "first_doc",
        n_links.alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    canonical_keys = linked.groupBy("root").agg(F.min("first_doc").alias("leader"))
    return join_group_summary(
        linked.where(F.col("n_links") > 0), canonical_keys, ["root"]
    ).select("node", "n_links", "leader")


def _expand_to_documents(sets: DataFrame, linked_classes: DataFrame) -> DataFrame:
    # Many documents have no class. Replace their null join key with a per-document hash to avoid skew.
    join_key = F.coalesce(
        "node", F.xxhash64(*doc_key_columns()).cast("string").cast("binary")
    ).alias("node")
    documents = sets.select(
        *doc_key_columns(), F.col("size").alias("n_shingles"), join_key
    ).distinct()
    defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "leader": F.coalesce("leader", F.struct(*doc_key_columns())),
    }
    return (
        documents.join(linked_classes, "node", "left")
        .withColumns(defaults)
        .drop("node")
    )
