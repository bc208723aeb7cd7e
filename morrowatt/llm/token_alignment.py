"""Align two tokenizers on a corpus, for distillation between models with different vocabularies.

Token end offsets shared by both tokenizers split a text into *groups*. A *link* is a pair of tokens whose byte ranges
overlap. Both are computed by a galloping intersection of the two lists of end offsets.

When neither tokenizer merges a word with the space after it, texts are split at those spaces into *segments*. A task
encodes each distinct segment once and aligns it once per block of texts, which gives the same tokens for far less work.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.llm.frames import (
    join_group_summary,
    temp_column_name,
    store,
    expand_struct,
)
from morrowatt.llm.galloping import intersect_end_offsets
from morrowatt.llm.hashing import to_binary_array, iter_chunks, raw_bytes
from morrowatt.llm.ragged import Ragged, running_total
from morrowatt.llm.vocabularies import Encoder, Vocabulary
from morrowatt.workspace import release

ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<start: int, end: int>>",
    "groups": "string",
    "pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}

# 68 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 4_000_000

_PAIR_COLUMNS = ["a_id", "b_id"]
_SPACE_BYTE = 32


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the output of tokenizers ``a`` and ``b``. Each text is prefixed with a space before encoding.

    A task processes ``block_bytes`` of text at a time and caches up to ``memo_bytes`` of segments and tokens.
    """

    a: Vocabulary
    b: Vocabulary
    block_bytes: int = 2 << 20
    memo_bytes: int = 32 << 20

    def align(
        self, docs: DataFrame, fields: Sequence[str] = tuple(ALIGNMENT_FIELDS)
    ) -> DataFrame:
        """Add the requested alignment ``fields`` as columns, without a shuffle.

        - ``a_ids`` and ``b_ids``: the token ids. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts.
        - ``overlaps``: for each A token, the half-open range of linked B tokens.
        - ``groups``: the token ids of all groups, formatted as ``a1,a2|b1;a3|b2,b3``.
        - ``pairs``: the sorted distinct pairs of linked ids, each with its link count.

        Texts are never truncated. A text that is null, empty, or does not round-trip byte for byte through both
        tokenizers has no tokens and gets zeros, empty arrays and an empty string. All rows, including duplicates,
        and all other columns are preserved.
        """
        alignment_schema = StructType.fromDDL(
            ", ".join(f"{name} {ALIGNMENT_FIELDS[name]}" for name in fields)
        )
        input_df = docs.drop(*fields)
        arrow_schema = to_arrow_schema(alignment_schema)

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = _Memo(self.a.load(), self.b.load(), self.memo_bytes)
            for batch in batches:
                for aligned in self._aligned(
                    batch["text"].cast(pa.large_string()).fill_null(""), cache
                ):
                    rows = batch[: len(aligned)]
                    batch = batch[len(aligned) :]
                    for field in arrow_schema:
                        rows = rows.append_column(
                            field,
                            pa.array(getattr(aligned, field.name)()).cast(field.type),
                        )
                    yield rows

        # Use temporary names, because some valid column names cannot be passed to the Python worker.
        renamed_df = input_df.toDF(
            *(
                name if name == "text" else temp_column_name("column")
                for name in input_df.columns
            )
        )
        return renamed_df.mapInArrow(
            align_batches, StructType([*renamed_df.schema, *alignment_schema])
        ).toDF(*input_df.columns, *fields)

    def _aligned(self, texts: pa.Array, cache: "_Memo") -> Iterator["_AlignedTexts"]:
        for block in iter_chunks(texts, self.block_bytes):
            distinct_segments, codes = _split_into_segments(
                block, cache.a.stops_at_spaces and cache.b.stops_at_spaces
            )
            segments = _AlignedSegments(distinct_segments, cache)
            codes = codes.where(
                codes.spread(codes.total(segments.a_ids.sizes[codes.values] == 0) == 0)
            ).to_arrow()
            for chunk in iter_chunks(block):
                yield _AlignedTexts(segments, Ragged.from_arrow(codes[: len(chunk)]))
                codes = codes[len(chunk) :]


def _split_into_segments(
    texts: pa.Array, split_on_spaces: bool
) -> tuple[pa.LargeBinaryArray, Ragged]:
    """Return the distinct segments, each starting with a space, and each text's indices into them."""
    text_bytes = raw_bytes(texts)
    data = np.insert(
        text_bytes.values, text_bytes.offsets[:-1][text_bytes.sizes > 0], _SPACE_BYTE
    )
    offsets = text_bytes.offsets + running_total(text_bytes.sizes > 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        spaces = np.flatnonzero(data == _SPACE_BYTE)
        prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
        # Consecutive whitespace is tokenized together. In UTF-8, all non-ASCII whitespace starts with C2 or E1 to E3.
        is_boundary[spaces] = (
            (prev1 > _SPACE_BYTE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        # Keep a trailing space with its word, since SentencePiece adds no leading space to an empty text.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(Ragged(data, boundaries)).dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


class _Memo:
    """Per-task cache of token ids by segment. It never evicts, as the first segments seen include the frequent ones."""

    def __init__(self, a: Encoder, b: Encoder, capacity: int):
        self.a, self.b, self._capacity = a, b, capacity
        self._known = self._encode(pa.array([], pa.large_binary()))

    def ids(self, segments: pa.LargeBinaryArray) -> list[Ragged]:
        """Return the A and B ids of distinct segments. Both are empty if either tokenizer fails to round-trip."""
        hits = self._known.filter(pc.is_in(self._known["stretch"], segments))
        misses = self._encode(
            segments.filter(pc.invert(pc.is_in(segments, hits["stretch"])))
        )
        if self._known.nbytes < self._capacity:
            self._known = pa.concat_tables([self._known, misses])
        tokens = pa.concat_tables([hits, misses])
        tokens = tokens.take(pc.index_in(segments, tokens["stretch"]))
        return [Ragged.from_arrow(tokens[side].combine_chunks()) for side in "ab"]

    def _encode(self, segments: pa.LargeBinaryArray) -> pa.Table:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        a_ids, b_ids = self.a.ids(texts), self.b.ids(texts)
        is_lossless = self.a.spells(a_ids, segments) & self.b.spells(b_ids, segments)
        a_ids, b_ids = (
            ids.where(ids.spread(is_lossless)).to_arrow() for ids in (a_ids, b_ids)
        )
        return pa.table({"stretch": segments, "a": a_ids, "b": b_ids})


class _AlignedSegments:
    """Tokens, groups and links of distinct segments."""

    def __init__(self, segments: pa.LargeBinaryArray, cache: _Memo):
        self.a_ids, self.b_ids = cache.ids(segments)
        end_offsets = cache.a.ends(self.a_ids), cache.b.ends(self.b_ids)
        self.last_a, self.last_b, self.linked_a, self.linked_b = intersect_end_offsets(
            *end_offsets
        )

    @cached_property
    def groups(self) -> pa.StringArray:
        def format_ids(ids: Ragged, last_indices: Ragged) -> pa.StringArray:
            grouped = Ragged(ids.values, np.append(0, last_indices.values + 1))
            return pc.binary_join(
                grouped.to_arrow(pa.array(ids.values).cast(pa.string())), ","
            )

        groups = pc.binary_join_element_wise(
            format_ids(self.a_ids, self.last_a),
            format_ids(self.b_ids, self.last_b),
            "|",
        )
        return pc.binary_join(self.last_a.to_arrow(groups), ";")

    @cached_property
    def pairs(self) -> tuple[np.ndarray, Ragged]:
        """The sorted distinct id pair keys, and each link's index into them."""
        keys = _pair_keys(
            self.a_ids.values[self.linked_a.values],
            self.b_ids.values[self.linked_b.values],
        )
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        return distinct_keys, Ragged(key_indices, self.linked_a.offsets)

    @cached_property
    def overlaps(self) -> Ragged:
        """For each A token, the half-open range of linked B tokens, relative to the segment."""
        local_indices = self.linked_b.values - self.linked_b.spread(
            self.b_ids.offsets[:-1]
        )
        bounds = running_total(np.bincount(self.linked_a.values))
        return Ragged(
            np.column_stack(
                [local_indices[bounds[:-1]], local_indices[bounds[1:] - 1] + 1]
            ),
            self.a_ids.offsets,
        )


@dataclass(frozen=True)
class _AlignedTexts:
    """Texts encoded as rows of segment indices. Each alignment field is built by the method of the same name."""

    stretches: _AlignedSegments
    codes: Ragged

    def __len__(self) -> int:
        return len(self.codes)

    def _count(self, per_segment: Ragged) -> np.ndarray:
        return self.codes.total(per_segment.sizes[self.codes.values])

    def _chain(self, per_segment: Ragged) -> Ragged:
        indices = Ragged.ranges(
            per_segment.offsets[self.codes.values], per_segment.sizes[self.codes.values]
        )
        return Ragged(
            per_segment.values[indices.values], indices.offsets[self.codes.offsets]
        )

    def n_a(self) -> np.ndarray:
        return self._count(self.stretches.a_ids)

    def n_b(self) -> np.ndarray:
        return self._count(self.stretches.b_ids)

    def n_groups(self) -> np.ndarray:
        return self._count(self.stretches.last_a)

    def n_links(self) -> np.ndarray:
        return self._count(self.stretches.linked_a)

    def a_ids(self) -> pa.Array:
        return self._chain(self.stretches.a_ids).to_arrow()

    def b_ids(self) -> pa.Array:
        return self._chain(self.stretches.b_ids).to_arrow()

    def overlaps(self) -> pa.Array:
        b_offsets = running_total(self.stretches.b_ids.sizes[self.codes.values])
        shifts = b_offsets[:-1] - self.codes.spread(b_offsets[self.codes.offsets[:-1]])
        ranges = self._chain(self.stretches.overlaps)
        bounds = ranges.values.T + shifts.repeat(
            self.stretches.a_ids.sizes[self.codes.values]
        )
        return ranges.to_arrow(
            pa.StructArray.from_arrays(list(bounds), ["start", "end"])
        )

    def groups(self) -> pa.Array:
        return pc.binary_join(
            self.codes.to_arrow(self.stretches.groups.take(self.codes.values)), ";"
        )

    def pairs(self) -> pa.Array:
        keys, per_segment = self.stretches.pairs
        links = self._chain(per_segment)
        row_pair_keys, n_links = np.unique(
            links.owners << 32 | links.values, return_counts=True
        )
        row_pairs = Ragged(
            keys[row_pair_keys & 0xFFFFFFFF],
            np.searchsorted(row_pair_keys, np.arange(len(self) + 1) << 32),
        )
        columns = [row_pairs.values >> 32, row_pairs.values & 0xFFFFFFFF, n_links]
        return row_pairs.to_arrow(
            pa.StructArray.from_arrays(columns, [*_PAIR_COLUMNS, "n_links"])
        )


def _pair_keys(
    a_ids: np.ndarray | pa.Array, b_ids: np.ndarray | pa.Array
) -> np.ndarray:
    return np.asarray(a_ids, np.int64) << 32 | np.asarray(b_ids)


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the ``pairs`` of all rows into a vocabulary mapping: ``(a_id, b_id, count, is_best)``.

    ``count`` is the number of rows containing the pair, including duplicate rows. ``is_best`` flags the highest
    count per A id, including ties. Pairs are pre-aggregated before the shuffle, so frequent ones do not cause skew.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.Table.from_struct_array(batch["pairs"].flatten())
            yield from pairs.group_by(_PAIR_COLUMNS, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    partial_counts = aligned_df.select("pairs").mapInArrow(
        count_pairs, "a_id int, b_id int, count_all long"
    )
    counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("count_all").alias("count")
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def add_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` by summing :func:`pair_counts` statistics over each row's links.

    Rows without links get zeros. All rows and other columns are preserved. The counts are broadcast if there are at
    most ``max_broadcast_pairs`` pairs and joined otherwise, with the same result.
    """
    row_id_col = temp_column_name("row")
    stored_df = store(
        aligned_df.drop("n_best", "count_sum").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    counts = store(pair_counts(stored_df))
    if counts.count() > max_broadcast_pairs:
        return _support_by_join(stored_df, counts, row_id_col).drop(row_id_col)
    result_df = _support_by_broadcast(stored_df.drop(row_id_col), counts.toArrow())
    release(counts)
    return result_df


def _support_by_join(
    aligned_df: DataFrame, counts: DataFrame, row_id_col: str
) -> DataFrame:
    links = join_group_summary(
        aligned_df.select(row_id_col, F.inline("pairs")), counts, _PAIR_COLUMNS
    )
    support = links.groupBy(row_id_col).agg(
        F.sum(F.when(F.col("is_best"), F.col("n_links"))).alias("n_best"),
        F.sum(F.col("count") * F.col("n_links")).alias("count_sum"),
    )
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")
    }
    return aligned_df.join(support, row_id_col, "left").withColumns(zero_filled_cols)


def _support_by_broadcast(aligned_df: DataFrame, counts: pa.Table) -> DataFrame:
    columns = (
        _pair_keys(counts["a_id"], counts["b_id"]),
        counts["is_best"].to_numpy(),
        counts["count"].to_numpy(),
    )
    order = np.argsort(columns[0])
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        [column[order] for column in columns]
    )

    def compute_support(pairs: pa.Array) -> pa.Array:
        keys, *metrics = broadcast_lookup.value
        a_ids, b_ids, n_links = pairs.flatten().flatten()
        links = Ragged.of_sizes(
            n_links.to_numpy(), pc.list_value_length(pairs).fill_null(0)
        )
        encoded = pa.array(_pair_keys(a_ids, b_ids)).dictionary_encode()
        key_indices = np.searchsorted(keys, encoded.dictionary)
        sums = [
            links.total(metric[key_indices][encoded.indices.to_numpy()] * links.values)
            for metric in metrics
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return expand_struct(
        aligned_df, F.arrow_udf(compute_support, "n_best long, count_sum long")("pairs")
    )
