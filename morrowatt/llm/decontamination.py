"""Detect benchmark contamination, including variants with different numbers, names and units, in pure Spark SQL.

Documents and benchmark items are normalised to templates: "Ann walks 3 km" and "Mary Jane walks twelve miles" both
become "<name> walks <number> <unit>". Sliding windows of the templates are joined by hash, and matches with the same
alignment are grouped into a passage. A passage is a leak if it matches the item exactly or fills its slots
consistently: values repeated in the item must repeat in the passage, in any spelling, and distinct names stay distinct.

Two simpler token views use the same join to cover cases that templates miss. The word view catches quotes with
different casing or too few literal words. The sentence view catches items too short to match reliably as substrings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm import templates
from morrowatt.llm.frames import (
    select_with_doc_key,
    doc_key_columns,
    let,
    join_lookup,
    temp_column_name,
    store,
)
from morrowatt.workspace import release

_CHUNK_TOKENS = 256
_MIN_LITERALS = 2


class _TokenView(NamedTuple):
    """A tokeniser and the normalisation applied to its tokens before matching. A token may span several words."""

    number: int
    tokens: Callable[[Column], Column]
    kind: Callable[[Column], Column] = lambda token: token

    def keys(self, tokens: Column | str) -> Column:
        return F.transform(tokens, lambda token: F.xxhash64(self.kind(token)))


_TEMPLATE_VIEW = _TokenView(0, templates.tokens, templates.placeholder)
_WORD_VIEW = _TokenView(1, templates.words)
_SENTENCE_VIEW = _TokenView(2, templates.sentences)


@dataclass(frozen=True)
class Decontaminator:
    """Matches windows of ``width`` tokens against a benchmark of ``item_id`` and ``text``, ignoring punctuation.

    Items shorter than ``width`` form a single window. Windows with fewer than two literal words are too generic as
    templates and require an exact match. Items with fewer than ``min_width`` words must match a whole line or sentence.
    In scripts without spaces, each letter counts as a word and the window width is doubled. Items that are null or
    contain no words never match.

    The benchmark index is broadcast if it has at most ``max_broadcast_windows`` rows, and shuffled otherwise.
    """

    width: int = 10
    min_width: int = 6
    max_broadcast_windows: int = 250_000

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and a ``leaks`` array of passages, sorted by their half-open word ranges.

        Each leak has ``start``, ``end``, ``item_id`` and ``reparameterised``, which is true if a slot value differs.
        Windows shared by several items are attributed to the smallest id. Null and empty texts are never flagged.
        All rows and their other columns are preserved, including duplicates and rows with a null id.
        """
        joined_df = join_lookup(docs, self._leaks(docs, benchmark), doc_key_columns())
        leaks = F.col("leaks")
        return joined_df.withColumns(
            {"contaminated": leaks.isNotNull(), "leaks": F.coalesce(leaks, F.array())}
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that :meth:`flag` would mark as contaminated, leaving the schema unchanged."""
        flag_col = temp_column_name("leaking")
        flags_df = self._leaks(docs, benchmark).select(
            *doc_key_columns(), F.lit(True).alias(flag_col)
        )
        return (
            join_lookup(docs, flags_df, doc_key_columns())
            .where(F.col(flag_col).isNull())
            .drop(flag_col)
        )

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Find leaks by probing with each view's shortest window, then matching the widths indexed for that prefix."""
        index = store(self._index(benchmark))
        width_stats = (
            index.groupBy("view").agg(F.min("width"), F.max("width")).collect()
        )
        width_bounds = {view_id: bounds for view_id, *bounds in width_stats} or {
            _WORD_VIEW.number: (self.width, self.width)
        }
        prefix_width = F.coalesce(
            *(
                F.when(F.col("view") == view_id, lower)
                for view_id, (lower, _) in width_bounds.items()
            )
        )
        prefixes = index.select(
            _window_hash(prefix_width).alias("opening"), "width"
        ).distinct()
        entries = index.select(
            _window_hash("width").alias("window"), "kinds", "asked", "item_id", "offset"
        )
        if index.count() <= self.max_broadcast_windows:
            prefixes = F.broadcast(prefixes)
            entries = F.broadcast(entries)

        candidates = _explode_positions(
            select_with_doc_key(docs, "text"), width_bounds
        ).join(prefixes, "opening")
        leaks = store(
            _find_consistent_passages(
                candidates.withColumn("window", _window_hash("width")).join(
                    entries, "window"
                )
            )
        )
        release(index)
        return leaks

    def _index(self, benchmark: DataFrame) -> DataFrame:
        """Build an index with one row per distinct window and view, including templates of the lowercased text."""
        text = F.col("text")
        n_words = F.size(templates.words(text))
        items = benchmark.select("item_id", text, n_words.alias("n_words")).where(
            F.col("n_words") > 0
        )
        width = F.when(
            2 * F.regexp_count(text, F.lit(templates.UNSPACED_SCRIPTS))
            > F.col("n_words"),
            2,
        ).otherwise(1)
        items = items.withColumn("width", width * self.width)
        long_items = items.where(F.col("n_words") >= self.min_width)
        short_items = items.where(F.col("n_words") < self.min_width)

        has_enough_literals = (
            F.size(F.filter("kinds", lambda kind: ~templates.is_slot(kind)))
            >= _MIN_LITERALS
        )
        variants = [
            _build_benchmark_windows(long_items, _TEMPLATE_VIEW).where(
                has_enough_literals
            ),
            _build_benchmark_windows(
                long_items.withColumn("text", F.lower(text)), _TEMPLATE_VIEW
            ).where(has_enough_literals),
            _build_benchmark_windows(long_items, _WORD_VIEW),
            _build_benchmark_windows(
                short_items.withColumn("width", F.col("n_words")), _SENTENCE_VIEW
            ),
        ]
        windows = reduce(
            DataFrame.union,
            (df.withColumn("form", F.lit(i)) for i, df in enumerate(variants)),
        )
        origin = F.min(F.struct("item_id", "form", "offset")).alias("origin")
        deduped_df = windows.groupBy("view", "keys", "kinds", "asked").agg(origin)
        return deduped_df.select(
            "view", "keys", "kinds", "asked", "origin.*", F.size("keys").alias("width")
        )


def _window_hash(width: Column | str, start: Column | int = 1) -> Column:
    return F.xxhash64(
        "view",
        F.slice("keys", start, F.col(width) if isinstance(width, str) else width),
    )


def _lowercase_tokens(tokens: Column | str) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _build_benchmark_windows(items: DataFrame, view: _TokenView) -> DataFrame:
    def build_windows(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - F.col("width") + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(tokens, start, F.col("width")))

    windows = items.select(
        "item_id",
        F.posexplode(let(view.tokens(F.col("text")), build_windows)).alias(
            "offset", "tokens"
        ),
    )
    return windows.select(
        "item_id",
        "offset",
        F.lit(view.number).alias("view"),
        view.keys("tokens").alias("keys"),
        F.transform("tokens", view.kind).alias("kinds"),
        _lowercase_tokens("tokens").alias("asked"),
    )


def _split_into_chunks(view: _TokenView, min_width: int, max_width: int) -> Column:
    """Tokenise the text and split it into overlapping chunks to bound the row size.

    Each chunk records its start offsets. Its ``joins`` array repeats a token's index once per word after the first.
    """

    def get_multiword_indices(chunk_tokens: Column) -> Column:
        if view is _WORD_VIEW:
            return F.array().cast("array<int>")
        repeated = F.transform(
            chunk_tokens,
            lambda token, i: F.array_repeat(i, F.regexp_count(token, F.lit("[ -]"))),
        )
        return F.when(
            F.array_join(chunk_tokens, "").rlike("[ -]"), F.flatten(repeated)
        ).otherwise(F.array())

    def split_tokens(tokens: Column) -> Column:
        def build_chunk(chunk_tokens: Column) -> Column:
            constants = F.lit(view.number).alias("view"), F.lit(min_width).alias(
                "narrowest"
            )
            return F.struct(
                *constants,
                chunk_tokens.alias("tokens"),
                view.keys(chunk_tokens).alias("keys"),
                get_multiword_indices(chunk_tokens).alias("joins"),
            )

        starts = F.sequence(F.lit(1), F.size(tokens) + 1, F.lit(_CHUNK_TOKENS))
        return F.transform(
            starts,
            lambda start: let(
                F.slice(tokens, start, _CHUNK_TOKENS + max_width - 1), build_chunk
            ),
        )

    def with_offsets(chunk: Column, chunk_idx: Column, word_counts: Column) -> Column:
        first_word = F.aggregate(
            F.slice(word_counts, 1, chunk_idx), F.lit(0), lambda acc, x: acc + x
        )
        return chunk.withField("first_token", chunk_idx * _CHUNK_TOKENS).withField(
            "first_word", first_word
        )

    def assign_offsets(chunks: Column) -> Column:
        word_counts = F.transform(
            chunks,
            lambda chunk: _count_prefix_words(F.lit(_CHUNK_TOKENS), chunk["joins"]),
        )
        return let(
            word_counts,
            lambda counts: F.transform(
                chunks, lambda chunk, i: with_offsets(chunk, i, counts)
            ),
        )

    return let(let(view.tokens(F.col("text")), split_tokens), assign_offsets)


def _count_prefix_words(n_tokens: Column, multiword_indices: Column) -> Column:
    """Count the words in the first ``n_tokens`` tokens of a chunk."""
    return n_tokens + F.size(F.filter(multiword_indices, lambda i: i < n_tokens))


def _explode_positions(
    docs: DataFrame, width_bounds: dict[int, tuple[int, int]]
) -> DataFrame:
    """Explode to one row per view, chunk and position ``at``, with its prefix hash ``opening`` and window tokens."""
    view_chunks = (
        _split_into_chunks(view, *width_bounds[view.number])
        for view in (_TEMPLATE_VIEW, _WORD_VIEW, _SENTENCE_VIEW)
        if view.number in width_bounds
    )
    chunks_df = docs.where(F.col("text").isNotNull()).select(
        *doc_key_columns(), F.inline(F.concat(*view_chunks))
    )
    last_start = F.least(F.size("keys") - F.col("narrowest") + 1, F.lit(_CHUNK_TOKENS))
    start = F.col("at")
    max_width = max(upper for _, upper in width_bounds.values())
    return (
        chunks_df.where(last_start > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *doc_key_columns(),
            *("view", "first_token", "first_word", "joins", "at"),
            _window_hash("narrowest", start).alias("opening"),
            *(
                F.slice(name, start, max_width).alias(name)
                for name in ("keys", "tokens")
            ),
        )
    )


def _find_consistent_passages(matches: DataFrame) -> DataFrame:
    """Aggregate window matches into ``leaks`` per document. A passage has at most as many windows as its item."""
    token_offset = F.col("at") - 1
    width = F.col("width")
    start, end = (
        F.col("first_word") + _count_prefix_words(n_tokens, F.col("joins"))
        for n_tokens in (token_offset, token_offset + width)
    )
    matches = matches.withColumns(
        {
            "start": start,
            "end": end,
            "found": _lowercase_tokens(F.slice("tokens", 1, width)),
        }
    )
    aligned_tokens = F.arrays_zip(
        "kinds", "asked", F.transform("found", templates.canonical).alias("meant")
    )
    slots = F.filter(aligned_tokens, lambda slot: templates.is_slot(slot["kinds"]))
    alignment = F.col("first_token") + token_offset - F.col("offset")
    passages = matches.groupBy(
        *doc_key_columns(), "view", "item_id", alignment.alias("alignment")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_or(F.col("asked") == F.col("found")).alias("quoted"),
        F.bool_or(F.col("asked") != F.col("found")).alias("reparameterised"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter("slots", lambda slot: slot["kinds"] == templates.NAME)
    is_consistent = all_distinct(F.col("slots.asked")) & all_distinct(
        name_slots["meant"]
    )
    leaks = F.sort_array(
        F.collect_set(F.struct("start", "end", "item_id", "reparameterised"))
    ).alias("leaks")
    return (
        passages.where(F.col("quoted") | is_consistent)
        .groupBy(*doc_key_columns())
        .agg(leaks)
    )
