"""Compute exact counts of all frequent phrases in a corpus, using HAT-tries that spill sorted runs.

Each task counts the paths of its texts in a trie. When the trie is full, its largest subtrees are spilled as sorted
runs, which are split by *prefix partition*. Each partition's runs are merged, and a phrase's count is the total of its
subtree. Infrequent phrases are pruned during the merge and are never materialized as rows.

Two techniques keep every merge small, regardless of corpus size and skew:

- A path is partitioned by its shortest prefix that is not a *heavy hitter*. Paths under a common word or phrase are
  therefore distributed by their next word, and the few heavy hitters are summed across partitions afterwards.
- A run is split into at most ``fan_out`` parts. If there are more partitions than that, runs are first merged by
  partition range, about ``fan_out`` at a time, and then split again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import store
from morrowatt.llm.hashing import iter_chunks
from morrowatt.llm.hat_trie import Node
from morrowatt.llm.phrase_runs import EMPTY_WORD, Paths
from morrowatt.llm.ragged import group_by
from morrowatt.workspace import release

UNKNOWN_LANGUAGE = "und"

_RUN_SCHEMA = "part long, share long, run binary"
_BATCH_BYTES = 2 << 20
_DICTIONARY_BYTES = 32 << 20
_SAMPLES_PER_PARTITION = 2048
_MIN_SAMPLES = 16
# A heavy hitter prefixes at least one in this many paths, which caps their number per length (16 MB of hashes).
_MAX_HEAVY_HITTERS = 1 << 21


@dataclass(frozen=True)
class PhraseCounter:
    """Counts the phrases of up to ``max_words`` words that occur at least ``min_count`` times in one language.

    ASCII letters are lowercased. Text is split into segments on line breaks and ``.,;:!?``, and into words on spaces
    and tabs. Phrases never cross segment boundaries. The other settings are measured in paths or runs and affect
    only performance, never the result.
    """

    max_words: int = 4
    min_count: int = 30
    container_paths: int = 1 << 16
    trie_paths: int = 1 << 20
    partition_paths: int = 1 << 20
    fan_out: int = 256

    def __post_init__(self):
        if self.max_words < 1 or self.fan_out < 2:
            raise ValueError("max_words must be at least 1, and fan_out at least 2")

    def count(self, docs: DataFrame) -> DataFrame:
        """Return a stored ``(lang, phrase, n_words, count)`` DataFrame. Counts include overlapping occurrences.

        The empty phrase holds each language's total word count, even if it is below ``min_count``. A null language
        becomes ``und``. Null and empty texts are ignored, long texts are not truncated, and duplicate rows are
        counted each time. Only ``lang`` and ``text`` are read.
        """
        language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        texts = docs.select(language.alias("lang"), F.col("text").cast("string"))
        layout = self._layout(texts)
        initial_span, *remaining_spans = layout.spans(self.fan_out)
        spiller = _Spiller(
            self.max_words, self.container_paths, self.trie_paths, layout, initial_span
        )
        runs = spilled = texts.mapInArrow(spiller.runs, _RUN_SCHEMA)
        if remaining_spans:
            # Spill contents depend on row order, so materialize them to stop a task retry from reassigning paths.
            runs = spilled = store(runs)
        for span in remaining_spans:
            runs = _merge_and_partition_runs(runs, layout, span)
        counts = store(_count_frequent_phrases(runs, layout, self.min_count))
        release(spilled)
        return counts

    def _layout(self, texts: DataFrame) -> "_Layout":
        """Choose the partition count and find the heavy-hitter prefixes from a uniform sample of paths."""
        rate = min(_SAMPLES_PER_PARTITION / self.partition_paths, 1.0)
        samples = texts.mapInArrow(
            partial(_sample_prefixes, self.max_words, rate), "prefix long, n_words long"
        )
        samples = store(samples.groupBy("prefix", "n_words").count())
        n_samples = (
            samples.where(F.col("n_words") == 0).agg(F.sum("count")).first()[0] or 1
        )
        n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(
            math.ceil(n_samples / rate / self.partition_paths),
            min(n_tasks, n_samples // _MIN_SAMPLES),
        )
        threshold = max(
            n_samples / n_partitions / 8, n_samples / _MAX_HEAVY_HITTERS, _MIN_SAMPLES
        )
        heavy_hitters = (
            samples.where(F.col("count") >= threshold)
            .select("prefix")
            .toArrow()["prefix"]
            .to_numpy()
        )
        release(samples)
        return _Layout(
            n_partitions,
            texts.sparkSession.sparkContext.broadcast(heavy_hitters.view(np.uint64)),
        )


def _paths(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[Paths]:
    for batch in batches:
        languages = batch["lang"]
        for texts in iter_chunks(batch["text"], _BATCH_BYTES):
            yield Paths.of_texts(texts, languages[: len(texts)], max_words)
            languages = languages[len(texts) :]


def _sample_prefixes(
    max_words: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for paths in _paths(batches, max_words):
        sampled = paths.take(np.flatnonzero(rng.random(len(paths.counts)) < rate))
        for n_words, hashes in enumerate(sampled.prefix_hashes()[:-1]):
            yield pa.record_batch(
                {
                    "prefix": hashes.view(np.int64),
                    "n_words": np.full(len(hashes), n_words),
                }
            )


@dataclass(frozen=True)
class _Layout:
    """Prefix partitioning scheme. ``heavy`` holds the hashes of heavy-hitter prefixes, which span many partitions."""

    n_partitions: int
    heavy: Broadcast

    def spans(self, fan_out: int) -> list[int]:
        """Return the number of partitions a merge covers at each level, decreasing to 1."""
        n_levels = max(math.ceil(math.log(self.n_partitions, fan_out)), 1)
        branching_factor = math.ceil(self.n_partitions ** (1 / n_levels))
        return [branching_factor**level for level in reversed(range(n_levels))]

    def is_heavy(self, prefixes: np.ndarray) -> np.ndarray:
        return pc.is_in(prefixes, pa.array(self.heavy.value)).to_numpy(
            zero_copy_only=False
        )

    def cut(self, run: Paths, span: int, salt: int) -> pa.RecordBatch:
        """Split a run by ranges of ``span`` partitions. ``salt`` selects one of each range's ``span`` merge groups."""
        _, prefix, *longer_prefixes = run.prefix_hashes()
        active_indices = np.arange(len(prefix))
        for hashes in longer_prefixes:
            active_indices = active_indices[self.is_heavy(prefix[active_indices])]
            prefix[active_indices] = hashes[active_indices]
        parts, members = group_by(
            (prefix % self.n_partitions // span).view(np.int64), np.arange(len(prefix))
        )
        payloads = pa.array(
            [run.take(indices).packed() for indices in members], pa.binary()
        )
        return pa.record_batch(
            {"part": parts, "share": np.full(len(parts), salt % span), "run": payloads}
        )


@dataclass(frozen=True)
class _Spiller:
    """Converts a task's texts into sorted runs for merges that each cover ``span`` partitions."""

    max_words: int
    container_paths: int
    trie_paths: int
    layout: _Layout
    span: int

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for subtree in self.subtrees(batches):
            yield self.layout.cut(
                subtree.as_run(), self.span, int(rng.integers(self.span))
            )

    def subtrees(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Paths]:
        """Count paths, evicting subtrees whenever the trie or its dictionary is full and at the end of the input."""
        trie, words = Node(1 + self.max_words, self.container_paths), EMPTY_WORD

        def evict(max_size: int) -> Iterator[Paths]:
            while trie.size > max_size:
                yield Paths(words, *trie.evict_largest())

        for paths in _paths(batches, self.max_words):
            encoded = pa.concat_arrays([words, paths.words]).dictionary_encode()
            trie.add(encoded.indices.to_numpy()[len(words) :][paths.ids], paths.counts)
            words = encoded.dictionary
            if len(words) > self.trie_paths // 2 or words.nbytes > _DICTIONARY_BYTES:
                yield from evict(0)
                trie, words = Node(1 + self.max_words, self.container_paths), EMPTY_WORD
            yield from evict(self.trie_paths)
        yield from evict(0)


def _merge_runs(group: pa.Table) -> Paths:
    return Paths.merged([Paths.unpacked(run) for run in group["run"].to_pylist()])


def _merge_and_partition_runs(runs: DataFrame, layout: _Layout, span: int) -> DataFrame:
    def merge(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [layout.cut(_merge_runs(group), span, group["share"][0].as_py())]
        )

    return runs.groupBy("part", "share").applyInArrow(merge, _RUN_SCHEMA)


def _count_frequent_phrases(
    runs: DataFrame, layout: _Layout, min_count: int
) -> DataFrame:
    def merge(group: pa.Table) -> pa.Table:
        """Return the partition's frequent phrases and its partial counts for languages and heavy hitters."""
        run, tables = _merge_runs(group), []
        for n_words in reversed(range(len(run.ids))):
            run = run.prefixes(n_words)
            is_candidate = (run.counts >= min_count) | layout.is_heavy(
                run.prefix_hashes()[-1]
            )
            selected = (
                run.take(np.flatnonzero(is_candidate & (run.ids[-1] > 0)))
                if n_words
                else run
            )
            lengths = np.full(len(selected.counts), n_words, np.int32)
            tables.append(
                pa.table(
                    [*selected.spelled(), lengths, selected.counts],
                    ["lang", "phrase", "n_words", "count"],
                )
            )
        return pa.concat_tables(tables)

    partial_counts = runs.groupBy("part").applyInArrow(
        merge, "lang string, phrase string, n_words int, count long"
    )
    counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return counts.where((F.col("count") >= min_count) | (F.col("n_words") == 0))
