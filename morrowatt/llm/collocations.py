"""Collocation mining: find phrases whose words occur together far more often than separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.llm.frames import join_group_summary
from morrowatt.llm.phrase_counts import PhraseCounter

SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]
_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class CollocationMiner:
    """Scores each frequent multi-word phrase found by ``counter`` by its lowest-scoring split.

    A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, has the Dice coefficient
    ``2a / (l + r)``, expressed in integer millionths. Ties go to the earliest split. A phrase is dropped as a
    fragment if a longer frequent phrase containing it has at least ``fragment_percent`` percent of its count.
    """

    counter: PhraseCounter = PhraseCounter()
    fragment_percent: int = 80

    def mine(self, docs: DataFrame) -> DataFrame:
        """Return ``(lang, phrase, a, l, r, n, score)`` for all collocations; ``n`` is the language's word count.

        A null language maps to ``und``. Null and empty texts are ignored, long texts are not truncated, and duplicate
        rows are all counted. No other column is read. The result is empty if there are no frequent phrases.
        """
        return self.score(self.counter.count(docs))

    def score(self, counts: DataFrame) -> DataFrame:
        """Like :meth:`mine`, but take the output of :meth:`PhraseCounter.count`. Arithmetic is exact for any counts."""
        candidates = counts.where(F.col("n_words") > 1).withColumnRenamed("count", "a")
        phrases = candidates.join(
            _max_extension_counts(candidates), _PHRASE_KEYS, "left"
        )
        phrases = phrases.where(
            F.col("longer").isNull()
            | (100 * _as_decimal("longer") < self.fragment_percent * _as_decimal("a"))
        )
        word_totals = counts.where(F.col("n_words") == 0).select(
            "lang", F.col("count").alias("n")
        )
        return join_group_summary(
            _find_weakest_splits(phrases, counts), word_totals, ["lang"]
        ).select(*_PHRASE_KEYS, "a", "l", "r", "n", "score")


def top_n_per_language(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per language with a 1-based ``rank``, by descending score and count, then phrase.

    Ranks within hash buckets and merges a few buckets per round, so no single task sorts an entire language.
    """
    sort_order = F.desc("score"), F.desc("a"), "phrase"
    n_partitions = int(
        collocations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_round = [1]
    while buckets_per_round[0] < n_partitions:
        buckets_per_round.insert(0, buckets_per_round[0] * _MERGE_FAN_IN)
    for n_buckets in buckets_per_round:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*sort_order)
        collocations = collocations.withColumn(
            "rank", F.row_number().over(window)
        ).where(F.col("rank") <= top_n)
    return collocations.withColumn("rank", F.col("rank").cast("long"))


def _as_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(20, 0)")


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _max_extension_counts(candidates: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, longer)``, the maximum count of a one-word extension. Longer ones cannot exceed it."""
    subphrase = F.explode(
        F.array(*(_slice_phrase(start, F.col("n_words") - 1) for start in (1, 2)))
    ).alias("phrase")
    extension_counts = candidates.where(F.col("n_words") > 2).select(
        "lang", subphrase, "a"
    )
    return extension_counts.groupBy(*_PHRASE_KEYS).agg(F.max("a").alias("longer"))


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Both parts are at least as frequent, so ``counts`` contains them."""
    k = F.col("k")
    splits = candidates.select(
        *_PHRASE_KEYS,
        "a",
        "n_words",
        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"),
    )
    for side, part in {
        "l": _slice_phrase(1, k),
        "r": _slice_phrase(k + 1, F.col("n_words") - k),
    }.items():
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        splits = join_group_summary(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    score = F.call_function(
        "div", 2 * SCORE_SCALE * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    ).alias("score")
    weakest_splits = splits.groupBy(*_PHRASE_KEYS, "a").agg(
        F.min(F.struct(score, k, "l", "r")).alias("cut")
    )
    return weakest_splits.select(*_PHRASE_KEYS, "a", "cut.*")
