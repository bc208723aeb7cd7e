"""Quality filtering on document statistics: two fixed rules, then boosted trees with monotonic constraints."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.boosting import Booster, FlatTrees
from morrowatt.llm.frames import apply_text_udf, expand_struct
from morrowatt.llm.hashing import (
    WHITESPACE,
    raw_bytes,
    duplicate_mask,
    split_lines,
    split_words,
    window_hashes,
    window_starts,
)
from morrowatt.llm.ragged import coverage_mask
from morrowatt.llm.training import MAX_ROWS, labelled_sample

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Feature(NamedTuple):
    """A count statistic, optionally divided by the ``per`` statistic.

    ``direction`` is the monotonic constraint on the score: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """

    count: str
    per: str | None
    direction: int


FEATURES = (
    Feature("n_words", None, 1),
    Feature("word_chars", "n_words", 0),
    Feature("n_distinct_words", "n_words", 1),
    Feature("n_short_words", "n_words", 0),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_symbols", "n_words", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", 0),
    Feature("n_punctuation", "word_chars", 0),
    Feature("n_words", "n_lines", 0),
    Feature("n_dup_lines", "n_lines", -1),
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, character and line counts over each full text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a duplicate if it equals
    an earlier one. ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once.
    """
    raw = raw_bytes(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    byte_counts = np.bincount(
        raw.owners * 256 + raw.values, minlength=256 * len(raw)
    ).reshape(-1, 256)

    def count_characters(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    nonblank_lines = lines.hashes.where(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    repeats = window_starts(words.hashes, REPEAT_WIDTH).values[
        duplicate_mask(window_hashes(words.hashes, REPEAT_WIDTH))
    ]
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": words.hashes.sizes,
        "word_chars": raw.sizes - continuation_bytes - count_characters(WHITESPACE),
        "n_distinct_words": words.hashes.distinct().sizes,
        "n_short_words": words.hashes.total(words.ends - words.starts <= 3),
        "n_repeat_words": words.hashes.total(
            coverage_mask(repeats, repeats + REPEAT_WIDTH, len(words.starts))
        ),
        "n_symbols": count_characters(SYMBOLS),
        "n_capitals": count_characters(string.ascii_uppercase),
        "n_digits": count_characters(string.digits),
        "n_punctuation": count_characters(string.punctuation),
        "n_lines": nonblank_lines.sizes,
        "n_dup_lines": nonblank_lines.sizes - nonblank_lines.distinct().sizes,
    }


def build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of :data:`FEATURES`."""
    return np.column_stack(
        [
            statistics[count] / np.maximum(statistics.get(per, 1), 1)
            for count, per, _ in FEATURES
        ]
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    booster: Booster = Booster(),
    max_rows: int = MAX_ROWS,
) -> FlatTrees:
    """Fit boosted trees on at most ``max_rows`` rows of ``labels`` (``doc_id``, and ``label`` 1 for high quality).

    Features are extracted on the executors, so the texts are never collected to the driver. Without labelled
    rows every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(build_feature_matrix(compute_text_statistics(texts))),
            pa.list_(pa.float64()),
        )

    with labelled_sample(docs, labels, max_rows) as sample:
        table = sample.select(
            "doc_id",
            "label",
            apply_text_udf(extract_features, "array<double>").alias("x"),
        ).toArrow()
    table = table.sort_by("doc_id")
    x = np.array(table["x"].to_pylist()).reshape(-1, len(FEATURES))
    return booster.fit(
        x,
        table["label"].to_numpy(),
        np.array([feature.direction for feature in FEATURES]),
    )


def apply_quality_rules(
    docs: DataFrame,
    trees: FlatTrees,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the :data:`REPORTED_STATISTICS`, the model ``score``, ``base_failed`` and ``kept``, without a shuffle.

    A text fails the base rules if it is too short or too repetitive. ``kept`` is true if it passes them and scores
    at least ``min_score``. Null and empty texts have zero counts and fail. All rows, including duplicates, and
    other columns are preserved.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        fields = [
            *(statistics[name] for name in REPORTED_STATISTICS),
            trees.probability(build_feature_matrix(statistics)),
        ]
        return pa.StructArray.from_arrays(fields, [*REPORTED_STATISTICS, "score"])

    scored = expand_struct(
        docs,
        apply_text_udf(
            score_texts,
            "".join(f"{name} long, " for name in REPORTED_STATISTICS) + "score double",
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )
