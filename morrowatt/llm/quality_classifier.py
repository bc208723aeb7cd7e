"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Uses the FTRL-Proximal updates from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Tasks
train in parallel on partitions of the training data, and their states are averaged after every round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import apply_text_udf
from morrowatt.llm.hashing import (
    Spans,
    mix64,
    duplicate_mask,
    split_words,
    window_hashes,
    window_starts,
)
from morrowatt.llm.ragged import Ragged
from morrowatt.llm.training import MAX_ROWS, labelled_sample, sigmoid
from morrowatt.workspace import cached

_INTERCEPT = 0


class SparseRows(NamedTuple):
    """The indices and values of each text's nonzero features."""

    indices: Ragged
    values: np.ndarray


def ngram_features(texts: pa.Array, bits: int) -> SparseRows:
    """Hash the word unigrams and bigrams of each text into ``2 ** bits`` features.

    Each word contributes both its exact spelling and its word shape, so that capitalisation, punctuation and
    repetition generalise to out-of-vocabulary words. Each value is ``sqrt(count / n_words)``, which gives all texts
    about the same norm. Index 0 is the intercept, which is the only feature of an empty text.
    """
    words = split_words(texts)
    shapes = Ragged(_hash_word_shapes(words), words.hashes.offsets)
    ngrams = [
        words.hashes,
        window_hashes(words.hashes, 2),
        shapes,
        window_hashes(shapes, 2),
    ]
    mask = (1 << bits) - 1
    keys = [
        ngram.owners << bits | np.maximum(ngram.values >> 64 - bits, 1).astype(np.int64)
        for ngram in ngrams
    ]
    keys, counts = np.unique(
        np.concatenate([np.arange(len(texts)) << bits, *keys]), return_counts=True
    )
    indices = Ragged(
        (keys & mask).astype(np.int32),
        np.searchsorted(keys, np.arange(len(texts) + 1) << bits),
    )
    values = np.sqrt(counts / indices.spread(np.maximum(words.hashes.sizes, 1)))
    values[indices.values == _INTERCEPT] = 1
    return SparseRows(indices, values)


def _hash_word_shapes(words: Spans) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last characters, its length bucket and repetition flags."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    bigram_starts = window_starts(words.hashes, 2).values
    is_repeat, equals_next = np.zeros((2, len(words.starts)), np.uint64)
    is_repeat[bigram_starts] = duplicate_mask(window_hashes(words.hashes, 2))
    equals_next[bigram_starts] = (
        words.hashes.values[bigram_starts] == words.hashes.values[bigram_starts + 1]
    )
    length = np.minimum((words.ends - words.starts) // 4, 3).astype(np.uint64)
    shapes = (
        classes[words.data[words.starts]] << 16
        | classes[words.data[words.ends - 1]] << 8
        | length << 1
        | is_repeat
    )
    return mix64(np.where(equals_next, equals_next, shapes))


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature. The number of weights is a power of two."""

    weights: np.ndarray

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1, from the dot product of the weights and the full text's features."""
        weights = self.weights
        bits = len(self.weights).bit_length() - 1

        def predict_proba(texts: pa.Array) -> pa.Array:
            indices, values = ngram_features(texts, bits)
            return pa.array(
                sigmoid(
                    Ragged(weights[indices.values] * values, indices.offsets).reduce(
                        np.add
                    )
                )
            )

        return apply_text_udf(predict_proba, "double", text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed from the text alone, without a shuffle.

    Null and empty texts get the intercept-only score. All rows, including duplicates, and other columns are preserved.
    """
    return docs.withColumn("score", model.score())


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters. The state is the adjusted gradient sums ``z`` and squared gradient sums ``n``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly zero where ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient * gradient
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bits: int = 18,
    rounds: int = 5,
    ftrl: Ftrl = Ftrl(),
    max_rows: int = MAX_ROWS,
    share_rows: int = 2500,
) -> QualityModel:
    """Fit the model on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``label``) for ``rounds`` epochs.

    The sample is repartitioned once, into partitions of about ``share_rows`` rows. Partitioning and row order depend
    on the ids, not on the cluster. Without labelled rows all weights are zero, and every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        indices, values = ngram_features(texts, bits)
        fields = [indices.to_arrow(), indices.to_arrow(pa.array(values, pa.float32()))]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    state = np.zeros((2, 1 << bits), np.float32)
    with labelled_sample(docs, labels, max_rows) as sample:
        n_partitions = max(math.ceil(sample.count() / share_rows), 1)
        id_hash = F.xxhash64("doc_id")
        partitioned = sample.repartitionById(
            n_partitions, F.pmod(id_hash, F.lit(n_partitions)).cast("int")
        ).sortWithinPartitions(id_hash)
        features = apply_text_udf(
            extract_features, "indices array<int>, values array<float>"
        ).alias("features")
        with cached(
            partitioned.select("label", features).select("label", "features.*")
        ) as examples:
            for _ in range(rounds):
                state = _train_round(examples, state, ftrl)
    return QualityModel(ftrl.weights(*state))


def _train_round(examples: DataFrame, state: np.ndarray, ftrl: Ftrl) -> np.ndarray:
    """Train on each partition independently, starting from ``state``, and average the resulting states."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = local_state = state.astype(np.float64)
        for batch in batches:
            indices = Ragged.from_arrow(batch["indices"])
            values = Ragged.from_arrow(batch["values"])
            for row in zip(indices, values, batch["label"].to_pylist()):
                ftrl.update(z, n, *row)
        yield pa.record_batch({"state": [local_state.astype(np.float32).tobytes()]})

    states = [
        np.frombuffer(row.state, np.float32)
        for row in examples.mapInArrow(train, "state binary").collect()
    ]
    return np.mean(states, axis=0).reshape(state.shape) if states else state
