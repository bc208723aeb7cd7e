"""Sample labelled training data for the scoring operators."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import store
from morrowatt.workspace import release

MAX_ROWS = 20_000
_MAX_BROADCAST_ROWS = 1_000_000


def is_holdout() -> Column:
    """Return whether ``doc_id`` hashes into the 20% holdout set used for evaluation. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> Iterator[DataFrame]:
    """Yield a materialized ``(doc_id, text, label)`` sample of at most ``max_rows`` labelled ids, selected by hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids, labels other than 0 and 1, and ids with conflicting
    labels are dropped. Rows are deduplicated by id, keeping the lexicographically smallest text.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .where(F.col("label").isin(0, 1))
    )
    unique_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    unique_labels = unique_labels.where(F.col("label") == F.col("highest")).drop(
        "highest"
    )
    sampled_labels = unique_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined_df = texts.join(
        (
            F.broadcast(sampled_labels)
            if max_rows <= _MAX_BROADCAST_ROWS
            else sampled_labels
        ),
        "doc_id",
    )
    sample = store(
        joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    try:
        yield sample
    finally:
        release(sample)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
