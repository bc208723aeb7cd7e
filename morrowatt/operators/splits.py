"""Chronological train/test splits, so that models are evaluated on data after their training period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions.times import (
    TimestampLike,
    timestamp_literal,
    shift_days,
    to_datetime,
)
from morrowatt.operators.filters import in_period
from morrowatt.operators.groups import join_summary


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"


def chronological_split(
    df: DataFrame,
    start: TimestampLike | None,
    cutoff: TimestampLike,
    end: TimestampLike | None = None,
    warmup_days: int | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    keep_unused: bool = False,
) -> DataFrame:
    """Add ``split``: ``train`` strictly between ``start`` and ``cutoff``, ``test`` from the cutoff until ``end``.

    With ``warmup_days``, training rows must also be strictly more than that many days after the series'
    first row, so that lag features are populated. Other rows are dropped, or labelled null with ``keep_unused``.
    """
    ds = F.col("ds")
    in_train = ds < timestamp_literal(cutoff)
    in_test = in_period(cutoff, end)
    if start is not None:
        if to_datetime(start) >= to_datetime(cutoff):
            raise ValueError("the training period must start before the cutoff")
        in_train &= ds > timestamp_literal(start)
    if warmup_days is not None:
        df = join_summary(df, df.groupBy(*keys).agg(F.min(ds).alias("_first_ds")), keys)
        in_train &= ds > shift_days("_first_ds", warmup_days)
    if not keep_unused:
        df = df.where(in_train | in_test)
    return df.withColumn("split", F.when(in_train, "train").when(in_test, "test")).drop(
        "_first_ds"
    )


def split_summary(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count train, test and unassigned rows, and compute the training set's share of the assigned rows."""
    n_train = F.count_if(is_train())
    n_test = F.count_if(is_test())
    return df.groupBy(*keys).agg(
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        F.count_if(F.col("split").isNull()).alias("n_dropped"),
        F.try_divide(n_train, n_train + n_test).alias("train_share"),
    )
