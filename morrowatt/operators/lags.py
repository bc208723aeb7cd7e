"""Lag features. ``keys`` and ``ds`` must uniquely identify a row."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    month_of,
    year_of,
)
from morrowatt.operators.filters import drop_missing
from morrowatt.operators.ordering import add_row_numbers, split_into_overlapping_blocks

# Output column name -> (source column, lag offset).
Lags = Mapping[str, tuple[str, int]]

BLOCK_ROWS = 100_000


def lag_name(col: str, hours: int) -> str:
    """Build a lag column name, such as ``y_lag_1h``, ``y_lag_1d`` or ``y_lag_1w``."""
    for unit, unit_hours in (("w", HOURS_PER_WEEK), ("d", HOURS_PER_DAY)):
        if hours % unit_hours == 0:
            return f"{col}_lag_{hours // unit_hours}{unit}"
    return f"{col}_lag_{hours}h"


def _lag_offsets(lags: Lags) -> list[int]:
    offsets = [offset for _, offset in lags.values()]
    if not offsets or min(offsets) < 1:
        raise ValueError("give at least one lag, and only positive ones")
    return offsets


def lag_by_time(
    df: DataFrame, lags: Lags, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add lag columns at exact hour offsets, null where no row exists at the lagged timestamp.

    A row can only be a lag of another if they are a multiple of the offsets' GCD apart. The window
    is also partitioned by the timestamp modulo that GCD, so a partition has at most one row per hour
    regardless of the sampling rate, and all lags share one shuffle.
    """
    stride = math.gcd(*_lag_offsets(lags)) * MICROS_PER_HOUR
    micros = F.col("_micros")
    window = Window.partitionBy(*keys, "_phase").orderBy(micros)

    def build_lag(col: str, hours: int) -> Column:
        offset = hours * MICROS_PER_HOUR
        if offset == stride:
            # Only the previous row can match this offset, and lag() is cheaper than a range frame.
            return F.when(
                F.lag(micros).over(window) == micros - offset, F.lag(col).over(window)
            )
        return F.first(col).over(window.rangeBetween(-offset, -offset))

    keyed_df = df.withColumn("_micros", F.unix_micros("ds")).withColumn(
        "_phase", F.pmod(micros, F.lit(stride))
    )
    return keyed_df.withColumns(
        {name: build_lag(*lag) for name, lag in lags.items()}
    ).drop("_micros", "_phase")


def lag_by_rows(
    df: DataFrame,
    lags: Lags,
    keys: Sequence[str] = SERIES_KEYS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add lag columns at row offsets, ignoring time gaps. Long series are processed in blocks."""
    blocks_df = split_into_overlapping_blocks(
        add_row_numbers(df, keys), block_rows, max(_lag_offsets(lags))
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_place")
    lagged_df = blocks_df.withColumns(
        {name: F.lag(col, offset).over(window) for name, (col, offset) in lags.items()}
    )
    return lagged_df.where(F.col("_place") >= 0).select(*df.columns, *lags)


def add_lags(
    df: DataFrame,
    col: str = "y",
    steps: Sequence[int] = (1, HOURS_PER_DAY, HOURS_PER_WEEK),
    by: str = "time",
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add lags of ``col``, either by ``"time"`` (e.g. ``y_lag_1d``) or by ``"rows"`` (e.g. ``y_back_24``).

    The two agree on a gap-free hourly series. After a gap, only the time-based lag keeps the intended time offset.
    """
    if by == "time":
        return lag_by_time(
            df, {lag_name(col, step): (col, step) for step in steps}, keys
        )
    if by == "rows":
        return lag_by_rows(
            df, {f"{col}_back_{step}": (col, step) for step in steps}, keys
        )
    raise ValueError(f"lags go by 'time' or by 'rows', not by {by!r}")


def add_previous_day_lags(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``<col>_lag_1d`` for each of ``cols``."""
    return lag_by_time(
        df, {lag_name(col, HOURS_PER_DAY): (col, HOURS_PER_DAY) for col in cols}, keys
    )


def add_previous_month_mean(
    df: DataFrame, col: str = "y", keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the mean of ``col`` over the previous calendar month, and the number of hours averaged."""
    # With nullable join keys, Spark adds a null filter to only one side, which prevents shuffle reuse.
    keyed_df = drop_missing(df, keys).withColumn(
        "_month", F.coalesce(year_of() * 12 + month_of(), F.lit(0))
    )
    means_df = (
        keyed_df.groupBy(*keys, "_month")
        .agg(
            F.avg(col).alias("prev_month_mean"), F.count(col).alias("prev_month_hours")
        )
        .withColumn("_month", F.col("_month") + 1)
    )
    return (
        keyed_df.join(means_df, [*keys, "_month"], "left")
        .drop("_month")
        .fillna({"prev_month_hours": 0})
    )
