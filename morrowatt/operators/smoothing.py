"""Exponential smoothing with window functions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.operators.ordering import split_into_overlapping_blocks

# Relative to the latest value's weight of 1, weights below this have no effect at double precision.
NEGLIGIBLE_WEIGHT = 1e-20


def exponential_smooth(
    df: DataFrame,
    col: str,
    alpha: float = 0.9,
    keys: Sequence[str] = SERIES_KEYS,
    output: str | None = None,
) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) of an hourly series.

    A value ``i`` rows back has weight ``(1 - alpha) ** i``. Null rows count towards ``i`` and are forward-filled
    with the previous result.

    The average is a ratio of two running sums with growing weights. These would overflow over a full
    series, so they are reset in each block. The cost per row is independent of ``alpha``.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    output = output or f"{col}_smooth"
    lookback_rows = math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(1 - alpha))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    series_window = Window.partitionBy(*keys).orderBy("ds").rowsBetween(*running_frame)
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_place")
        .rowsBetween(*running_frame)
    )

    has_value = F.col(col).isNotNull()
    weight = F.when(has_value, F.pow(F.lit(1 - alpha), -F.col("_place")))
    ewma = F.sum(weight * F.col(col)).over(block_window) / F.sum(weight).over(
        block_window
    )
    return (
        split_into_overlapping_blocks(
            df.withColumn("row_no", F.row_number().over(series_window)),
            6 * lookback_rows,
            lookback_rows,
        )
        .withColumn(output, F.when(has_value, ewma))
        .where(F.col("_place") >= 0)
        .select(
            *df.columns,
            F.last(output, ignorenulls=True).over(series_window).alias(output),
        )
    )
