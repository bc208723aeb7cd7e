"""Row filters for time ranges and missing values."""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions import verbatim
from morrowatt.functions.times import (
    TimestampLike,
    timestamp_literal,
    is_whole_hour,
    month_of,
    shift_hours,
    to_datetime,
)

WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)


def filter_whole_hours(df: DataFrame) -> DataFrame:
    """Downsample to hourly resolution by keeping rows on the hour. Other rows are dropped, not averaged."""
    return df.where(is_whole_hour())


def in_slice(start: TimestampLike, days: int = 1) -> Column:
    """Check whether ``ds`` is in the ``days`` days from ``start``. Both bounds are inclusive, for plotting."""
    return F.col("ds").between(
        timestamp_literal(start),
        timestamp_literal(to_datetime(start) + timedelta(days=days)),
    )


def time_slice(df: DataFrame, start: TimestampLike, days: int = 1) -> DataFrame:
    """Return the rows matching :func:`in_slice`. One day of an hourly series yields 25 rows."""
    return df.where(in_slice(start, days))


def in_period(start: TimestampLike, end: TimestampLike | None = None) -> Column:
    """Check whether ``start <= ds < end``. There is no upper bound if ``end`` is None."""
    at_or_after_start = F.col("ds") >= timestamp_literal(start)
    return (
        at_or_after_start
        if end is None
        else at_or_after_start & (F.col("ds") < timestamp_literal(end))
    )


def filter_period(
    df: DataFrame, start: TimestampLike, end: TimestampLike | None = None
) -> DataFrame:
    """Return the rows matching :func:`in_period`. Compute lags first, or they will be null at the period's start."""
    return df.where(in_period(start, end))


def filter_to_forecast_span(
    history: DataFrame, forecasts: DataFrame, hours_before: int = 0
) -> DataFrame:
    """Filter ``history`` to the time range of ``forecasts``. The filter is pushed down to the scan."""
    start_ts = forecasts.agg(shift_hours(F.min("ds"), -hours_before)).scalar()
    end_ts = forecasts.agg(F.max("ds")).scalar()
    return history.where(F.col("ds").between(start_ts, end_ts))


def value_at(
    df: DataFrame,
    ts: TimestampLike,
    cols: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' values at timestamp ``ts``."""
    return df.where(F.col("ds") == timestamp_literal(ts)).select(*keys, *cols)


def filter_months(df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return the rows in the given UTC months, such as :data:`WINTER_MONTHS`, across all years."""
    return df.where(month_of().isin(*months))


def is_nan(field: StructField) -> Column:
    """Check whether a column's value is NaN. Always false for non-floating-point types."""
    return (
        F.isnan(verbatim(field.name))
        if isinstance(field.dataType, DoubleType | FloatType)
        else F.lit(False)
    )


def is_missing(field: StructField) -> Column:
    return verbatim(field.name).isNull() | is_nan(field)


def _any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(
        operator.or_, (is_missing(df.schema[name]) for name in cols), F.lit(False)
    )


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in ``subset``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(~_any_missing(df, subset))


def incomplete_rows(df: DataFrame, ignore: Sequence[str] = ("holiday",)) -> DataFrame:
    """Return the rows with a null or NaN in any column not listed in ``ignore``."""
    return df.where(
        _any_missing(df, [name for name in df.columns if name not in ignore])
    )
