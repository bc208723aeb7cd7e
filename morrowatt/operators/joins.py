"""Joins between time series, calendars and metadata tables.

No join uses a broadcast hint, since metadata tables grow with the grid. Spark broadcasts a side if
its measured size is under the session's threshold, and shuffles it otherwise. Every join between series includes
``ds`` or its week in the join key, which distributes a skewed series or zone across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions import verbatim
from morrowatt.functions.times import (
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    shift_hours,
    utc_date,
)
from morrowatt.operators.checks import require_same_keys
from morrowatt.operators.filters import filter_whole_hours
from morrowatt.operators.parcels import (
    MICROS_PER_WEEK,
    WEEK,
    repartition_packed,
    micros_into_week,
    estimate_num_tasks,
    pack_weeks,
    get_shuffle_partitions,
    unpack_weeks,
    week_number,
)


def join_on_time(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Inner join on ``keys`` and ``ds``. Duplicate join keys multiply rows."""
    return left.join(right, [*keys, "ds"])


def left_join_on_time(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Left join on ``keys`` and an exact match of ``ds``."""
    return left.join(right, [*keys, "ds"], "left")


def left_join_by_week(
    left: DataFrame,
    hourly_df: DataFrame,
    keys: Sequence[str],
    static_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join like :func:`left_join_on_time`, using weekly arrays instead of rows to suit long series.

    ``hourly_df`` must have at most one row per key and whole hour. ``static_cols`` lists additional columns of
    ``left`` that are constant within a series.
    """
    value_cols = hourly_df.drop(*keys, "ds").columns
    # Force a sort-merge join: the source's size on disk is too poor an estimate of these arrays to broadcast safely.
    weekly_df = _to_weekly_arrays(hourly_df, keys, value_cols).hint("merge")
    packed_df = pack_weeks(left, [*keys, *static_cols])
    if estimate_num_tasks(left) > get_shuffle_partitions(left):
        # AQE only splits skewed partitions, so uniformly large ones would spill to disk during the sort.
        packed_df = repartition_packed(packed_df, [*keys, WEEK])
    packed_df = packed_df.join(weekly_df, [*keys, WEEK], "left")

    def align_to_left(values: Column) -> Column:
        def get_value(micros: Column) -> Column:
            return F.when(
                micros % MICROS_PER_HOUR == 0,
                F.get(values, (micros / MICROS_PER_HOUR).cast("int")),
            )

        # An unmatched week needs an array of nulls, since a null array would unpack to no rows.
        return F.when(
            values.isNotNull() & (F.col("ds") == _week_hour_offsets()), values
        ).otherwise(F.transform("ds", get_value))

    joined_df = unpack_weeks(
        packed_df.withColumns(
            {name: align_to_left(verbatim(name)) for name in value_cols}
        ),
        [*keys, *static_cols],
    )
    return joined_df.select(
        *map(verbatim, [*keys, "ds", *left.drop(*keys, "ds").columns, *value_cols])
    )


def _week_hour_offsets() -> Column:
    return F.sequence(F.lit(0), F.lit(MICROS_PER_WEEK - 1), F.lit(MICROS_PER_HOUR))


def _to_weekly_arrays(
    hourly_df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and week, with a 168-hour array for each of ``cols``. Missing hours are null."""
    entry = F.struct(micros_into_week().alias("_time"), *map(verbatim, cols))
    weekly = filter_whole_hours(hourly_df).groupBy(*keys, week_number().alias(WEEK))
    weekly = weekly.agg(
        F.collect_list(entry).alias("_entries"),
        F.collect_list(micros_into_week()).alias("_times"),
    )
    padded = F.transform(
        _week_hour_offsets(),
        lambda offset: F.get(
            "_entries", F.array_position("_times", offset).cast("int") - 1
        ),
    )
    entries = F.when(
        F.size("_times") == HOURS_PER_WEEK, F.sort_array("_entries")
    ).otherwise(padded)
    return weekly.withColumn("_entries", entries).select(
        *keys, WEEK, *(F.col("_entries")[col].alias(col) for col in cols)
    )


def bind_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Join two separately stored column sets of a table, after validating that their keys match one-to-one."""
    require_same_keys(left, right, [*keys, "ds"])
    return join_on_time(left, right, keys)


def lookup_offset(
    df: DataFrame,
    cols: Mapping[str, str],
    hours: int,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the values from exactly ``hours`` earlier; ``cols`` maps source columns to their output names.

    Unlike a window, a self-join lets a later filter on ``ds`` be pushed down, which suits looking up a few timestamps.
    """
    renamed_cols = (F.col(old).alias(new) for old, new in cols.items())
    return left_join_on_time(
        df, df.select(*keys, shift_hours("ds", hours).alias("ds"), *renamed_cols), keys
    )


def join_calendar(
    df: DataFrame, calendar_df: DataFrame, date_col: str = "holiday_date"
) -> DataFrame:
    """Left join a calendar on the UTC date of ``ds``. The calendar must have one row per ``date_col``."""
    return df.join(calendar_df, utc_date() == F.col(date_col), "left").drop(date_col)


def join_series_metadata(
    df: DataFrame, metadata_df: DataFrame, *cols: str
) -> DataFrame:
    """Add ``cols`` from the series metadata table; they are null for unmatched series."""
    return df.join(metadata_df.select(*SERIES_KEYS, *cols), list(SERIES_KEYS), "left")
