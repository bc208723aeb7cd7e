"""Deduplication of raw feeds to the latest version of each value.

Feeds contain duplicates and revisions. The most recently received finite value is kept, with ties
going to the larger value. Because this is a max aggregation, it is also applied map-side before the
shuffle, so a key that is sent a million times costs one row per task.

With ``packed``, the feed is shuffled using :mod:`~morrowatt.operators.parcels`, and hourly output is partitioned by
series or station. This suits full-history jobs; without it, downstream time filters can still be pushed down to the scan.
"""

import operator
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import FORECAST_KEYS, SERIES_KEYS, STATION_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.operators.filters import filter_whole_hours
from morrowatt.operators.parcels import (
    shuffle_by_keys,
    shuffle_by_week,
    members,
    get_partition_columns,
)

TEMPERATURE_COLUMNS = ("temp_obs", "temp_fcst")


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the lexicographically greatest ``order_cols``, plus any ``aggregates``."""
    partition_cols = get_partition_columns(df)
    grouped = (
        df.groupBy(*keys, *partition_cols)
        .agg(F.max(F.struct(*order_cols)).alias("greatest"), *aggregates)
        .drop(*partition_cols)
    )
    return grouped.select(*keys, "greatest.*", *grouped.columns[len(keys) + 1 :])


def last_finite(value: str) -> Column:
    """Aggregate to the most recently received finite value, or null if there is none."""
    return F.max(F.when(is_finite(value), F.struct("received_at", value)))[value].alias(
        value
    )


def shuffle_versions(
    feed: DataFrame, keys: Sequence[str], cols: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Select ``(keys, ds, received_at, cols, extra_keys)`` from an hourly feed, partitioned by ``keys``.

    A version may be dropped if it is superseded by another with the same ``extra_keys``.
    """
    return shuffle_by_keys(
        feed.select(*keys, "ds", "received_at", *cols, *extra_keys),
        keys,
        partial(_drop_superseded, cols=cols),
    )


def _drop_superseded(rows: pa.Table, cols: Sequence[str]) -> pa.Table:
    """Keep the versions that hold the latest finite value of any of ``cols``, and at least one row per key."""
    keys = rows.drop_columns(["received_at", *cols]).column_names
    latest_indices = []
    for col in cols:
        sort_keys = pa.table(
            [pc.is_finite(rows[col]), rows["received_at"], rows[col]],
            ["finite", "received_at", "value"],
        )
        sorted_indices = pc.sort_indices(
            sort_keys, [(name, "descending") for name in sort_keys.column_names]
        )
        latest_indices.append(
            sorted_indices.take(
                pc.list_element(members(rows.take(sorted_indices), keys), 0)
            )
        )
    return rows.take(np.unique(np.concatenate(latest_indices)))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and a finite load."""
    return readings.where(F.col("ds").isNotNull() & is_finite("y"))


def get_latest_readings(readings: DataFrame, packed: bool = False) -> DataFrame:
    """Return the latest valid version of each reading as ``(series_id, ds, y)``, at the feed's resolution."""
    versions = filter_valid_readings(readings).select(
        *SERIES_KEYS, "ds", "received_at", "y"
    )
    if packed:
        versions = shuffle_by_week(
            versions, SERIES_KEYS, thin=partial(_drop_superseded, cols=["y"])
        )
    return deduplicate_by_max(
        versions, [*SERIES_KEYS, "ds"], ["received_at", "y"]
    ).drop("received_at")


def hourly_load(readings: DataFrame, packed: bool = False) -> DataFrame:
    """Return deduplicated ``(series_id, ds, y)`` at whole hours."""
    hourly = filter_whole_hours(readings)
    return get_latest_readings(
        shuffle_versions(hourly, SERIES_KEYS, ["y"]) if packed else hourly
    )


def reported_hours(readings: DataFrame, packed: bool = False) -> DataFrame:
    """Like :func:`hourly_load`, but keep reported hours that never had a finite load, with a null ``y``."""
    hourly = filter_whole_hours(readings)
    return (
        (shuffle_versions(hourly, SERIES_KEYS, ["y"]) if packed else hourly)
        .groupBy(*SERIES_KEYS, "ds")
        .agg(last_finite("y"))
    )


def hourly_versions(readings: DataFrame) -> DataFrame:
    """Return each hour's latest load with its arrival time and ``n_versions``, the number of distinct values received."""
    versions = (
        filter_valid_readings(filter_whole_hours(readings))
        .groupBy(*SERIES_KEYS, "ds", "y")
        .agg(F.max("received_at").alias("received_at"))
    )
    latest = deduplicate_by_max(
        versions,
        [*SERIES_KEYS, "ds"],
        ["received_at", "y"],
        F.count("*").alias("n_versions"),
    )
    return latest.select(*SERIES_KEYS, "ds", "y", "received_at", "n_versions")


def station_values(
    weather: DataFrame, cols: Sequence[str] = TEMPERATURE_COLUMNS, packed: bool = False
) -> DataFrame:
    """Return one row per station and whole hour with a finite value in any of ``cols``.

    Each column's latest finite value is selected independently.
    """
    has_value = reduce(operator.or_, map(is_finite, cols))
    hourly = filter_whole_hours(weather).where(has_value)
    if packed:
        hourly = shuffle_versions(hourly, STATION_KEYS, cols)
    return hourly.groupBy(*STATION_KEYS, "ds").agg(*map(last_finite, cols))


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued finite forecasts as ``(series_id, model_name, ds, issued_at, yhat)``."""
    return deduplicate_by_max(
        forecasts.where(is_finite("yhat")),
        [*FORECAST_KEYS, "ds"],
        ["issued_at", "yhat"],
    )
