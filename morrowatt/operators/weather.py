"""Aggregation of station temperatures into zone-level features for day-ahead forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS, STATION_KEYS, ZONE_KEYS
from morrowatt.functions import verbatim
from morrowatt.functions.errors import root_mean_squared_error
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.times import (
    HOURS_PER_DAY,
    TimestampLike,
    timestamp_literal,
    month_start,
    shift_hours,
)
from morrowatt.operators.columns import coerce_numeric, select_family
from morrowatt.operators.filters import drop_missing, filter_whole_hours
from morrowatt.operators.joins import (
    join_series_metadata,
    left_join_by_week,
    left_join_on_time,
)
from morrowatt.operators.lags import add_lags, lag_name, add_previous_day_lags
from morrowatt.operators.parcels import shuffle_by_week, get_partition_columns
from morrowatt.operators.revisions import TEMPERATURE_COLUMNS, last_finite
from morrowatt.operators.smoothing import exponential_smooth
from morrowatt.workspace import materialize

# Rounding makes a zone's temperature independent of floating-point summation order.
TEMPERATURE_DECIMALS = 6
WEIGHT_TOLERANCE = 1e-6


def zone_members(stations: DataFrame) -> DataFrame:
    """Return ``(station_id, zone_id, weight, n_stations)``. Unlike a join, a window keeps Spark's size estimate accurate."""
    return stations.select(
        *STATION_KEYS,
        *ZONE_KEYS,
        "weight",
        F.count("*").over(Window.partitionBy(*ZONE_KEYS)).alias("n_stations"),
    )


def check_weights(stations: DataFrame) -> DataFrame:
    """Annotate each station with its zone's station count and whether the zone's weights are non-null and sum to 1."""
    weights_ok = F.every(F.col("weight").isNotNull()) & (
        F.abs(F.sum("weight") - 1) <= WEIGHT_TOLERANCE
    )
    zones = stations.groupBy(*ZONE_KEYS).agg(
        F.count("*").alias("zone_stations"), weights_ok.alias("weights_ok")
    )
    return stations.join(zones, list(ZONE_KEYS), "left").select(
        *stations.columns, "zone_stations", "weights_ok"
    )


def unpivot_stations(
    wide_df: DataFrame,
    obs_suffix: str = "_0",
    fcst_suffix: str = "_24",
    prefix: str = "",
) -> DataFrame:
    """Unpivot columns named ``<prefix><station_id><suffix>`` into one row per station and ``ds``."""
    obs_cols, fcst_cols = (
        select_family(wide_df, suffix).columns for suffix in (obs_suffix, fcst_suffix)
    )
    base_names = {name.removesuffix(obs_suffix) for name in obs_cols} | {
        name.removesuffix(fcst_suffix) for name in fcst_cols
    }

    def get_column_or_null(name: str) -> Column:
        return verbatim(name) if name in wide_df.columns else F.lit(None).cast("double")

    station_structs = [
        F.struct(
            F.lit(base_name.removeprefix(prefix)).alias("station_id"),
            get_column_or_null(base_name + obs_suffix).alias("temp_obs"),
            get_column_or_null(base_name + fcst_suffix).alias("temp_fcst"),
        )
        for base_name in sorted(base_names)
        if base_name.startswith(prefix)
    ]
    return coerce_numeric(wide_df, obs_cols + fcst_cols).select(
        "ds", F.inline(F.array(*station_structs))
    )


def _weighted_value(col: str) -> Column:
    return F.col("weight") * F.col(col)


def weighted_temperature(
    temperatures: DataFrame,
    stations: DataFrame,
    cols: Sequence[str] = TEMPERATURE_COLUMNS,
    also: Sequence[Column] = (),
    packed: bool = False,
) -> DataFrame:
    """Compute weighted temperature sums per zone and timestamp, from one row per station and timestamp.

    A temperature is null unless every station in the zone has a finite value and weight, even if that weight is 0: a
    partial sum would look like a real temperature drop. Adds ``n_stations`` and the aggregates in ``also``. With
    ``packed``, rows are shuffled using :mod:`~morrowatt.operators.parcels`.
    """

    def sum_if_complete(col: str) -> Column:
        is_complete = F.count_if(is_finite(_weighted_value(col))) == F.col("n_stations")
        return F.when(
            is_complete, F.round(F.sum(_weighted_value(col)), TEMPERATURE_DECIMALS)
        ).alias(col)

    weighted = temperatures.join(zone_members(stations), list(STATION_KEYS))
    if packed:
        weighted = shuffle_by_week(
            weighted, ZONE_KEYS, [*STATION_KEYS, "weight", "n_stations"]
        )
    partition_cols = get_partition_columns(weighted)
    return (
        weighted.groupBy(*ZONE_KEYS, "ds", "n_stations", *partition_cols)
        .agg(*map(sum_if_complete, cols), *also)
        .drop(*partition_cols)
    )


def station_outages(
    temperatures: DataFrame,
    stations: DataFrame,
    cols: Sequence[str] = TEMPERATURE_COLUMNS,
) -> DataFrame:
    """Attribute the nulls in :func:`weighted_temperature` to individual stations, given the same inputs.

    Returns one row per listed station and ``temperature`` in ``cols``. ``zone_hours`` counts the hours in which any
    station in the zone has a row. Of those, ``lost_hours`` have no zone temperature, ``missing_hours`` have no finite
    weighted value from this station, and ``sole_hours`` are missing only this station, so removing it would recover
    them. No hourly grid is generated.
    """
    station_index = (
        F.row_number()
        .over(Window.partitionBy(*ZONE_KEYS).orderBy(*STATION_KEYS))
        .cast("long")
    )
    temperature_names = F.explode(F.array(*map(F.lit, cols)))
    indexed_stations = zone_members(stations).withColumn("slot", station_index)
    flags = (
        F.struct(
            F.lit(col).alias("temperature"),
            is_finite(_weighted_value(col)).alias("given"),
        )
        for col in cols
    )
    availability = temperatures.join(indexed_stations, list(STATION_KEYS)).select(
        *ZONE_KEYS, "ds", "n_stations", "slot", F.inline(F.array(*flags))
    )

    n_stations = F.col("n_stations")
    n_valid = F.count_if("given")
    group_keys = [*ZONE_KEYS, "temperature"]
    # A zone's station indices sum to n(n + 1) / 2, so if exactly one is missing, the difference is its index.
    missing_index = F.shiftright(n_stations * (n_stations + 1), 1) - F.sum(
        F.col("slot") * F.col("given").cast("int")
    )
    hourly_status = availability.groupBy(*group_keys, "ds", "n_stations").agg(
        (n_valid < n_stations).alias("lost"),
        F.when(n_valid == n_stations - 1, missing_index).otherwise(0).alias("slot"),
    )
    outage_counts = hourly_status.groupBy(*group_keys, "slot").agg(
        F.count("*").alias("n_hours"), F.count_if("lost").alias("n_lost")
    )
    outage_counts = materialize(outage_counts)
    zone_totals = outage_counts.groupBy(*group_keys).agg(
        F.sum("n_hours").alias("zone_hours"), F.sum("n_lost").alias("lost_hours")
    )
    valid_counts = availability.groupBy(*group_keys, "slot").agg(
        n_valid.alias("n_given")
    )
    stats = indexed_stations.withColumn("temperature", temperature_names).join(
        zone_totals, group_keys, "left"
    )
    stats = (
        stats.join(valid_counts, [*group_keys, "slot"], "left")
        .join(outage_counts, [*group_keys, "slot"], "left")
        .fillna(0)
    )
    missing_hours = (F.col("zone_hours") - F.col("n_given")).alias("missing_hours")
    return stats.select(
        *STATION_KEYS,
        *group_keys,
        "zone_hours",
        "lost_hours",
        missing_hours,
        F.col("n_lost").alias("sole_hours"),
    )


def align_weather(
    df: DataFrame,
    horizon: int = HOURS_PER_DAY,
    keyed_by: str = "target",
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Shift temperatures so that the row for ``ds`` contains only data available ``horizon`` hours earlier.

    Each row has ``temp_fcst``, the forecast for ``ds``, and the observation and forecast for the earlier
    hour (``temp_obs_lag_1d`` and ``temp_fcst_lag_1d`` for a one-day horizon). An input forecast applies to its own
    ``ds`` when keyed by ``"target"``, and to ``horizon`` hours later when keyed by ``"issue"``.
    ``reported`` indicates whether the input has a row at ``ds`` itself.
    """
    if keyed_by not in ("target", "issue"):
        raise ValueError(
            f"weather is keyed by 'target' or by 'issue', not by {keyed_by!r}"
        )
    lead_hours = horizon if keyed_by == "issue" else 0
    column_shifts = {
        "temp_fcst": ("temp_fcst", lead_hours),
        lag_name("temp_obs", horizon): ("temp_obs", horizon),
        lag_name("temp_fcst", horizon): ("temp_fcst", lead_hours + horizon),
    }
    shifted_times = [
        F.struct(shift_hours("ds", hours).alias("target"), F.lit(hours).alias("moved"))
        for hours in sorted({0, horizon, lead_hours + horizon})
    ]
    offset = F.col("moved")
    return (
        df.select(*keys, *TEMPERATURE_COLUMNS, F.inline(F.array(*shifted_times)))
        .groupBy(*keys, F.col("target").alias("ds"))
        .agg(
            F.bool_or(offset == 0).alias("reported"),
            *(
                F.max(F.when(offset == hours, F.col(col))).alias(name)
                for name, (col, hours) in column_shifts.items()
            ),
        )
    )


def join_weather(
    load: DataFrame,
    series: DataFrame,
    zone_weather: DataFrame,
    lags: Sequence[int] = (),
    packed: bool = False,
) -> DataFrame:
    """Enrich each load with its series' ``zone_id`` and ``size_ratio`` and that zone's weather, null where unmatched.

    Any ``lags`` of the load are computed between the two joins, so they reuse the first join's shuffle when the
    series metadata is too large to broadcast. With ``packed``, hourly weather is joined by week.
    """
    with_metadata = join_series_metadata(load, series, *ZONE_KEYS, "size_ratio")
    lagged = add_lags(with_metadata, "y", lags) if lags else with_metadata
    if packed:
        return left_join_by_week(
            lagged, zone_weather, ZONE_KEYS, [*SERIES_KEYS, "size_ratio"]
        )
    return left_join_on_time(lagged, zone_weather, ZONE_KEYS)


def station_panel(
    temperatures: DataFrame,
    stations: DataFrame,
    cols: Sequence[str] = TEMPERATURE_COLUMNS,
) -> DataFrame:
    """Collect each column into an array per zone and timestamp, with one element per station in ``station_id`` order."""
    indexed_stations = zone_members(stations).withColumn(
        "slot",
        F.row_number().over(Window.partitionBy(*ZONE_KEYS).orderBy(*STATION_KEYS)),
    )
    present = F.col("present")
    entry_by_index = F.map_from_arrays(present["slot"], present)
    all_indices = F.sequence(F.lit(1), F.col("n_stations").cast("int"))
    null_padded = F.transform(
        all_indices, lambda index: F.try_element_at(entry_by_index, index)
    )
    return (
        temperatures.join(indexed_stations, list(STATION_KEYS))
        .groupBy(*ZONE_KEYS, "ds", "n_stations")
        .agg(F.sort_array(F.collect_list(F.struct("slot", *cols))).alias("present"))
        .withColumn(
            "entries",
            F.when(F.size(present) == F.col("n_stations"), present).otherwise(
                null_padded
            ),
        )
        .select(*ZONE_KEYS, "ds", *(F.col("entries")[col].alias(col) for col in cols))
    )


def align_station_panel(panel: DataFrame) -> DataFrame:
    """Restrict a :func:`station_panel` to data available a day ahead. Missing lags become arrays of nulls."""
    null_array = F.array_repeat(F.lit(None).cast("double"), F.size("temp_fcst"))
    lagged = add_previous_day_lags(panel, ["temp_fcst", "temp_obs"], ZONE_KEYS).drop(
        "temp_obs"
    )
    return lagged.withColumns(
        {
            lag: F.coalesce(lag, null_array)
            for lag in ("temp_fcst_lag_1d", "temp_obs_lag_1d")
        }
    )


def detailed_forecasts(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Return zone forecasts for hours where every station has a forecast for both that hour and a day earlier.

    Includes the zone's ``temp_fcst``, its smoothed ``temp_smooth``, and the ``station_fcst`` array in
    descending order of station weight. ``temp_fcst`` and ``station_fcst`` each have a ``_lag_1d`` column.
    """
    by_weight = F.sort_array(
        F.collect_list(F.struct(-F.col("weight"), *STATION_KEYS, "temp_fcst"))
    )
    zones = weighted_temperature(
        temperatures,
        stations,
        ["temp_fcst"],
        [by_weight["temp_fcst"].alias("station_fcst")],
    )
    smoothed = exponential_smooth(
        zones, "temp_fcst", keys=ZONE_KEYS, output="temp_smooth"
    )
    return drop_missing(
        add_previous_day_lags(smoothed, ["temp_fcst", "station_fcst"], ZONE_KEYS),
        ["temp_fcst", "temp_fcst_lag_1d"],
    )


def station_snapshot(
    weather: DataFrame, stations: DataFrame, ts: TimestampLike | None = None
) -> DataFrame:
    """Return every station with its observation at ``ts``, which defaults to its zone's first observed hour.

    Takes raw weather data and deduplicates revisions only for the selected hours.
    """
    observed = filter_whole_hours(weather).where(is_finite("temp_obs"))
    if ts is None:
        first_hours = observed.groupBy(*STATION_KEYS).agg(F.min("ds").alias("ds"))
        zone_hours = (
            first_hours.join(stations, list(STATION_KEYS))
            .groupBy(*ZONE_KEYS)
            .agg(F.min("ds").alias("ds"))
        )
        snapshot = stations.join(zone_hours, list(ZONE_KEYS), "left")
    else:
        snapshot = stations.withColumn("ds", timestamp_literal(ts))
    latest_obs = (
        observed.join(snapshot, [*STATION_KEYS, "ds"], "left_semi")
        .groupBy(*STATION_KEYS)
        .agg(last_finite("temp_obs"))
    )
    return snapshot.join(latest_obs, list(STATION_KEYS), "left")


def monthly_forecast_error(
    temperatures: DataFrame, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Compute monthly temperature forecast error metrics over hours with both a forecast and an observation."""
    return (
        drop_missing(temperatures, TEMPERATURE_COLUMNS)
        .groupBy(*keys, month_start().alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg("temp_obs").alias("mean_obs"),
            F.avg("temp_fcst").alias("mean_fcst"),
            F.avg(F.abs(F.col("temp_fcst") - F.col("temp_obs"))).alias("mae"),
            root_mean_squared_error("temp_obs", "temp_fcst").alias("rmse"),
        )
    )
