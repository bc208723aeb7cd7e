"""Feature engineering jobs, one per feature family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import ZONE_KEYS
from morrowatt.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, format_day
from morrowatt.operators.features import CALENDAR_FIELDS, add_calendar_fields
from morrowatt.operators.lags import add_lags, lag_by_rows, add_previous_month_mean
from morrowatt.operators.revisions import TEMPERATURE_COLUMNS, hourly_versions
from morrowatt.operators.smoothing import exponential_smooth
from morrowatt.operators.weather import (
    align_station_panel,
    station_panel,
    weighted_temperature,
)
from morrowatt.plans.inputs import Inputs
from morrowatt.workspace import materialize


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw readings to whole hours and deduplicate to the latest revision per series and hour."""
    return hourly_versions(Inputs(spark, data_dir)["load_readings"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the holiday, workday flag, season and other calendar features to the hourly load."""
    inputs = Inputs(spark, data_dir)
    load_with_holidays = inputs.with_holidays(
        inputs.hourly().withColumn("day_key", format_day())
    )
    return add_calendar_fields(load_with_holidays, list(CALENDAR_FIELDS))


def zone_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station readings into weighted observed and forecast temperatures per zone and hour."""
    inputs = Inputs(spark, data_dir)
    count_exprs = [
        F.count("temp_obs").alias("n_obs"),
        F.count("temp_fcst").alias("n_fcst"),
    ]
    zone_temps = weighted_temperature(
        inputs.station_values(), inputs["weather_stations"], also=count_exprs
    )
    return zone_temps.select(
        *ZONE_KEYS, "ds", *TEMPERATURE_COLUMNS, "n_stations", "n_obs", "n_fcst"
    )


def align_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect station temperatures into arrays per zone and hour, using only values available a day ahead."""
    inputs = Inputs(spark, data_dir)
    return align_station_panel(
        station_panel(inputs.station_values(), inputs["weather_stations"])
    )


def smoothed_temperature(
    spark: SparkSession, data_dir: str, alpha: float = 0.9
) -> DataFrame:
    """Apply exponential smoothing to each zone's forecast temperature, to model the thermal inertia of buildings."""
    forecasts = Inputs(spark, data_dir).zone_temperatures().drop("temp_obs")
    return exponential_smooth(forecasts, "temp_fcst", alpha, ZONE_KEYS, "temp_smooth")


def load_lags_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load lags of exactly one hour, one day and one week to the full-resolution readings."""
    return add_lags(Inputs(spark, data_dir).readings())


def load_lags_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load lags of 1, 24 and 168 rows, plus the 24-row lag's timestamp to show its actual time offset."""
    lags = {
        f"y_back_{offset}": ("y", offset)
        for offset in (1, HOURS_PER_DAY, HOURS_PER_WEEK)
    }
    return lag_by_rows(
        materialize(Inputs(spark, data_dir).readings()),
        lags | {"ds_back_24": ("ds", HOURS_PER_DAY)},
    )


def previous_month_mean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous month's mean load to each hourly row, as a slowly varying level feature."""
    return add_previous_month_mean(Inputs(spark, data_dir).hourly())
