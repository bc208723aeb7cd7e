"""Structured Streaming jobs that process the feeds incrementally.

For these jobs, ``load_readings.parquet``, ``station_weather.parquet`` and ``issued_forecasts.parquet`` are landing
directories. A job processes new files in micro-batches of ``files_per_batch`` and returns its table.
If ``every`` is set to a trigger interval, such as ``"5 minutes"``, it keeps running instead.
``period`` sets the :class:`~morrowatt.sources.keyed_table.Layout` of its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.plans.inputs import Inputs
from morrowatt.sources.keyed_table import Layout
from morrowatt.streaming.errors import DailyErrorStream, union_feeds
from morrowatt.streaming.load import (
    ExpertForecastStream,
    FeedHealthStream,
    HourlyLoadStream,
)
from morrowatt.streaming.weather import ZoneTemperatureStream

FILES_PER_BATCH = 1000


def follow_hourly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Update the hourly load table as new readings, late data and revisions arrive.

    Maintains ``hourly_load`` and ``quarantine``.
    """
    readings = Inputs(spark, data_dir).stream("load_readings", files_per_batch)
    return HourlyLoadStream(spark, output_dir, Layout(period)).run(readings, every)


def follow_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Monitor missing values and late-arriving readings per series and day.

    Maintains ``feed_health``.
    """
    readings = Inputs(spark, data_dir).stream("load_readings", files_per_batch)
    return FeedHealthStream(spark, output_dir, Layout(period)).run(readings, every)


def follow_expert_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
) -> DataFrame:
    """Issue a temperature-corrected day-ahead forecast for each new or revised reading.

    Maintains ``expert_forecast``. Each run uses a startup snapshot of the weather files, so it cannot run continuously.
    It first backfills the forecasts that earlier runs could not produce because weather data was missing.
    """
    inputs = Inputs(spark, data_dir)
    layout = Layout(period)
    job = ExpertForecastStream(
        spark,
        inputs["load_series"],
        inputs.zone_temperatures(packed=True),
        output_dir,
        layout,
    )
    return job.run(inputs.stream("load_readings", files_per_batch))


def follow_zone_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Publish each zone's hourly forecast temperature once all its stations have reported, and apply later revisions.

    Maintains ``zone_temperature`` and ``station_forecasts``.
    """
    inputs = Inputs(spark, data_dir)
    job = ZoneTemperatureStream(
        spark, inputs["weather_stations"], output_dir, Layout(period)
    )
    return job.run(inputs.stream("station_weather", files_per_batch), every)


def follow_daily_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Monitor each forecaster's daily error as forecasts and actual loads arrive on two separate feeds.

    Maintains ``daily_errors``, ``loads`` and ``forecasts``.
    """
    inputs = Inputs(spark, data_dir)
    feeds = (
        inputs.stream(name, files_per_batch)
        for name in ("load_readings", "issued_forecasts")
    )
    return DailyErrorStream(spark, output_dir, Layout(period)).run(
        union_feeds(*feeds), every
    )
