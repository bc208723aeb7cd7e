"""Streaming jobs for load readings: the hourly table, the rolling forecast and feed health metrics."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS, ZONE_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.times import (
    hour_of,
    is_whole_hour,
    start_of_day,
    shift_days,
    shift_hours,
    utc_date,
)
from morrowatt.models.baselines import expert_forecast
from morrowatt.operators.datasets import TEMPERATURE_FEATURES
from morrowatt.operators.filters import filter_whole_hours, filter_to_forecast_span
from morrowatt.operators.gaps import bit_at
from morrowatt.operators.revisions import (
    shuffle_versions,
    deduplicate_by_max,
    filter_valid_readings,
)
from morrowatt.operators.weather import align_weather, join_weather
from morrowatt.sources.keyed_table import KeyedTable, Layout
from morrowatt.streaming.runner import StreamJob
from morrowatt.workspace import materialize

HOUR_KEY = (*SERIES_KEYS, "ds")
DAY_KEY = (*SERIES_KEYS, "load_date")

# Readings received at least this many hours after the start of their day miss the forecast that needs them.
LATE_THRESHOLD_HOURS = 48


class HourlyLoadStream(StreamJob):
    """Maintains one load per series and hour, and quarantines readings without a timestamp or a finite load."""

    @cached_property
    def table(self) -> KeyedTable:
        schema = "series_id bigint, ds timestamp, y double, received_at timestamp, first_received_at timestamp"
        return self.keyed_table("hourly_load", schema, HOUR_KEY, self._standing)

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        first_received = F.min("first_received_at").alias("first_received_at")
        return deduplicate_by_max(df, HOUR_KEY, ["received_at", "y"], first_received)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("ds").isNull(), "no_time").when(
            ~is_finite("y"), "no_load"
        )
        invalid = batch.withColumn("reason", reason).where(F.col("reason").isNotNull())
        self.output.write(parquet={f"quarantine/batch_id={batch_id}": invalid})

        self.table.upsert(
            filter_valid_readings(filter_whole_hours(batch)).withColumn(
                "first_received_at", F.col("received_at")
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ExpertForecastStream(StreamJob):
    """Computes a temperature-corrected day-ahead forecast from each hourly reading, and updates it on revisions."""

    def __init__(
        self,
        spark: SparkSession,
        series: DataFrame,
        zone_temperatures: DataFrame,
        output_dir: str | None = None,
        layout: Layout = Layout(),
    ):
        super().__init__(spark, output_dir, layout)
        self.series = series
        weather_features = align_weather(zone_temperatures).select(
            *ZONE_KEYS, "ds", *TEMPERATURE_FEATURES
        )
        self.weather = materialize(weather_features.sortWithinPartitions("ds"))
        schema = "series_id bigint, ds timestamp, y_lag_1d double, yhat double, received_at timestamp"
        self.table = self.keyed_table(
            "expert_forecast", schema, HOUR_KEY, self._standing
        )

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        # Nulls sort first, so a non-null forecast replaces a null one for the same reading.
        return deduplicate_by_max(df, HOUR_KEY, ["received_at", "y_lag_1d", "yhat"])

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Backfill forecasts whose weather arrived after their reading, then run the stream."""
        is_pending = F.col("yhat").isNull()
        pending = self.table.read(self.table.versions().where(is_pending)).where(
            is_pending
        )
        self.table.upsert(
            expert_forecast(join_weather(pending, self.series, self.weather)).where(
                ~is_pending
            )
        )
        return super().run(stream, trigger_interval)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        lagged = filter_valid_readings(filter_whole_hours(batch)).select(
            *SERIES_KEYS,
            shift_days("ds", 1).alias("ds"),
            F.col("y").alias("y_lag_1d"),
            "received_at",
        )
        latest = deduplicate_by_max(
            shuffle_versions(lagged, SERIES_KEYS, ["y_lag_1d"]),
            HOUR_KEY,
            ["received_at", "y_lag_1d"],
        )
        weather = filter_to_forecast_span(self.weather, lagged)
        self.table.upsert(
            expert_forecast(join_weather(latest, self.series, weather, packed=True))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


class FeedHealthStream(StreamJob):
    """Counts raw rows per series and day: total rows, rows with a missing load, and late arrivals."""

    @cached_property
    def table(self) -> KeyedTable:
        schema = (
            "series_id bigint, load_date date, n_rows bigint, n_missing bigint, n_late bigint, hours_seen bigint,"
            " last_received_at timestamp, batch_id bigint"
        )
        return self.keyed_table("feed_health", schema, DAY_KEY, self._add_up)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        deadline = shift_hours(start_of_day(utc_date()), LATE_THRESHOLD_HOURS)
        daily_metrics = (
            batch.where(F.col("ds").isNotNull())
            .groupBy(*SERIES_KEYS, utc_date().alias("load_date"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(~is_finite("y")).alias("n_missing"),
                F.count_if(F.col("received_at") >= deadline).alias("n_late"),
                F.bit_or(
                    F.when(
                        is_whole_hour() & is_finite("y"), bit_at(hour_of())
                    ).otherwise(0)
                ).alias("hours_seen"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        self.table.upsert(daily_metrics.withColumn("batch_id", F.lit(batch_id)))

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        def build_aggregates(agg_func: Callable[[str], Column]) -> list[Column]:
            counts = (
                agg_func(column).alias(column)
                for column in ("n_rows", "n_missing", "n_late")
            )
            last_received = F.max("last_received_at").alias("last_received_at")
            return [*counts, F.bit_or("hours_seen").alias("hours_seen"), last_received]

        # Count replayed batches once: a row with the same batch_id is a duplicate or a compacted row that includes it.
        per_batch = df.groupBy(*DAY_KEY, "batch_id").agg(*build_aggregates(F.max))
        return per_batch.groupBy(*DAY_KEY).agg(
            *build_aggregates(F.sum), F.max("batch_id").alias("batch_id")
        )

    def result(self) -> DataFrame:
        n_hours = F.bit_count("hours_seen").alias("n_hours")
        return self.table.read().select(
            *DAY_KEY, "n_rows", "n_missing", "n_late", n_hours, "last_received_at"
        )
