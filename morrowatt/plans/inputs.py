"""Cleaned, lazily evaluated input DataFrames shared by most jobs.

Unless ``packed`` is set, unused columns are pruned and time filters are pushed down to the scans. Modelling datasets
span the full history and always use the packed shuffle in :mod:`~morrowatt.operators.parcels`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowatt.defaults import (
    FORECAST_KEYS,
    PERIOD_END,
    PERIOD_START,
    SERIES_KEYS,
    ZONE_KEYS,
)
from morrowatt.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, TimestampLike
from morrowatt.operators import datasets, revisions
from morrowatt.operators.filters import (
    drop_missing,
    filter_whole_hours,
    filter_period,
    filter_to_forecast_span,
)
from morrowatt.operators.joins import join_calendar, join_on_time
from morrowatt.operators.parcels import shuffle_by_keys
from morrowatt.operators.weather import (
    align_weather,
    join_weather,
    weighted_temperature,
)
from morrowatt.sources.tables import Tables


class Inputs(Tables):
    """Provides input tables by name and derived DataFrames through methods."""

    def readings(self, packed: bool = False) -> DataFrame:
        """Return ``(series_id, ds, y)`` at full resolution, deduplicated to the latest revision."""
        return revisions.get_latest_readings(self["load_readings"], packed)

    def hourly(self, packed: bool = False) -> DataFrame:
        """Return ``(series_id, ds, y)`` at whole hours, deduplicated to the latest revision."""
        return revisions.hourly_load(self["load_readings"], packed)

    def raw_hours(self) -> DataFrame:
        """Return valid whole-hour readings without deduplication, for jobs that only check which hours exist."""
        return revisions.filter_valid_readings(
            filter_whole_hours(self["load_readings"])
        )

    def station_values(
        self, cols: Sequence[str] = revisions.TEMPERATURE_COLUMNS, packed: bool = False
    ) -> DataFrame:
        return revisions.station_values(self["station_weather"], cols, packed)

    def zone_temperatures(
        self, cols: Sequence[str] = revisions.TEMPERATURE_COLUMNS, packed: bool = False
    ) -> DataFrame:
        temps = weighted_temperature(
            self.station_values(cols, packed),
            self["weather_stations"],
            cols,
            packed=packed,
        )
        temps = temps.select(*ZONE_KEYS, "ds", *cols)
        return shuffle_by_keys(temps, ZONE_KEYS) if packed else temps

    def aligned_weather(self, packed: bool = False) -> DataFrame:
        """Return the weather features available a day ahead for each zone and hour."""
        return align_weather(self.zone_temperatures(packed=packed))

    def with_weather(
        self,
        load: DataFrame,
        zone_weather: DataFrame,
        lags: Sequence[int] = (),
        packed: bool = False,
    ) -> DataFrame:
        return join_weather(load, self["load_series"], zone_weather, lags, packed)

    def with_holidays(self, df: DataFrame) -> DataFrame:
        return join_calendar(df, self["holidays"])

    def load_and_temperature(self) -> DataFrame:
        """Return hourly load joined with its zone's forecast temperature, which may be null."""
        forecasts = self.zone_temperatures(["temp_fcst"], packed=True)
        load_with_weather = self.with_weather(
            self.hourly(packed=True), forecasts, packed=True
        )
        return load_with_weather.select(*SERIES_KEYS, "ds", "y", "temp_fcst")

    def regression_rows(self) -> DataFrame:
        """Return the hourly rows that have both a load and a forecast temperature."""
        return drop_missing(self.load_and_temperature(), ["temp_fcst"])

    def day_ahead_rows(self, lags: Sequence[int] = (HOURS_PER_DAY,)) -> DataFrame:
        """Return hourly load with its lags, its series' ``size_ratio`` and the aligned weather."""
        return self.with_weather(
            self.hourly(packed=True),
            self.aligned_weather(packed=True),
            lags,
            packed=True,
        )

    def model_rows(self) -> DataFrame:
        """Return hourly load with all model features available a day ahead."""
        return self.with_holidays(
            self.day_ahead_rows((HOURS_PER_DAY, HOURS_PER_WEEK))
        ).drop(*ZONE_KEYS, "reported")

    def enriched_rows(
        self, start: TimestampLike = PERIOD_START, end: TimestampLike = PERIOD_END
    ) -> DataFrame:
        """Return the prepared hourly dataset for a period, with calendar and lag features."""
        lagged = self.day_ahead_rows((1, HOURS_PER_DAY, HOURS_PER_WEEK))
        return datasets.enriched_rows(
            filter_period(lagged, start, end), self["holidays"]
        )

    def actuals(self, hours_before: int = 0) -> DataFrame:
        """Return the deduplicated readings needed to evaluate external forecasts."""
        readings_in_span = filter_to_forecast_span(
            self["load_readings"], self["issued_forecasts"], hours_before
        )
        return revisions.get_latest_readings(readings_in_span)

    def forecasts(self) -> DataFrame:
        """Return external forecasts as ``(series_id, model_name, ds, yhat)``, deduplicated to the latest issue."""
        return revisions.current_forecasts(self["issued_forecasts"]).drop("issued_at")

    def pairs(self) -> DataFrame:
        """Join the latest forecasts to the actual load on series and timestamp."""
        return join_on_time(self.forecasts(), self.actuals()).select(
            *FORECAST_KEYS, "ds", "y", "yhat"
        )
