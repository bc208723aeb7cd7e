"""Schemas and transformations for the prepared, enriched and encoded modelling tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.operators.columns import project
from morrowatt.operators.features import (
    add_calendar_fields,
    add_degree_features,
    holiday_flag,
    encode_holidays,
    one_hot,
    one_hot_array,
)
from morrowatt.operators.filters import drop_missing, incomplete_rows
from morrowatt.operators.joins import join_calendar

TEMPERATURE_FEATURES = ("temp_fcst", "temp_obs_lag_1d")
CALENDAR_COLUMNS = ("month", "hour", "weekday", "day_of_year")
LAG_FEATURES = ("y_lag_1h", "y_lag_1d", "y_lag_1w", "temp_fcst_lag_1d")

TARGET_SCHEMA = "series_id bigint, ds timestamp, y double"
ENRICHED_SCHEMA = (
    "series_id bigint, ds timestamp, holiday string, temp_fcst double, temp_obs_lag_1d double,"
    " month int, hour int, weekday int, day_of_year int,"
    " y_lag_1h double, y_lag_1d double, y_lag_1w double, temp_fcst_lag_1d double"
)

# Features for day-ahead models. The one-hour load lag is excluded because it is unavailable at forecast time.
NUMERIC_FEATURES = (
    "y_lag_1d",
    "y_lag_1w",
    "temp_fcst",
    "temp_fcst_lag_1d",
    "heat_deg",
    "cool_deg",
)
CATEGORICAL_FEATURES = ("month", "weekday", "hour")


def prepare_rows(
    hourly_df: DataFrame,
    holidays_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter joined load and aligned weather to hours with both a load and a weather report, and add holidays."""
    joined_df = join_calendar(
        drop_missing(hourly_df, ["y"]).where("reported"), holidays_df
    )
    return joined_df.select(*keys, "ds", "y", "holiday", *TEMPERATURE_FEATURES, *carry)


def enriched_rows(lagged_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Apply :func:`prepare_rows` with calendar and lag features. Compute the lags before filtering the date range."""
    return prepare_rows(
        add_calendar_fields(lagged_df, CALENDAR_COLUMNS),
        holidays_df,
        carry=[*CALENDAR_COLUMNS, *LAG_FEATURES],
    )


def find_missing_inputs(
    hourly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return hours missing the load, forecast temperature or previous day's observation, with a flag for each."""
    flags = {
        "no_load": "y",
        "no_forecast": "temp_fcst",
        "no_observation": "temp_obs_lag_1d",
    }
    incomplete_df = incomplete_rows(hourly_df.select(*keys, "ds", *flags.values()))
    return incomplete_df.select(
        *keys, "ds", *(F.col(col).isNull().alias(flag) for flag, col in flags.items())
    )


def _select_model_inputs(enriched_df: DataFrame) -> DataFrame:
    return project(
        add_degree_features(enriched_df),
        [
            *SERIES_KEYS,
            "ds",
            "split",
            "y",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            "holiday",
        ],
    )


def encode_as_arrays(enriched_df: DataFrame, holidays: Sequence[str]) -> DataFrame:
    """One-hot encode each calendar field and the holidays as arrays. The input must have a ``split`` column."""
    flags = {f"{field}_flags": one_hot_array(field) for field in CATEGORICAL_FEATURES}
    flags |= {
        "holiday_flags": one_hot_array("holiday", holidays),
        "is_holiday": holiday_flag(),
    }
    return project(
        _select_model_inputs(enriched_df).withColumns(flags),
        drop=[*CATEGORICAL_FEATURES, "holiday"],
    )


def encode_as_columns(enriched_df: DataFrame, holidays: Sequence[str]) -> DataFrame:
    """Like :func:`encode_as_arrays`, with a named column per flag."""
    return encode_holidays(
        reduce(one_hot, CATEGORICAL_FEATURES, _select_model_inputs(enriched_df)),
        holidays,
    )
