"""Jobs for baseline forecasts: persistence (the same hour yesterday), with and without a temperature correction."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import (
    CUTOFF,
    FORECAST_KEYS,
    HEATING_BASE_TEMP,
    HEATING_GRADIENT,
    PERIOD_END,
    SERIES_KEYS,
    STATION_KEYS,
    STATION_GRADIENT,
    TRAIN_START,
    WORST_ERROR_QUANTILE,
)
from morrowatt.functions.errors import relative_error
from morrowatt.functions.times import HOURS_PER_DAY, TimestampLike, hour_of, to_datetime
from morrowatt.models import baselines
from morrowatt.operators.evaluation import (
    error_metrics,
    format_report,
    train_test_report,
    with_errors,
)
from morrowatt.operators.filters import drop_missing, time_slice, value_at
from morrowatt.operators.joins import (
    join_series_metadata,
    left_join_by_week,
    lookup_offset,
)
from morrowatt.operators.lags import add_previous_day_lags
from morrowatt.operators.quantiles import approx_quantiles
from morrowatt.operators.replay import loads_as_of_midnight
from morrowatt.operators.splits import chronological_split
from morrowatt.operators.weather import align_weather
from morrowatt.plans.inputs import Inputs
from morrowatt.sources.sinks import JobOutput

ALL_HOURS = -1


def baseline_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    end: TimestampLike = PERIOD_END,
    gradient: float = HEATING_GRADIENT,
    cap: float = HEATING_BASE_TEMP,
) -> DataFrame:
    """Evaluate the persistence and temperature-corrected baselines before and after the cutoff.

    Writes the ``metrics`` table and a text ``report``.
    """
    output = JobOutput(spark, output_dir)
    df = chronological_split(
        Inputs(spark, data_dir).day_ahead_rows(), start, cutoff, end
    )
    df = baselines.persistence_forecast(df).withColumnRenamed("yhat", "persistence")
    df = baselines.expert_forecast(df, gradient, cap).withColumnRenamed(
        "yhat", "expert"
    )
    scored = df.unpivot(
        [*SERIES_KEYS, "split", "y"], ["persistence", "expert"], "model_name", "yhat"
    )
    metrics = output.store(
        "metrics", train_test_report(scored, FORECAST_KEYS).drop("r2")
    )
    output.write(text={"report": format_report(metrics, [*FORECAST_KEYS, "split"])})
    return metrics


def expert_forecast(
    spark: SparkSession,
    data_dir: str,
    gradient: float = HEATING_GRADIENT,
    cap: float = HEATING_BASE_TEMP,
) -> DataFrame:
    """Forecast each hour from the previous day's load, with and without a fixed heating gradient correction."""
    scored = baselines.expert_forecast(
        Inputs(spark, data_dir).day_ahead_rows(), gradient, cap
    )
    return scored.select(*SERIES_KEYS, "ds", "y", "y_lag_1d", "yhat")


def station_expert_forecast(
    spark: SparkSession,
    data_dir: str,
    gradient: float = STATION_GRADIENT,
    gate: float | None = HEATING_BASE_TEMP,
) -> DataFrame:
    """Forecast from the previous day's load, adjusted in cold hours by the forecast temperature change at the series' station."""
    inputs = Inputs(spark, data_dir)
    with_metadata = join_series_metadata(
        inputs.hourly(packed=True), inputs["load_series"], *STATION_KEYS, "size_ratio"
    )
    load = add_previous_day_lags(drop_missing(with_metadata, STATION_KEYS), ["y"])
    forecasts = add_previous_day_lags(
        inputs.station_values(["temp_fcst"], packed=True), ["temp_fcst"], STATION_KEYS
    )
    joined = left_join_by_week(
        load, forecasts, STATION_KEYS, [*SERIES_KEYS, "size_ratio"]
    )
    features = drop_missing(joined, ["y_lag_1d", "temp_fcst_lag_1d", "size_ratio"])
    scored = baselines.station_expert_forecast(features, gradient, gate)
    return scored.select(
        *SERIES_KEYS, "ds", "y", "temp_fcst", "temp_fcst_lag_1d", "yhat"
    )


def point_forecast_check(
    spark: SparkSession, data_dir: str, at: TimestampLike = "2016-12-20 14:00"
) -> DataFrame:
    """Spot-check both baselines at a single hour for all series, returning their inputs and percentage errors."""
    inputs = Inputs(spark, data_dir)
    day_before = to_datetime(at) - timedelta(days=1)
    load = lookup_offset(
        time_slice(inputs.hourly(), day_before), {"y": "y_lag_1d"}, HOURS_PER_DAY
    )
    features = inputs.with_weather(
        load, align_weather(time_slice(inputs.zone_temperatures(), day_before))
    )
    scored = baselines.expert_forecast(features).withColumnRenamed(
        "yhat", "expert_yhat"
    )
    return value_at(
        scored, at, ["y", "y_lag_1d", "temp_fcst", "temp_obs_lag_1d", "expert_yhat"]
    ).withColumns(
        {
            "persistence_error_pct": 100 * relative_error("y", "y_lag_1d"),
            "expert_error_pct": 100 * relative_error("y", "expert_yhat"),
        }
    )


def point_in_time_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the persistence forecast on data received by each midnight, to measure the impact of late-arriving data.

    Writes ``forecasts``, and ``metrics`` for the point-in-time and hindsight forecasts over the hours that have both.
    """
    output = JobOutput(spark, output_dir)
    forecast_cols = ["yhat_known", "yhat_hindsight"]
    forecasts = output.store(
        "forecasts", loads_as_of_midnight(Inputs(spark, data_dir)["load_readings"])
    )
    scored = drop_missing(forecasts, forecast_cols).unpivot(
        [*SERIES_KEYS, "y"], forecast_cols, "model_name", "yhat"
    )
    output.write(parquet={"metrics": error_metrics(scored, FORECAST_KEYS)})
    return forecasts


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate median and tail errors of the persistence forecast per hour of day, for setting alert thresholds.

    All series are pooled. The row with hour -1 is the rollup across all hours.
    """
    scored = baselines.persistence_forecast(
        add_previous_day_lags(Inputs(spark, data_dir).readings(), ["y"])
    )
    errors = (
        with_errors(scored)
        .where(F.col("ape").isNotNull())
        .withColumn("hour", hour_of())
    )
    quantiles = approx_quantiles(
        "ape", {"q50": 0.5, "q9975": WORST_ERROR_QUANTILE}, rank_error
    )
    summary = errors.rollup("hour").agg(F.count("*").alias("n"), *quantiles)
    return summary.where(F.col("n") > 0).fillna({"hour": ALL_HOURS})
