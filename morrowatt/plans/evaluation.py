"""Jobs that evaluate forecasts received from external forecasters."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.defaults import (
    DAILY_ERROR_THRESHOLD,
    CUTOFF,
    FORECAST_KEYS,
    LARGE_ERROR_THRESHOLD,
    WORST_ERROR_QUANTILE,
)
from morrowatt.functions.times import HOURS_PER_DAY, TimestampLike
from morrowatt.operators import evaluation
from morrowatt.operators.joins import join_on_time
from morrowatt.operators.lags import add_previous_day_lags
from morrowatt.operators.profile import describe_numeric
from morrowatt.operators.quantiles import exact_quantiles
from morrowatt.operators.splits import chronological_split
from morrowatt.plans.inputs import Inputs
from morrowatt.sources.sinks import JobOutput
from morrowatt.workspace import materialize

DEFAULT_FORECASTERS = ("desk", "bureau", "legacy")


def train_test_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = CUTOFF,
) -> DataFrame:
    """Compute MAPE, maximum APE, RMSE and R-squared per series and model, before and after the cutoff.

    Writes the ``metrics`` table and a text ``report``.
    """
    output = JobOutput(spark, output_dir)
    pairs = chronological_split(Inputs(spark, data_dir).pairs(), None, cutoff)
    metrics = output.store(
        "metrics", evaluation.train_test_report(pairs, FORECAST_KEYS)
    )
    output.write(
        text={"report": evaluation.format_report(metrics, [*FORECAST_KEYS, "split"])}
    )
    return metrics


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MAPE and mean load by weekday, by hour and by holiday flag for each series and model."""
    inputs = Inputs(spark, data_dir)
    return evaluation.error_breakdown(inputs.pairs(), inputs["holidays"], FORECAST_KEYS)


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Build a histogram of absolute percentage errors (APE) per series and model."""
    return evaluation.error_histogram(
        materialize(Inputs(spark, data_dir).pairs().drop("ds")), bins, FORECAST_KEYS
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper-tail quantile of each model's APE across all series."""
    errors = materialize(
        evaluation.with_errors(Inputs(spark, data_dir).pairs()).select(
            "model_name", "ape"
        )
    )
    return exact_quantiles(
        errors, "ape", {"q50": 0.5, "q9975": WORST_ERROR_QUANTILE}, ["model_name"]
    )


def worst_errors(
    spark: SparkSession, data_dir: str, quantile: float = WORST_ERROR_QUANTILE
) -> DataFrame:
    """Return the hours at or above the APE quantile of their series and model, ranked by descending error."""
    return evaluation.worst_errors(
        materialize(Inputs(spark, data_dir).pairs()), quantile, FORECAST_KEYS
    )


def large_errors(
    spark: SparkSession, data_dir: str, threshold: float = LARGE_ERROR_THRESHOLD
) -> DataFrame:
    """Return the forecast hours whose APE is at or above the threshold."""
    return evaluation.large_errors(Inputs(spark, data_dir).pairs(), threshold)


def daily_max_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum APE and its timestamp per series, model and calendar day, to track error over time."""
    return evaluation.daily_max_error(
        Inputs(spark, data_dir).pairs(), "calendar", FORECAST_KEYS
    )


def daily_max_error_summary(
    spark: SparkSession, data_dir: str, day: str = "nearest"
) -> DataFrame:
    """Compute summary statistics of the daily maximum APE per series and model."""
    daily_errors = evaluation.daily_max_error(
        Inputs(spark, data_dir).pairs(), day, FORECAST_KEYS
    )
    errors = daily_errors.withColumnRenamed("max_ape", "error").select(
        *FORECAST_KEYS, "error"
    )
    return describe_numeric(materialize(errors), "error", FORECAST_KEYS)


def bad_days(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DAILY_ERROR_THRESHOLD,
    day: str = "nearest",
) -> DataFrame:
    """Return the days on which a forecast's maximum APE is at or above the threshold, with any holiday name."""
    inputs = Inputs(spark, data_dir)
    high_error_days = evaluation.bad_days(inputs.pairs(), threshold, day, FORECAST_KEYS)
    holidays = inputs["holidays"].withColumnRenamed("holiday_date", "error_date")
    return high_error_days.join(holidays, "error_date", "left").select(
        *high_error_days.columns, "holiday"
    )


def error_timeline(
    spark: SparkSession, data_dir: str, models: tuple[str, ...] = DEFAULT_FORECASTERS
) -> DataFrame:
    """Pivot the hourly forecasts and errors of ``models``, with the actual load and the most accurate of all models."""
    return evaluation.error_timeline(Inputs(spark, data_dir).pairs(), models)


def forecast_calibration(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compare mean load with mean forecast per forecast bin, to detect bias at low or high load."""
    return evaluation.forecast_calibration(
        materialize(Inputs(spark, data_dir).pairs().drop("ds")), bins, FORECAST_KEYS
    )


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' forecasters by RMSE relative to a 24-hour persistence baseline over the same hours."""
    inputs = Inputs(spark, data_dir)
    actuals = add_previous_day_lags(inputs.actuals(hours_before=HOURS_PER_DAY), ["y"])
    return evaluation.leaderboard(join_on_time(inputs.forecasts(), actuals))
