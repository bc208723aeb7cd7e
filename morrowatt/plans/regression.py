"""Jobs that fit and evaluate a per-series regression on temperature and calendar features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import (
    CUTOFF,
    MIN_TRAINING_HOURS,
    PERIOD_END,
    SERIES_KEYS,
    TRAIN_START,
    ZONE_KEYS,
)
from morrowatt.functions.times import TimestampLike
from morrowatt.models import linear, robust
from morrowatt.models.least_squares import rank_coefficients
from morrowatt.models.selection import forward_selection
from morrowatt.operators import evaluation
from morrowatt.operators.features import add_degree_features, holiday_flag
from morrowatt.operators.filters import drop_missing, filter_whole_hours
from morrowatt.operators.joins import join_on_time
from morrowatt.operators.profile import temperature_response
from morrowatt.operators.splits import chronological_split, is_test, is_train
from morrowatt.plans.inputs import Inputs
from morrowatt.sources import load_files
from morrowatt.sources.keyed_table import KeyedTable, Layout
from morrowatt.sources.sinks import JobOutput
from morrowatt.workspace import materialize, materialize_all

PUBLISHED_SCHEMA = (
    "series_id bigint, ds timestamp, temp_fcst double, yhat double, n_train bigint"
)


def _training_rows(
    inputs: Inputs, start: TimestampLike, cutoff: TimestampLike
) -> DataFrame:
    return chronological_split(inputs.regression_rows(), start, cutoff, end=cutoff)


def linear_forecast(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Fit one regression per series on heating, cooling and calendar features, and predict training and test hours."""
    split_df = chronological_split(
        Inputs(spark, data_dir).regression_rows(), start, cutoff, end
    )
    return linear.linear_forecast(materialize(split_df)).select(
        *SERIES_KEYS, "ds", "split", "y", "yhat"
    )


def linear_coefficients(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
) -> DataFrame:
    """List each series' regression coefficients, including its heating and cooling gradients, largest first."""
    model = linear.fit_linear(_training_rows(Inputs(spark, data_dir), start, cutoff))
    return rank_coefficients(model.coefficient_table())


def workday_linear_coefficients(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
) -> DataFrame:
    """List the coefficients of the reduced model, which has a workday flag instead of weekdays and no intercept."""
    train = _training_rows(Inputs(spark, data_dir), start, cutoff)
    return linear.fit_linear(train, linear.WORKDAY_DESIGN).coefficient_table()


def linear_temperature_response(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Compare test forecasts with actual load per degree, to show where the piecewise linear model fits poorly."""
    split_df = materialize(
        chronological_split(
            Inputs(spark, data_dir).regression_rows(), start, cutoff, end
        )
    )
    return temperature_response(
        linear.linear_forecast(split_df).where(is_test()), cols=["y", "yhat"]
    )


def linear_model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Fit the regression for every series and return a breakdown of its test errors.

    Writes ``coefficients``, ``metrics`` and, for the test hours, ``error_histogram``, ``worst_errors``
    and ``temperature_response``.
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, output_dir)
    split_df = materialize(
        chronological_split(inputs.regression_rows(), start, cutoff, end)
    )
    model = linear.fit_linear(split_df.where(is_train()))
    scored = model.score(linear.add_linear_features(split_df)).select(
        *split_df.columns, "yhat"
    )
    test = materialize(scored.where(is_test()))
    output.write(
        parquet={
            "coefficients": rank_coefficients(model.coefficient_table()),
            "metrics": evaluation.train_test_report(scored),
            "error_histogram": evaluation.error_histogram(test),
            "worst_errors": evaluation.worst_errors(test),
            "temperature_response": temperature_response(test, cols=["y", "yhat"]),
        }
    )
    breakdown = evaluation.error_breakdown(test, inputs["holidays"])
    return breakdown.withColumn("mape_pct", 100 * F.col("mape")).drop("mape")


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "day",
) -> DataFrame:
    """Forecast the next day's 24 hours for every series from its full history and the temperature forecast.

    Upserts into ``forecasts`` by series and hour, so a rerun leaves earlier days unchanged.
    Writes the series without a forecast, and the reason, to ``unforecast_series``.
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, output_dir)
    temperatures, hours = materialize_all(
        inputs.zone_temperatures(["temp_fcst"]),
        linear.next_day_hours(inputs.raw_hours()),
    )
    model = linear.fit_linear(
        drop_missing(inputs.with_weather(inputs.hourly(), temperatures), ["temp_fcst"])
    )
    predictions = model.predict(
        linear.add_linear_features(inputs.with_weather(hours, temperatures))
    )

    keys = [*SERIES_KEYS, "ds"]
    table = KeyedTable(
        spark,
        output.path("forecasts"),
        PUBLISHED_SCHEMA,
        keys,
        lambda df: df,
        Layout(period),
    )
    forecasts = materialize(
        predictions.join(model.parameters, list(SERIES_KEYS)).to(table.schema)
    )
    table.replace(forecasts)
    output.write(
        parquet={
            "unforecast_series": _find_series_without_forecast(
                inputs["load_series"], hours, forecasts
            )
        }
    )
    return forecasts


def _find_series_without_forecast(
    series: DataFrame, expected_hours: DataFrame, forecasts: DataFrame
) -> DataFrame:
    expected_counts = expected_hours.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_wanted")
    )
    issued_counts = forecasts.groupBy(*SERIES_KEYS).agg(
        F.count("yhat").alias("n_issued")
    )
    reason = (
        F.when(F.col("n_wanted").isNull(), "no_load")
        .when(F.col("n_issued").isNull(), "no_temperature_history")
        .when(F.col("n_issued") == 0, "no_temperature_forecast")
    )
    all_series = (
        series.select(*SERIES_KEYS)
        .join(expected_counts, list(SERIES_KEYS), "full")
        .join(issued_counts, list(SERIES_KEYS), "left")
    )
    return all_series.select(*SERIES_KEYS, reason.alias("reason")).dropna()


def rolling_backtest(
    spark: SparkSession, data_dir: str, min_hours: int = MIN_TRAINING_HOURS
) -> DataFrame:
    """Backtest the regression across seasons, refitting on all earlier history before scoring each month."""
    df = materialize(Inputs(spark, data_dir).regression_rows(), compact=True)
    monthly_metrics = linear.monthly_backtest(df, min_rows=min_hours)
    return monthly_metrics.select(
        *SERIES_KEYS, "month_start", "n_train", "n_test", "mape", "rmse"
    )


def regional_models(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = CUTOFF
) -> DataFrame:
    """Fit and evaluate the regression for each region in the wide-format load exports and for the zone total."""
    inputs = Inputs(spark, data_dir)
    keys = [*ZONE_KEYS, "region"]
    load = load_files.regional_values(
        filter_whole_hours(load_files.judge_regional_lines(inputs["regional_files"]))
    )
    hours = join_on_time(
        load.drop("file_id"), inputs.zone_temperatures(["temp_fcst"]), ZONE_KEYS
    )
    split_df = materialize(chronological_split(hours, None, cutoff))
    model = linear.fit_linear(split_df.where(is_train()), keys=keys)
    errors = evaluation.error_metrics(
        model.score(linear.add_linear_features(split_df.where(is_test()))), keys
    )
    report = model.parameters.join(errors.withColumnRenamed("n", "n_test"), keys)
    return report.select(*keys, "n_train", "n_test", "mape", "max_ape", "rmse")


def forward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    min_gain: float = 0.01,
) -> DataFrame:
    """Find the feature groups that improve each series' forecast, using forward stepwise selection."""
    split_df = chronological_split(
        Inputs(spark, data_dir).enriched_rows(), start, cutoff
    )
    return forward_selection(
        add_degree_features(split_df).withColumn("is_holiday", holiday_flag()),
        min_gain=min_gain,
    )


def robust_heating_gradient(
    spark: SparkSession, data_dir: str, min_hours: int = MIN_TRAINING_HOURS
) -> DataFrame:
    """Estimate each series' heating gradient with a fit that is robust to spikes and dropouts."""
    return robust.robust_heating_gradient(
        Inputs(spark, data_dir).regression_rows(), min_hours
    )
