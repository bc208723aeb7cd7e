"""Data quality jobs that report coverage, gaps and outliers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import (
    CUTOFF,
    PERIOD_END,
    PERIOD_START,
    SERIES_KEYS,
    TRAIN_START,
    ZONE_KEYS,
)
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.times import TimestampLike, month_start
from morrowatt.operators import (
    datasets,
    gaps,
    outliers,
    profile,
    repair,
    splits,
    weather,
)
from morrowatt.operators.features import add_calendar_fields
from morrowatt.operators.filters import drop_missing, in_period, filter_whole_hours
from morrowatt.operators.joins import join_series_metadata, left_join_by_week
from morrowatt.operators.revisions import reported_hours
from morrowatt.plans.inputs import Inputs
from morrowatt.sources.sinks import JobOutput
from morrowatt.workspace import materialize, release

FEEDS = ("load_readings", "station_weather", "issued_forecasts")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feeds: row counts, and each column's type and number of populated and missing values."""
    inputs = Inputs(spark, data_dir)
    profiles = (
        profile.table_profile(inputs[name]).select(F.lit(name).alias("table_name"), "*")
        for name in FEEDS
    )
    return reduce(DataFrame.union, profiles)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time range, duplicate timestamps and missing values of each series."""
    inputs = Inputs(spark, data_dir)
    coverage = profile.describe_time(
        inputs["load_readings"], also=[F.count_if(~is_finite("y")).alias("n_missing_y")]
    )
    listed_series = inputs["load_series"].select(
        *SERIES_KEYS, F.lit(True).alias("listed")
    )
    return (
        listed_series.join(coverage, list(SERIES_KEYS), "full").fillna(False).fillna(0)
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and readings in the raw history per month, per year and overall."""
    return profile.approx_coverage(Inputs(spark, data_dir)["load_readings"])


def incomplete_hours(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = PERIOD_START,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """List the hours with a missing load or aligned temperature, as a check before modelling."""
    inputs = Inputs(spark, data_dir)
    hours = inputs.with_weather(
        reported_hours(inputs["load_readings"]), inputs.aligned_weather()
    )
    return datasets.find_missing_inputs(hours).withColumn(
        "in_period", in_period(start, end)
    )


def missing_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per series and feature, to show how many prepared rows a model using it would drop."""
    features = [*datasets.TEMPERATURE_FEATURES, *datasets.LAG_FEATURES]
    return profile.null_counts(Inputs(spark, data_dir).enriched_rows(), features)


def missing_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each hourly series, as runs of consecutive missing hours."""
    return gaps.missing_runs(gaps.hour_masks(Inputs(spark, data_dir).raw_hours()))


def longest_complete_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' longest period with no missing hour, load or temperature, for use as a training window."""
    inputs = Inputs(spark, data_dir)
    load_masks = join_series_metadata(
        gaps.hour_masks(inputs.raw_hours()), inputs["load_series"], *ZONE_KEYS
    )
    weather_masks = gaps.hour_masks(
        drop_missing(inputs.aligned_weather(), datasets.TEMPERATURE_FEATURES), ZONE_KEYS
    )
    return gaps.longest_run(gaps.common_hours(load_masks, weather_masks, ZONE_KEYS))


def split_summary(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = TRAIN_START,
    cutoff: TimestampLike = CUTOFF,
    warmup_days: int = 1,
) -> DataFrame:
    """Split each series chronologically, with a warm-up period for lag features, and report the split sizes."""
    hourly = Inputs(spark, data_dir).hourly()
    return splits.split_summary(
        splits.chronological_split(
            hourly, start, cutoff, None, warmup_days, keep_unused=True
        )
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly error of each station's day-ahead temperature forecasts against its observations."""
    return weather.monthly_forecast_error(Inputs(spark, data_dir).station_values())


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours each station's missing values leave its zone without a temperature, in total and as sole cause."""
    inputs = Inputs(spark, data_dir)
    return weather.station_outages(inputs.station_values(), inputs["weather_stations"])


def load_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find outliers relative to each series' median load for the same month, day type and hour."""
    return _find_load_outliers(
        materialize(Inputs(spark, data_dir).readings()), threshold
    )


def _find_load_outliers(readings: DataFrame, threshold: float) -> DataFrame:
    calendar_cols = ["month", "hour", "is_workday"]
    with_calendar = add_calendar_fields(readings, calendar_cols)
    return outliers.find_robust_outliers(
        with_calendar, [*SERIES_KEYS, *calendar_cols], threshold
    ).drop(*calendar_cols)


def repair_load_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    longest_run: int = repair.MAX_INTERPOLATION_HOURS,
    threshold: float = 5.0,
) -> DataFrame:
    """Reindex each series to a continuous hourly grid, impute outliers and gaps, and flag unmeasured values.

    Outliers are detected as in :func:`load_outliers`. Up to ``longest_run`` consecutive outlier or missing hours are
    interpolated. Longer runs are imputed from the same hours of the adjacent weeks. Writes ``repaired_history``.
    """
    readings = materialize(Inputs(spark, data_dir).readings(packed=True), compact=True)
    outlier_scores = filter_whole_hours(
        _find_load_outliers(readings, threshold)
    ).select(*SERIES_KEYS, "ds", "score")
    scored = left_join_by_week(
        filter_whole_hours(readings), outlier_scores, SERIES_KEYS
    )
    hourly = materialize(
        scored.select(*SERIES_KEYS, "ds", "y", F.col("score").isNull().alias("good")),
        compact=True,
    )
    history = JobOutput(spark, output_dir).store(
        "repaired_history", repair.repair_hours(hourly, longest_run)
    )
    release(readings, hourly)
    return history


def clipped_load_statistics(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Estimate each series' plausible load range per month by sigma clipping until no outliers remain."""
    readings = materialize(
        Inputs(spark, data_dir)
        .readings()
        .select(*SERIES_KEYS, month_start().alias("month_start"), "y")
    )
    return outliers.clipped_statistics(readings, [*SERIES_KEYS, "month_start"], sigmas)
