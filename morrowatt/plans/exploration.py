"""Exploratory analysis jobs that produce chart data: load curves, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS, STATION_KEYS, ZONE_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.times import TimestampLike, utc_date
from morrowatt.operators import correlation, profile, revisions, weather
from morrowatt.operators.filters import in_slice, time_slice
from morrowatt.operators.joins import join_calendar
from morrowatt.operators.ordering import preview
from morrowatt.operators.quantiles import QUARTILES, approx_quantiles
from morrowatt.plans.inputs import Inputs
from morrowatt.sources.tariffs import tariff_calendar
from morrowatt.workspace import materialize

PREVIEW_SECTIONS = {"head": slice(5), "slice": slice(450, 501), "tail": slice(-5, None)}
FEATURE_FAMILIES = (
    "load=y,*y_lag_*",
    "temperature=*temp_*",
    "calendar=month,hour,weekday,day_of_year",
)


def load_week_slice(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2016-12-20",
    days: int = 7,
) -> DataFrame:
    """Filter each series to a time range (one week by default) for plotting, and flag the first day."""
    return time_slice(Inputs(spark, data_dir).readings(), start, days).withColumn(
        "in_first_day", in_slice(start)
    )


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head, the tail and a middle slice of each series' readings."""
    return preview(materialize(Inputs(spark, data_dir).readings()), PREVIEW_SECTIONS)


def station_snapshot(
    spark: SparkSession, data_dir: str, at: TimestampLike | None = None
) -> DataFrame:
    """Return station names, coordinates and temperatures for a map, by default at each zone's first observed hour."""
    inputs = Inputs(spark, data_dir)
    snapshot = weather.station_snapshot(
        inputs["station_weather"], inputs["weather_stations"], at
    )
    return snapshot.select(
        *STATION_KEYS,
        *ZONE_KEYS,
        "station_name",
        "longitude",
        "latitude",
        "ds",
        "temp_obs",
    )


def describe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series' full-resolution load: count, mean, standard deviation, min, max and exact quartiles."""
    return profile.describe_numeric(
        materialize(Inputs(spark, data_dir).readings().drop("ds")), "y"
    )


def describe_features(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    families: Sequence[str] = FEATURE_FAMILIES,
) -> DataFrame:
    """Compute per-series summary statistics for the numeric columns in each feature family.

    ``feature_table`` is the path of a Parquet table; if omitted, the enriched features are built. A family spec
    looks like ``load=y,*y_lag_*``: plain names match exactly, and ``*text*`` matches a case-sensitive substring.
    """
    features = (
        spark.read.parquet(feature_table)
        if feature_table
        else Inputs(spark, data_dir).enriched_rows()
    )
    specs = (family.split("=", 1) for family in families)
    return profile.describe_families(
        features, {name: profile.Family.parse(patterns) for name, patterns in specs}
    )


def describe_zone_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's observed and forecast temperature, to sanity-check the weighted values."""
    zone_temps = Inputs(spark, data_dir).zone_temperatures()
    unpivoted = zone_temps.unpivot(
        list(ZONE_KEYS), list(revisions.TEMPERATURE_COLUMNS), "measure", "temp"
    )
    return profile.describe_numeric(
        materialize(unpivoted), "temp", [*ZONE_KEYS, "measure"]
    )


def approx_load_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate quartiles of each series' raw readings in a single pass, regardless of series length."""
    readings = Inputs(spark, data_dir)["load_readings"].where(is_finite("y"))
    return readings.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n"),
        F.min("y").alias("min_y"),
        *approx_quantiles("y", QUARTILES, rank_error),
        F.max("y").alias("max_y"),
    )


def seasonal_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build winter and summer daily load profiles (hourly mean, min and max) by weekday and by day type."""
    return profile.load_profile(Inputs(spark, data_dir).hourly())


def temperature_response(
    spark: SparkSession, data_dir: str, bin_width: float = 1.0
) -> DataFrame:
    """Aggregate each series' load by forecast temperature bin."""
    return profile.temperature_response(
        Inputs(spark, data_dir).load_and_temperature(), bin_width
    )


def monthly_degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy consumption and heating and cooling degree-hours per series and month."""
    return profile.degree_hours(Inputs(spark, data_dir).load_and_temperature())


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the load on each holiday with the same hours one week earlier."""
    inputs = Inputs(spark, data_dir)
    comparison_days = profile.comparison_days(inputs["holidays"])
    readings = inputs["load_readings"].join(
        comparison_days, utc_date() == F.col("day"), "left_semi"
    )
    return profile.holiday_effect(revisions.hourly_load(readings), comparison_days)


def tariff_colour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly load across tariff colours, to evaluate the price signal as a feature."""
    inputs = Inputs(spark, data_dir)
    calendar = tariff_calendar(inputs["tariff_files"])
    return profile.colour_profile(
        join_calendar(inputs.hourly(), calendar, "tariff_date")
    )


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' load autocorrelation at lags of one hour, one day and one week."""
    return correlation.lag_correlation(Inputs(spark, data_dir).hourly())


def station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate observed temperatures for each pair of stations in a zone, to measure redundancy."""
    inputs = Inputs(spark, data_dir)
    return correlation.station_correlation(
        inputs.station_values(["temp_obs"]), inputs["weather_stations"]
    )


def seasonal_station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station correlation matrix per zone and season."""
    inputs = Inputs(spark, data_dir)
    return correlation.seasonal_correlation(
        inputs.station_values(["temp_obs"]), inputs["weather_stations"]
    )


def station_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' load with the observed temperature of every station in its zone."""
    inputs = Inputs(spark, data_dir)
    series = inputs["load_series"]
    correlations = correlation.load_station_correlation(
        inputs.hourly(),
        series,
        inputs.station_values(["temp_obs"]),
        inputs["weather_stations"],
    )
    assigned_stations = series.select(
        *SERIES_KEYS, *STATION_KEYS, F.lit(True).alias("is_own_station")
    )
    return correlations.join(
        assigned_stations, [*SERIES_KEYS, *STATION_KEYS], "left"
    ).fillna({"is_own_station": False})
