"""Forecast error metrics and diagnostics.

``scored`` is a DataFrame with ``ds``, the actual load ``y`` and the forecast ``yhat``; rows missing
either value are excluded. ``keys`` identifies a forecast. Quantiles, histograms and calibration
scan their input several times, so pass a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import (
    DAILY_ERROR_THRESHOLD,
    LARGE_ERROR_THRESHOLD,
    SERIES_KEYS,
    WORST_ERROR_QUANTILE,
)
from morrowatt.functions.errors import (
    r_squared,
    relative_error,
    root_mean_squared_error,
)
from morrowatt.functions.numbers import as_percent
from morrowatt.functions.times import hour_of, round_to_day, utc_date, weekday_of
from morrowatt.operators.features import holiday_flag
from morrowatt.operators.filters import drop_missing
from morrowatt.operators.groups import MAX_GROUP_ROWS, join_summary, split_by_group_size
from morrowatt.operators.joins import join_calendar
from morrowatt.operators.ordering import add_row_numbers
from morrowatt.operators.quantiles import exact_quantiles
from morrowatt.workspace import materialize


def with_errors(scored: DataFrame) -> DataFrame:
    """Add ``ape``, the absolute error as a fraction of the load, null where the load is zero."""
    return drop_missing(scored, ["y", "yhat"]).withColumn("ape", relative_error())


def _with_valid_errors(scored: DataFrame) -> DataFrame:
    return with_errors(scored).where(F.col("y") != 0)


def error_metrics(scored: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute the row count, MAPE, maximum APE, RMSE and R-squared. Only the APE metrics exclude zero loads."""
    return (
        with_errors(scored)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("ape").alias("mape"),
            F.max("ape").alias("max_ape"),
            root_mean_squared_error().alias("rmse"),
            r_squared().alias("r2"),
        )
    )


def train_test_report(
    scored: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute :func:`error_metrics` per ``split``. A test error far above the training error indicates overfitting."""
    return error_metrics(scored, [*keys, "split"])


def format_report(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format each row of :func:`error_metrics` as text, with percentages to one decimal and RMSE in whole MW."""

    def format_percent(col: str) -> Column:
        return F.when(F.col(col).isNull(), "n/a").otherwise(
            F.format_string("%.1f%%", as_percent(col))
        )

    line = F.format_string(
        "%s: mean error %s, worst error %s, RMSE %.0f MW over %d hours",
        F.concat_ws(" ", *(F.format_string(f"{key}=%s", key) for key in keys)),
        format_percent("mape"),
        format_percent("max_ape"),
        F.bround("rmse"),
        "n",
    )
    return metrics.orderBy(*keys).select(line.alias("line"))


def error_breakdown(
    scored: DataFrame,
    holidays: DataFrame | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute mean load and MAPE by weekday, by hour and, given a calendar, by holiday flag, in one pass."""
    errors_df = with_errors(scored).select(*keys, "ds", "y", "ape")
    dimensions = {"weekday": weekday_of(), "hour": hour_of()}
    if holidays is not None:
        errors_df, dimensions["holiday"] = (
            join_calendar(errors_df, holidays),
            holiday_flag(),
        )
    return (
        errors_df.withColumns(dimensions)
        .unpivot([*keys, "y", "ape"], list(dimensions), "dimension", "level")
        .groupBy(*keys, "dimension", "level")
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("mean_y"),
            F.avg("ape").alias("mape"),
        )
    )


def _assign_bins(df: DataFrame, col: str, bins: int, keys: Sequence[str]) -> DataFrame:
    """Add ``bin_no`` using equal-width bins from each group's ``low`` to ``high``; the last bin includes ``high``."""
    if bins < 1:
        raise ValueError("there must be at least one bin")
    margin = F.when(F.min(col) == F.max(col), 0.5).otherwise(0.0)
    bounds_df = df.groupBy(*keys).agg(
        (F.min(col) - margin).alias("low"), (F.max(col) + margin).alias("high")
    )
    position = F.try_divide(
        bins * (F.col(col) - F.col("low")), F.col("high") - F.col("low")
    )
    bin_no = F.least(F.floor(position), F.lit(bins - 1)).cast("int")
    return join_summary(df, materialize(bounds_df), keys).withColumn("bin_no", bin_no)


def error_histogram(
    scored: DataFrame, bins: int = 100, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count relative errors in equal-width bins from the minimum to the maximum, including empty bins."""
    counts_df = (
        _assign_bins(_with_valid_errors(scored), "ape", bins, keys)
        .groupBy(*keys, "low", "high", "bin_no")
        .count()
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    return counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *keys,
        bin_no,
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        F.when(bin_no == bins - 1, high)
        .otherwise(low + (bin_no + 1) * (high - low) / bins)
        .alias("bin_high"),
        F.coalesce(F.try_element_at("counts", bin_no), F.lit(0)).alias("n"),
    )


def forecast_calibration(
    scored: DataFrame, bins: int = 20, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the mean forecast and mean load per equal-width forecast bin. A difference indicates bias."""
    return (
        _assign_bins(drop_missing(scored, ["y", "yhat"]), "yhat", bins, keys)
        .groupBy(*keys, "bin_no")
        .agg(
            F.count("*").alias("n"),
            F.avg("yhat").alias("mean_yhat"),
            F.avg("y").alias("mean_y"),
        )
    )


def error_quantile(
    scored: DataFrame,
    q: float = WORST_ERROR_QUANTILE,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the exact quantile ``q`` of the relative errors as ``threshold``."""
    return exact_quantiles(with_errors(scored), "ape", {"threshold": q}, keys).drop("n")


def worst_errors(
    scored: DataFrame,
    q: float = WORST_ERROR_QUANTILE,
    keys: Sequence[str] = SERIES_KEYS,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the rows at or above the error quantile, including ties, with ``error_rank`` 1 for the largest error.

    Only a fraction ``1 - q`` of a forecast's rows can exceed the threshold, but all of them can equal it, e.g. for
    an all-zero forecast. Large sets of ties are therefore ranked without sorting them in a single task.
    """
    ape, threshold = F.col("ape"), F.col("threshold")
    errors_df = join_summary(
        with_errors(scored), materialize(error_quantile(scored, q, keys)), keys
    )
    worst_df = materialize(errors_df.where(ape >= threshold))
    above_df = worst_df.where(ape > threshold)
    small_ties_df, large_ties_df = split_by_group_size(
        worst_df.where(ape == threshold), keys, group_limit
    )
    rank_window = Window.partitionBy(*keys).orderBy(ape.desc(), "ds")
    ranked_df = above_df.union(small_ties_df).withColumn(
        "error_rank", F.row_number().over(rank_window).cast("long")
    )
    if large_ties_df is None:
        return ranked_df
    ties_df = join_summary(
        add_row_numbers(large_ties_df, keys, group_limit),
        above_df.groupBy(*keys).count(),
        keys,
        "left",
    )
    return ranked_df.union(
        ties_df.select(
            *worst_df.columns, F.coalesce("count", F.lit(0)) + F.col("row_no") + 1
        )
    )


def large_errors(
    scored: DataFrame, threshold: float = LARGE_ERROR_THRESHOLD
) -> DataFrame:
    """Return the rows whose absolute relative error is at least ``threshold``."""
    return with_errors(scored).where(F.col("ape") >= threshold)


def daily_max_error(
    scored: DataFrame, day: str = "calendar", keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each day's maximum relative error and its timestamp, breaking ties by earliest time.

    ``day`` groups rows by ``"calendar"`` date, or by the ``"nearest"`` midnight to avoid splitting a night.
    """
    if day not in ("calendar", "nearest"):
        raise ValueError(
            f"a day is the 'calendar' date or the 'nearest' midnight, not {day!r}"
        )
    date = utc_date(round_to_day() if day == "nearest" else "ds")
    return (
        _with_valid_errors(scored)
        .groupBy(*keys, date.alias("error_date"))
        .agg(
            F.max("ape").alias("max_ape"),
            F.min_by("ds", F.struct(-F.col("ape"), "ds")).alias("worst_ds"),
        )
    )


def bad_days(
    scored: DataFrame,
    threshold: float = DAILY_ERROR_THRESHOLD,
    day: str = "calendar",
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the days whose maximum error is at least ``threshold``. Rows are filtered before the shuffle."""
    return daily_max_error(large_errors(scored, threshold), day, keys)


def error_timeline(
    scored: DataFrame, models: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Pivot the forecasts and errors of ``models`` to one row per series and timestamp.

    Also returns the load and ``best_model``, which is chosen from all models in the input.
    """
    pivot_cols = (
        F.max(F.when(F.col("model_name") == model, F.col(col))).alias(f"{col}_{model}")
        for col in ("yhat", "ape")
        for model in models
    )
    abs_error = F.abs(F.col("y") - F.col("yhat"))
    return (
        with_errors(scored)
        .groupBy(*keys, "ds")
        .agg(
            F.max("y").alias("y"),
            F.count("*").alias("n_models"),
            F.min(F.struct(abs_error, "model_name"))["model_name"].alias("best_model"),
            *pivot_cols,
        )
    )


def leaderboard(scored: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rank each series' models by RMSE relative to the persistence baseline ``y_lag_1d`` on the same hours.

    The ratio makes models comparable even when they cover different hours of varying difficulty.
    """
    rmse = root_mean_squared_error()
    persistence_rmse = root_mean_squared_error("y", "y_lag_1d")
    rank_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("rmse_ratio"), "model_name"
    )
    return (
        drop_missing(scored, ["y", "yhat", "y_lag_1d"])
        .groupBy(*keys, "model_name")
        .agg(
            F.count("*").alias("n"),
            rmse.alias("rmse"),
            persistence_rmse.alias("persistence_rmse"),
            F.try_divide(rmse, persistence_rmse).alias("rmse_ratio"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )
