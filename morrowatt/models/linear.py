"""Load regression with piecewise linear forecast temperature terms and categorical calendar features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import MIN_TRAINING_HOURS, SERIES_KEYS
from morrowatt.functions.times import (
    HOURS_PER_DAY,
    epoch_hour,
    from_epoch_hour,
    start_of_day,
    month_start,
    utc_date,
)
from morrowatt.models.design import Design, CategoricalTerm, LinearTerm
from morrowatt.models.least_squares import (
    LinearModel,
    fit_least_squares,
    fit_monthly_refits,
)
from morrowatt.operators.evaluation import error_metrics
from morrowatt.operators.features import (
    LEVELS,
    add_calendar_fields,
    add_degree_features,
)
from morrowatt.operators.parcels import shuffle_by_keys
from morrowatt.operators.splits import is_train

DEGREE_TERMS = [LinearTerm("heat_deg"), LinearTerm("cool_deg")]
HOURS, WEEKDAYS, MONTHS = (
    [CategoricalTerm(field, LEVELS[field])] for field in ("hour", "weekday", "month")
)
WORKDAYS = [CategoricalTerm("is_workday", LEVELS["is_workday"], label="workday")]

WEEKDAY_DESIGN = Design(
    {"degrees": DEGREE_TERMS, "hour": HOURS, "weekday": WEEKDAYS, "month": MONTHS}
)
WORKDAY_DESIGN = Design(
    {"degrees": DEGREE_TERMS, "hour": HOURS, "workday": WORKDAYS, "month": MONTHS},
    intercept=False,
)


def add_linear_features(df: DataFrame) -> DataFrame:
    """Add the feature columns both designs require, derived from ``ds`` and ``temp_fcst``."""
    return add_degree_features(add_calendar_fields(df, list(LEVELS)))


def fit_linear(
    train_df: DataFrame,
    design: Design = WEEKDAY_DESIGN,
    keys: Sequence[str] = SERIES_KEYS,
) -> LinearModel:
    """Fit each series on rows with ``ds``, ``y`` and ``temp_fcst``. Call :func:`add_linear_features` before scoring."""
    return fit_least_squares(add_linear_features(train_df), design, keys)


def linear_forecast(
    df: DataFrame, design: Design = WEEKDAY_DESIGN, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fit on the training rows of a materialized table with a ``split`` column, and add ``yhat`` to all its rows."""
    return (
        fit_linear(df.where(is_train()), design, keys)
        .score(add_linear_features(df))
        .select(*df.columns, "yhat")
    )


def monthly_backtest(
    df: DataFrame,
    design: Design = WEEKDAY_DESIGN,
    min_rows: int = MIN_TRAINING_HOURS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return error metrics for each month of a materialized table, using a model fitted on all earlier rows."""
    model = fit_monthly_refits(add_linear_features(df), design, min_rows, keys)
    # Models per series and month quickly grow too large to broadcast, so shuffle the hourly rows in packed batches.
    features_df = add_linear_features(
        shuffle_by_keys(df.withColumn("month_start", month_start()), model.keys)
    )
    metrics_df = error_metrics(model.score(features_df), model.keys).withColumnRenamed(
        "n", "n_test"
    )
    return model.parameters.join(metrics_df, list(model.keys)).drop("coefficients")


def next_day_hours(load_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return ``(keys, ds)`` for the 24 hours of the UTC day after each series' last row."""
    first_hour = epoch_hour(start_of_day(F.date_add(utc_date(F.max("ds")), 1)))
    next_day_df = load_df.groupBy(*keys).agg(
        F.sequence(first_hour, first_hour + HOURS_PER_DAY - 1).alias("hours")
    )
    return next_day_df.select(
        *keys,
        F.explode(F.transform("hours", lambda hour: from_epoch_hour(hour))).alias("ds")
    )
