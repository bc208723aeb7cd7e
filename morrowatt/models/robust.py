"""Heating gradient estimation that is robust to spikes and dropouts, using linear regression with Huber loss.

The fit is iterative, so each series is fitted within one task to avoid a full scan per iteration.
The task holds two values per hour, or 140 kB per year of history.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morrowatt.defaults import MIN_TRAINING_HOURS, SERIES_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.temperature import heating_degrees
from morrowatt.operators.groups import apply_to_groups

# Huber loss is linear beyond this many standard deviations, giving 95 percent efficiency on normal data.
HUBER_CONSTANT = 1.345
TOLERANCE = 1e-13
FIT_COLUMNS = ("plain_gradient", "delta", "base_load", "gradient")


def _fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    mean_x = np.average(x, weights=weights)
    mean_y = np.average(y, weights=weights)
    weighted_dx = weights * (x - mean_x)
    slope = weighted_dx @ (y - mean_y) / (weighted_dx @ (x - mean_x))
    return mean_y - slope * mean_x, slope


def fit_huber_line(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Run iteratively reweighted least squares from the OLS fit to convergence. Each step lowers the convex loss."""
    intercept, ols_slope = _fit_weighted_line(x, y, np.ones(len(x)))
    slope = ols_slope
    residuals = y - intercept - ols_slope * x
    delta = HUBER_CONSTANT * np.sqrt(np.mean(residuals**2))
    abs_tolerance = TOLERANCE * np.abs(y).max()
    max_change = delta
    while max_change > abs_tolerance:
        intercept_step, slope_step = _fit_weighted_line(
            x, residuals, delta / np.maximum(np.abs(residuals), delta)
        )
        step = intercept_step + slope_step * x
        intercept = intercept + intercept_step
        slope = slope + slope_step
        residuals = residuals - step
        max_change = np.abs(step).max()
    return dict(zip(FIT_COLUMNS, (ols_slope, delta, intercept, slope)))


def robust_heating_gradient(
    df: DataFrame, min_rows: int = MIN_TRAINING_HOURS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fit each series' load as ``base_load + gradient * heating degrees``, from hourly ``y`` and ``temp_fcst``.

    ``plain_gradient`` is the least-squares slope, and ``delta`` is the residual threshold above which an hour is
    downweighted. Series with fewer than ``min_rows`` valid hours, or constant load or heating degrees, are skipped.
    """

    def fit_series(rows: pa.Table) -> dict[str, list]:
        x = rows["heat_deg"].to_numpy()
        y = rows["y"].to_numpy()
        if len(x) < min_rows or np.ptp(x) == 0 or np.ptp(y) == 0:
            return {name: [] for name in ("n", *FIT_COLUMNS)}
        return {"n": [len(x)]} | {
            name: [value] for name, value in fit_huber_line(x, y).items()
        }

    valid_df = df.where(is_finite("y") & is_finite("temp_fcst"))
    valid_df = valid_df.select(
        *keys, heating_degrees("temp_fcst").alias("heat_deg"), "y"
    )
    return apply_to_groups(
        valid_df,
        keys,
        fit_series,
        ", ".join(["n bigint", *(f"{name} double" for name in FIT_COLUMNS)]),
    )
