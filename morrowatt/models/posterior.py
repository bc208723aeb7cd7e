"""Bayesian credible bands for the seasonal model.

With Gaussian noise and Gaussian priors, the posterior of the coefficients is Gaussian too (Gelman et
al., "Bayesian Data Analysis", chapter 14). It is computed from the same factors as the least-squares fit,
so no sampling is needed. Both scales are estimated from training quantiles, which are robust to outliers:
the noise scale from the residuals, and the prior scale from the load's dispersion around its median.

Unlike least squares, the priors let the model keep yearly seasonality however short the history. With only
one winter of data it is confounded with the trend, and the bands widen into the summer to reflect that.

Hourly residuals are strongly autocorrelated, so assuming independence would make the bands much too narrow.
Each hour is therefore weighted by the effective sample size (ESS) ratio ``(1 - r) / (1 + r)``, where ``r``
is the lag-one autocorrelation, estimated from the residuals' signs. This suits low-frequency terms such as
the trend, and is conservative for high-frequency ones.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.times import year_of
from morrowatt.models.design import Design, FourierTerm
from morrowatt.models.least_squares import (
    LinearModel,
    block_factors,
    filter_complete_rows,
    merge_factors,
    row_count,
)
from morrowatt.models.seasonal import DAILY, WEEKLY, YEARLY, SeasonalSpec
from morrowatt.operators.groups import apply_to_groups, join_summary
from morrowatt.operators.lags import add_lags
from morrowatt.operators.parcels import shuffle_by_keys
from morrowatt.operators.quantiles import exact_quantiles
from morrowatt.workspace import materialize, release

ALL_CYCLES = SeasonalSpec((DAILY, WEEKLY, replace(YEARLY, min_days=0, min_months=0)))

# Lower bound on the noise and prior standard deviations, as a fraction of a series' root mean square load.
MIN_STDDEV = 1e-4

# The noise is modelled as a normal distribution whose central interval at this level matches the training residuals.
NOISE_INTERVAL_LEVEL = 0.8

POSTERIOR_SCHEMA = "coefficients array<double>, noise double, spread array<double>"


def _prior_precisions(design: Design) -> list[int]:
    """Return inverse prior standard deviations: 1 for the trend per year, k for harmonic k, 0 for the intercept."""
    precisions = [0]
    for term in design.terms:
        precisions += (
            2 * [*range(1, term.order + 1)]
            if isinstance(term, FourierTerm)
            else [1] * len(term.variables)
        )
    return precisions


def _compute_posterior(blocks: pa.Table, design: Design) -> dict[str, list]:
    """Return the posterior mean, noise standard deviation and ``spread``. The covariance is ``spread @ spread.T``."""
    factor = merge_factors(blocks, design)
    scales = blocks.select(["noise", "variation", "worth"]).to_pylist()[0]
    stddev_floor = MIN_STDDEV * (
        np.linalg.norm(factor[:, -1]) / math.sqrt(row_count(blocks)) or 1.0
    )
    noise_stddev = max(scales["noise"], stddev_floor)
    load_stddev = max(scales["variation"], stddev_floor)
    # Split the load variance equally across components.
    prior = (
        np.diag([*_prior_precisions(design), 0])
        * math.sqrt(len(design.groups))
        / load_stddev
    )
    r_factor = np.linalg.qr(
        np.vstack([factor * math.sqrt(scales["worth"]) / noise_stddev, prior]), mode="r"
    )
    cov_factor = np.linalg.inv(r_factor[:-1, :-1])
    return {
        "coefficients": [cov_factor @ r_factor[:-1, -1]],
        "noise": [noise_stddev],
        "spread": [cov_factor.ravel()],
    }


def _robust_stddev(
    df: DataFrame, col: str, keys: Sequence[str], output_col: str, *extra_aggs: Column
) -> DataFrame:
    """Estimate the standard deviation of ``col`` in a materialized table from its quantiles, assuming normality."""
    upper_prob = (1 + NOISE_INTERVAL_LEVEL) / 2
    quantiles_df = exact_quantiles(
        df, col, {"low": 1 - upper_prob, "high": upper_prob}, keys, extra_aggs
    )
    stddev = (F.col("high") - F.col("low")) / (2 * NormalDist().inv_cdf(upper_prob))
    return materialize(
        quantiles_df.withColumn(output_col, stddev).drop("n", "low", "high")
    )


def _estimate_noise(model: LinearModel, train_df: DataFrame) -> DataFrame:
    """Estimate each series' residual standard deviation (``noise``) and effective sample size ratio (``worth``)."""
    residuals_df = model.score(train_df).select(
        *model.keys, "ds", (F.col("y") - F.col("yhat")).alias("residual")
    )
    residuals_df = materialize(
        add_lags(residuals_df, "residual", [1], keys=model.keys), compact=True
    )
    sign_correlation = F.avg(F.signum("residual") * F.signum("residual_lag_1h"))
    r = F.greatest(F.sin(math.pi / 2 * sign_correlation), F.lit(0.0))
    # Keep the effective sample size at one observation or more.
    ess_ratio = F.greatest(
        (1 - r) / (1 + r), F.try_divide(F.lit(1), F.count("*"))
    ).alias("worth")
    noise_df = _robust_stddev(residuals_df, "residual", model.keys, "noise", ess_ratio)
    release(residuals_df)
    return noise_df


def _component_indices(design: Design) -> dict[str, list[int]]:
    """Map each component and ``yhat`` to its coefficient indices."""
    indices = {group: design.positions(group) for group in design.groups}
    return indices | {
        "trend": [0, *indices["trend"]],
        "yhat": list(range(len(design.variables))),
    }


def _compute_bands(
    rows: pa.Table, posteriors: pa.Table, design: Design, reach: float
) -> dict[str, np.ndarray]:
    """Compute bands of +/- ``reach`` standard deviations for up to a year of one series' rows."""
    (posterior,) = posteriors.to_pylist()
    mean = np.array(posterior["coefficients"])
    cov_factor = np.reshape(posterior["spread"], (len(mean), -1))

    matrix = design.matrix(rows)
    bands = {"ds": rows["ds"], "y": rows["y"]}
    for name, idx in _component_indices(design).items():
        value = matrix[:, idx] @ mean[idx]
        margin = reach * np.linalg.norm(matrix[:, idx] @ cov_factor[idx], axis=1)
        bands |= {
            name: value,
            f"{name}_lower": value - margin,
            f"{name}_upper": value + margin,
        }
    margin = np.hypot(bands["yhat_upper"] - bands["yhat"], reach * posterior["noise"])
    return bands | {
        "y_lower": bands["yhat"] - margin,
        "y_upper": bands["yhat"] + margin,
    }


def credible_bands(
    train_df: DataFrame,
    future_df: DataFrame,
    spec: SeasonalSpec = ALL_CYCLES,
    level: float = 0.8,
) -> DataFrame:
    """Return every component and ``yhat``, with ``_lower`` and ``_upper`` bounds, for each hour of ``future_df``.

    These bands reflect coefficient uncertainty. ``y_lower`` and ``y_upper`` also include the noise, giving
    a prediction interval for the load. Both inputs are read several times, so pass materialized tables.
    """
    keys, design = spec.keys, spec.design
    input_cols = ["ds", "y", *spec.regressors, *(["holiday"] if spec.holidays else [])]
    histories_df = spec.histories(train_df)
    # Repartition only the input columns up front, so the coefficient join and residual lag share one shuffle.
    partitioned_df = spec.features(
        shuffle_by_keys(train_df.select(*keys, *input_cols), keys), histories_df
    )
    train_df = spec.features(train_df, histories_df)
    load_stddev_df = _robust_stddev(train_df, "y", keys, "variation")
    factors_df = materialize(
        join_summary(block_factors(train_df, design, keys), load_stddev_df, keys)
    )

    def fit_posteriors(scaled_factors_df: DataFrame) -> DataFrame:
        return apply_to_groups(
            scaled_factors_df,
            keys,
            partial(_compute_posterior, design=design),
            POSTERIOR_SCHEMA,
        )

    # The initial fit has no residuals yet, so treat all load variation as noise.
    initial_df = materialize(
        fit_posteriors(
            factors_df.withColumns({"noise": F.col("variation"), "worth": F.lit(1.0)})
        )
    )
    posteriors_df = fit_posteriors(
        join_summary(
            factors_df,
            _estimate_noise(LinearModel(design, keys, initial_df), partitioned_df),
            keys,
        )
    )

    future_df = future_df.select(*keys, year_of().alias("_year"), *input_cols)
    years_df = (
        filter_complete_rows(spec.features(future_df, histories_df), design)
        .select(*keys, "_year")
        .distinct()
    )
    yearly_posteriors_df = materialize(join_summary(years_df, posteriors_df, keys))
    features_df = filter_complete_rows(
        spec.features(shuffle_by_keys(future_df, [*keys, "_year"]), histories_df),
        design,
    )
    features_df = features_df.select(*keys, "_year", "ds", "y", *design.columns)
    band_cols = [
        f"{name}{suffix}"
        for name in _component_indices(design)
        for suffix in ("", "_lower", "_upper")
    ]
    schema = ", ".join(
        [
            "ds timestamp",
            *(f"{name} double" for name in ("y", *band_cols, "y_lower", "y_upper")),
        ]
    )
    bands_fn = partial(
        _compute_bands, design=design, reach=NormalDist().inv_cdf((1 + level) / 2)
    )
    return apply_to_groups(
        features_df, [*keys, "_year"], bands_fn, schema, yearly_posteriors_df
    ).drop("_year")
