"""Tests for the solvers in isolation and for models fitted to synthetic data with known coefficients."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from morrowatt.models.least_squares import compute_gram_factor, solve, squared_error
from morrowatt.models.linear import fit_linear, linear_forecast
from morrowatt.models.robust import fit_huber_line
from morrowatt.operators.splits import chronological_split, is_test
from tests.support import (
    assert_frames_equal,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    to_pandas,
)

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@deterministic_settings
@given(st.integers(0, 10_000), st.integers(1, 60), st.integers(1, 5), st.booleans())
def test_merged_gram_factors_give_minimum_norm_least_squares_solution(
    seed, n_rows, n_blocks, fit_intercept
):
    rng = np.random.default_rng(seed)
    one_hot_features = [np.eye(k)[rng.integers(k - 1, size=n_rows)] for k in (2, 4, 7)]
    x = np.hstack([rng.normal(0, [100, 0.1], (n_rows, 2)), *one_hot_features])
    y = rng.normal(500, 50, n_rows)
    blocks = np.array_split(
        np.column_stack([np.ones(n_rows), x, y]), min(n_blocks, n_rows)
    )
    factor = compute_gram_factor(
        np.vstack([compute_gram_factor(block) for block in blocks])
    )

    coefficients = solve(factor, fit_intercept)
    expected = np.linalg.lstsq(
        x - fit_intercept * x.mean(axis=0), y - fit_intercept * y.mean(), rcond=1e-11
    )[0]
    np.testing.assert_allclose(coefficients[1:], expected, rtol=1e-6, atol=1e-6)
    assert squared_error(factor, coefficients) == pytest.approx(
        np.sum((y - coefficients[0] - x @ coefficients[1:]) ** 2), abs=1e-6
    )


@deterministic_settings
@given(
    st.integers(0, 10_000),
    st.sampled_from([0.0, 0.05, 0.45]),
    st.sampled_from([1e-6, 1.0, 1e6]),
)
def test_huber_fit_has_zero_loss_gradient(seed, dropout_rate, scale):
    rng = np.random.default_rng(seed)
    x = np.maximum(0, rng.normal(3, 6, 400))
    y = (
        scale
        * (500 + 24 * x + rng.normal(0, 10, 400))
        * (rng.random(400) >= dropout_rate)
    )
    fit = fit_huber_line(x, y)
    clipped_residuals = np.clip(
        (y - fit["base_load"] - fit["gradient"] * x) / fit["delta"], -1, 1
    )
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )


def test_huber_fit_needs_no_reweighting_for_exactly_linear_data():
    fit = fit_huber_line(np.array([0.0, 1.0, 2.0]), np.array([5.0, 7.0, 9.0]))
    assert fit == {"plain_gradient": 2, "delta": 0, "base_load": 5, "gradient": 2}


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            timestamp_at(hour),
            t,
            50000
            + 2400 * max(0, 15 - t)
            + 500 * max(0, t - 18)
            + 100 * (hour % 24)
            + rng.normal(0, 20),
        )
        for hour, t in enumerate(rng.uniform(-5, 30, 1500).tolist())
    ]
    return chronological_split(
        create_df(spark, rows, "ds timestamp, temp_fcst double, y double"),
        None,
        timestamp_at(1200),
    )


def test_fit_linear_recovers_known_coefficients_from_single_series(planted):
    coefficients = dict(
        collect_sorted_rows(fit_linear(planted, keys=()).coefficient_table())
    )
    assert [coefficients["heat_deg"], coefficients["cool_deg"]] == pytest.approx(
        [2400, 500], abs=1
    )
    assert coefficients["hour_23"] - coefficients["hour_0"] == pytest.approx(
        2300, abs=20
    )
    assert coefficients["month_6"] == 0


def test_holdout_targets_do_not_leak_into_training(planted):
    perturbed_df = planted.withColumn(
        "y", F.when(is_test(), -1.0).otherwise(F.col("y"))
    )
    assert_frames_equal(
        *(linear_forecast(df, keys=()).drop("y") for df in (planted, perturbed_df))
    )
