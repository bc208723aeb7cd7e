"""Tests for large-group code paths, triggered with low size limits and checked against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from morrowatt.operators import correlation
from morrowatt.operators.evaluation import worst_errors
from morrowatt.operators.outliers import clipped_statistics, find_robust_outliers
from morrowatt.plans import exploration_sql
from morrowatt.plans.inputs import Inputs
from tests import brute_force
from tests.support import assert_frames_equal, timestamp_at, create_df, sql, to_pandas


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(3)
    values_by_group = {
        "heavy tails": rng.standard_t(3, 1500),
        "mostly ties": rng.choice([0.0, 1.0, 50.0], 801, p=[0.5, 0.49, 0.01]),
        "one far spike": [*rng.normal(1000, 1e-3, 600), 1e9],
        "constant": [780.1] * 300,
        "small": [1.0, 2.0, 4.0, 8.0],
        "single": [-3.0],
    }
    return create_df(
        spark,
        [(name, float(y)) for name, values in values_by_group.items() for y in values],
        "name string, y double",
    )


def test_robust_outliers_match_pandas_for_large_groups(groups):
    pdf = to_pandas(groups)
    pdf["median_y"] = pdf.groupby("name").y.transform("median")
    pdf["mad"] = (pdf.y - pdf.median_y).abs().groupby(pdf.name).transform("median")
    pdf["score"] = (pdf.y - pdf.median_y).abs() / (1.4826 * pdf["mad"])
    actual = to_pandas(find_robust_outliers(groups, ["name"], group_limit=200))
    assert_frames_equal(
        actual.sort_values("y"), pdf.query("mad > 0 and score > 5").sort_values("y")
    )


def test_clipped_statistics_match_brute_force_for_large_groups(groups):
    expected = brute_force.compute_clipped_statistics(to_pandas(groups), ["name"])
    assert expected.n_rounds.max() > 2
    assert_frames_equal(clipped_statistics(groups, ["name"], group_limit=20), expected)


def test_worst_errors_ranks_by_error_and_breaks_ties_by_timestamp(spark):
    rows = [
        (series_id, timestamp_at(50 * step), 10.0, 40.0 * (step == 7))
        for series_id in (1, 2)
        for step in range(40 // series_id)
    ]
    rows += [(3, timestamp_at(50 * step), 10.0, 0.0) for step in range(30)]
    scored_df = create_df(
        spark, rows, "series_id int, ds timestamp, y double, yhat double"
    )
    expected = to_pandas(scored_df).sort_values(["yhat", "ds"], ascending=[False, True])
    expected["error_rank"] = expected.groupby("series_id").cumcount() + 1
    assert_frames_equal(
        worst_errors(scored_df, 0.9, group_limit=25).drop("ape", "threshold"), expected
    )


def test_correlations_match_sql_when_zone_spans_multiple_tiles(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    station_values_df = inputs.station_values()
    stations_df = inputs["weather_stations"]
    expected = sql(odd_dir, exploration_sql.STATION_CORRELATION)
    assert_frames_equal(
        correlation.station_correlation(station_values_df, stations_df, tile_size=1),
        expected,
    )

    load_correlation_df = correlation.load_station_correlation(
        inputs.hourly(), inputs["load_series"], station_values_df, stations_df, 1
    )
    assert_frames_equal(
        load_correlation_df,
        sql(odd_dir, exploration_sql.STATION_LOAD_CORRELATION).drop(
            columns="is_own_station"
        ),
    )
