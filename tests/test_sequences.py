"""Tests for lags, row numbering, smoothing and runs against pandas, using small blocks to cross every block boundary."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from morrowatt.operators.lags import add_lags, lag_by_rows
from morrowatt.operators.ordering import add_row_numbers, preview
from morrowatt.operators.smoothing import exponential_smooth
from tests.support import (
    assert_frames_equal,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    to_pandas,
)

SCHEMA = "series_id bigint, ds timestamp, y double"


@pytest.fixture(scope="module")
def uneven(spark):
    """Create irregular time series of 900, 40 and 1 rows, with intervals ranging from minutes to months."""
    rng = np.random.default_rng(1)
    rows = [
        (series_id, timestamp_at(float(hour)), rng.normal())
        for series_id, length in enumerate((900, 40, 1))
        for hour in np.cumsum(
            rng.choice([0.25, 1, 23, 2000], length, p=[0.5, 0.4, 0.09, 0.01])
        )
    ]
    return create_df(spark, rows, SCHEMA)


def test_row_lag_skips_gap_and_time_lag_returns_null(spark):
    df = create_df(
        spark,
        [(timestamp_at(0), 10.0), (timestamp_at(1), 20.0), (timestamp_at(3), 40.0)],
        "ds timestamp, y double",
    )
    assert collect_sorted_rows(add_lags(df, "y", [1], "rows", ()), "y", "y_back_1") == [
        (10, None),
        (20, 10),
        (40, 20),
    ]
    assert collect_sorted_rows(add_lags(df, "y", [1], "time", ()), "y", "y_lag_1h") == [
        (10, None),
        (20, 10),
        (40, None),
    ]


@pytest.mark.parametrize(
    "options", [{"steps": []}, {"steps": [-24]}, {"by": "feeling"}]
)
def test_add_lags_rejects_invalid_options(uneven, options):
    with pytest.raises(ValueError):
        add_lags(uneven, **options)


@pytest.mark.parametrize("block_rows", [7, 200])
def test_row_lags_match_pandas_across_block_boundaries(uneven, block_rows):
    expected = to_pandas(uneven)
    expected = expected.assign(
        **{f"back_{n}": expected.groupby("series_id").y.shift(n) for n in (1, 30)}
    )
    assert_frames_equal(
        lag_by_rows(
            uneven, {"back_1": ("y", 1), "back_30": ("y", 30)}, block_rows=block_rows
        ),
        expected,
    )


@pytest.mark.parametrize("group_limit", [60, 1000])
def test_row_numbers_and_preview_match_pandas_across_time_buckets(uneven, group_limit):
    numbered_pdf = to_pandas(uneven)
    numbered_pdf["row_no"] = numbered_pdf.groupby("series_id").cumcount()
    assert_frames_equal(add_row_numbers(uneven, group_limit=group_limit), numbered_pdf)

    sections = {
        "head": slice(3),
        "middle": slice(30, 400),
        "tail": slice(-5, None),
        "inner": slice(-50, -2),
    }
    expected = pd.concat(
        series_pdf.iloc[row_slice].assign(section=name)
        for _, series_pdf in numbered_pdf.groupby("series_id")
        for name, row_slice in sections.items()
    )
    actual = preview(uneven, sections, group_limit=group_limit)
    assert_frames_equal(actual, expected[["series_id", "section", "row_no", "ds", "y"]])


def test_add_row_numbers_handles_millisecond_scale_bursts(spark):
    burst_df = spark.range(-50, 250).select(
        F.timestamp_micros(F.col("id") * F.abs("id")).alias("ds"), "id"
    )
    assert collect_sorted_rows(
        add_row_numbers(burst_df, (), group_limit=10), "id", "row_no"
    ) == [(n - 50, n) for n in range(300)]


def test_smoothing_skips_nulls_but_still_decays_weights(spark):
    df = create_df(
        spark,
        [
            (1, timestamp_at(hour), y)
            for hour, y in enumerate([None, 10.0, 20.0, None, 30.0])
        ],
        SCHEMA,
    )
    smoothed_values = [
        value
        for _, value in collect_sorted_rows(
            exponential_smooth(df, "y"), "ds", "y_smooth"
        )
    ]
    assert smoothed_values == pytest.approx([None, 10, 19.090909, 19.090909, 29.881306])


@pytest.mark.parametrize("alpha", [0.999, 0.9, 0.2, 0.01])
def test_smoothing_matches_pandas_across_long_gaps(spark, alpha):
    rng = np.random.default_rng(2)
    values = [
        None if 500 < i < 1100 or rng.random() < 0.2 else rng.normal(10, 5)
        for i in range(3000)
    ]
    df = create_df(
        spark, [(1, timestamp_at(2 * i), y) for i, y in enumerate(values)], SCHEMA
    )
    expected = to_pandas(df)
    assert_frames_equal(
        exponential_smooth(df, "y", alpha),
        expected.assign(y_smooth=expected.y.ewm(alpha=alpha).mean()),
    )
