"""Tests for job side outputs and the CLI."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from morrowatt import cli
from morrowatt.plans import (
    baselines,
    exploration,
    regression,
)
from tests import brute_force, sample
from tests.support import (
    assert_frames_equal,
    timestamp_at,
    collect_sorted_rows,
    sql,
    to_pandas,
)


def test_backtest_excludes_late_data_and_reports_point_in_time_and_hindsight_errors(
    spark, tmp_path
):
    readings = [
        (1, timestamp_at(5), 10.0, timestamp_at(24)),
        (1, timestamp_at(5), 12.0, timestamp_at(24.001)),
    ]
    readings += [
        (1, timestamp_at(29), 20.0, timestamp_at(73)),
        (1, timestamp_at(53), 40.0, timestamp_at(0)),
    ]
    input_dir = sample.write_tables(tmp_path / "data", {"load_readings": readings})
    assert collect_sorted_rows(
        baselines.point_in_time_backtest(spark, input_dir, tmp_path)
    ) == [
        (1, timestamp_at(5), 12, None, None, None),
        (1, timestamp_at(29), 20, timestamp_at(5), 10, 12),
        (1, timestamp_at(53), 40, timestamp_at(5), 12, 20),
    ]
    mape = (
        read_output(spark, tmp_path, "metrics").set_index("model_name").mape.to_dict()
    )
    assert mape == pytest.approx({"yhat_known": 0.6, "yhat_hindsight": 0.45})


def test_describe_features_by_family_matches_pandas(spark, tmp_path):
    features_pdf = pd.DataFrame(
        {
            "series_id": 1,
            "y": [1.0, 4, None, 9],
            "Th_a": ["2", None, "-3.5", "8"],
            "Th_b": np.nan,
        }
    )
    features_pdf.assign(th_c=1, weekday="x").to_parquet(
        path := str(tmp_path / "features.parquet")
    )
    summary_pdf = to_pandas(
        exploration.describe_features(spark, "", path, ["load=y", "heat=*Th_*"])
    )
    summary_pdf = summary_pdf.set_index("column_name").sort_index()
    assert summary_pdf.family.to_dict() == {"Th_a": "heat", "Th_b": "heat", "y": "load"}
    np.testing.assert_allclose(
        summary_pdf.iloc[:, 2:],
        features_pdf[summary_pdf.index].astype(float).describe().T,
    )
    with pytest.raises(Exception, match="weekday holds 'x', which is no number"):
        exploration.describe_features(spark, "", path, ["all=*y*"])
    with pytest.raises(ValueError, match="no column named Th_"):
        exploration.describe_features(spark, "", path, ["heat=Th_"])


def test_next_day_forecast_rerun_is_idempotent(spark, odd_dir, tmp_path):
    regression.next_day_forecast(spark, odd_dir, tmp_path)
    forecasts_df = regression.next_day_forecast(spark, odd_dir, tmp_path)
    assert_frames_equal(
        spark.read.parquet(f"{tmp_path}/forecasts").select(forecasts_df.columns),
        forecasts_df,
    )
    skip_reasons = dict(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unforecast_series"))
    )
    assert skip_reasons == {
        **dict.fromkeys([1, 4, 10], "no_temperature_forecast"),
        **dict.fromkeys([7, 8, 404], "no_temperature_history"),
        9: "no_load",
    }


def read_output(spark, output_dir, name):
    return to_pandas(spark.read.parquet(f"{output_dir}/{name}"))


def test_linear_model_diagnostics_writes_side_outputs(spark, odd_dir, tmp_path):
    regression.linear_model_diagnostics(spark, odd_dir, tmp_path)
    scored_pdf = brute_force.linear_forecast(odd_dir)
    test_pdf = scored_pdf.query("split == 'test'")
    assert (
        len(read_output(spark, tmp_path, "coefficients"))
        == 45 * scored_pdf.series_id.nunique()
    )
    assert read_output(spark, tmp_path, "metrics").n.sum() == len(scored_pdf)
    assert read_output(spark, tmp_path, "temperature_response").n.sum() == len(test_pdf)
    assert (
        read_output(spark, tmp_path, "error_histogram").n.sum()
        == (test_pdf.y != 0).sum()
    )
    worst_error_pdf = read_output(spark, tmp_path, "worst_errors").query(
        "series_id == 1 and error_rank == 1"
    )
    assert list(worst_error_pdf.ape) == pytest.approx(
        [(test_pdf.yhat / test_pdf.y - 1).abs()[test_pdf.series_id == 1].max()]
    )


def test_cli_passes_typed_options(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "output"
    save_dir = tmp_path / "saved"
    options = [
        "--gradient",
        "0",
        "--cutoff",
        "2018-12-20",
        "--output-dir",
        str(output_dir),
        "--save",
        str(save_dir),
    ]
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        cli.main(["baseline_report", odd_dir, *options])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_time_zone)
    report_df = spark.read.parquet(str(save_dir))
    assert collect_sorted_rows(report_df.where("series_id = 4"), "split", "rmse") == [
        ("train", 0),
        ("train", 0),
    ]
    assert (
        spark.read.text(f"{output_dir}/report")
        .where("value LIKE '%mean error%MW%'")
        .count()
        == report_df.count()
    )
