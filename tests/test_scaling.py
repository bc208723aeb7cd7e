"""Tests for physical plan properties and shared workspace behavior that affect cluster execution."""

import re
from types import SimpleNamespace

import pytest

from morrowatt import session, workspace
from morrowatt.operators.filters import filter_to_forecast_span
from morrowatt.plans import (
    baselines,
    evaluation,
    exploration,
    features,
    quality,
    regression,
)
from morrowatt.plans.inputs import Inputs

LAZY_JOBS = [
    features.hourly_load,
    features.align_station_weather,
    features.smoothed_temperature,
    features.load_lags_by_time,
    features.previous_month_mean_load,
    quality.incomplete_hours,
    quality.longest_complete_period,
    quality.split_summary,
    exploration.holiday_load_effect,
    exploration.station_correlation,
    exploration.station_load_correlation,
    baselines.expert_forecast,
    regression.forward_feature_selection,
    evaluation.error_breakdown,
    evaluation.forecaster_leaderboard,
]


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def get_physical_plan(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out.partition("===== Subqueries")[0]

    return get_physical_plan


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_avoids_single_partition_row_udfs_and_cross_joins(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "SinglePartition|BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert "remark" not in plan


def test_lag_windows_split_each_series_into_multiple_partitions(plan_of):
    assert re.search(
        r"windowspecdefinition\(series_id#\w+, _phase",
        plan_of(features.load_lags_by_time),
    )
    assert re.search(
        r"lag\(y#.*windowspecdefinition\(series_id#\w+, _block",
        plan_of(features.load_lags_by_rows),
    )


@pytest.mark.parametrize(
    "job", [exploration.load_week_slice, baselines.point_forecast_check]
)
def test_time_filters_are_pushed_down_to_every_feed_scan(plan_of, job):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*received_at", plan_of(job)
    )
    assert pushed_filters and all(
        re.search(r"(GreaterThanOrEqual|EqualTo)\(ds,", filters)
        for filters in pushed_filters
    )


def test_monthly_means_reuse_hourly_shuffle_exchange(spark, data_dir, capsys):
    means_df = features.previous_month_mean_load(spark, data_dir)
    means_df.toArrow()
    means_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_forecast_span_filter_is_pushed_down_to_history_scan(spark, odd_dir, capsys):
    inputs = Inputs(spark, odd_dir)
    filter_to_forecast_span(
        inputs.zone_temperatures(), inputs["issued_forecasts"]
    ).explain("formatted")
    filters = re.findall(
        r"Filter\nInput .*received_at.*\nCondition : (.*)", capsys.readouterr().out
    )
    assert filters and all("Subquery" in condition for condition in filters)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_release_scratch_deletes_only_current_run_dirs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(workspace, "_scratch_folders", {})
    (tmp_path / "morrowatt-of-another-run").mkdir()
    workspace.materialize(spark.range(3))
    stale_df = workspace.materialize(spark.range(3))
    workspace.release(stale_df, stale_df, spark.range(3))
    assert len(list(tmp_path.iterdir())) == 2
    workspace.release_scratch()
    assert [path.name for path in tmp_path.iterdir()] == ["morrowatt-of-another-run"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(stub_session)


def test_reading_tables_leaves_session_config_unchanged(spark, odd_dir):
    isolated_session = spark.newSession()
    original_conf = isolated_session.conf.getAll
    Inputs(isolated_session, odd_dir).hourly()
    with session.setting(isolated_session, "spark.sql.files.openCostInBytes", "8m"):
        assert isolated_session.conf.getAll != original_conf
    assert isolated_session.conf.getAll == original_conf


def test_apply_tuning_preserves_user_config(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.apply_tuning(isolated_session)
    assert isolated_session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert (
        isolated_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
