"""Tests that streaming jobs match batch results despite out-of-order data and a restart that replays a micro-batch."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from morrowatt.defaults import FORECAST_KEYS
from morrowatt.functions.times import utc_date
from morrowatt.operators.evaluation import error_metrics
from morrowatt.plans import baselines, streams
from morrowatt.plans.inputs import Inputs
from morrowatt.sources.tables import SCHEMAS
from tests import sample
from tests.brute_force import query_cleaned_inputs
from tests.support import (
    create_arrow_table,
    assert_frames_equal,
    timestamp_at,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture
def follow(spark, odd_dir, tmp_path):
    """Return a helper that runs a streaming job on two weeks of data, randomly split into two micro-batches.

    The first batch's checkpoint commit is deleted between runs to force a replay.
    """
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def run_with_replay(job, *feeds):
        input_dir.mkdir()
        for name in set(SCHEMAS) - set(feeds):
            pq.write_table(
                pq.read_table(f"{odd_dir}/{name}.parquet"),
                input_dir / f"{name}.parquet",
            )
        for batch_id in range(2):
            for name in feeds:
                time_filter = pc.field("ds").is_null() | (
                    pc.field("ds") >= timestamp_at(-100)
                ) & (pc.field("ds") < timestamp_at(240))
                feed_table = pq.read_table(
                    f"{odd_dir}/{name}.parquet", filters=time_filter
                )
                (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
                batch_mask = (
                    np.random.default_rng(5).integers(2, size=feed_table.num_rows)
                    == batch_id
                )
                pq.write_table(
                    feed_table.filter(batch_mask),
                    input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                )
            for commit_file in output_dir.glob("checkpoint/commits/*"):
                commit_file.unlink()
            result_df = job(spark, str(input_dir), str(output_dir), period="week")
        assert len(list(output_dir.glob("checkpoint/commits/[0-9]"))) == 2
        return result_df, Inputs(spark, input_dir)

    return run_with_replay


def test_hourly_load_matches_batch_and_quarantines_invalid_rows(
    spark, follow, tmp_path
):
    result_df, inputs = follow(streams.follow_hourly_load, "load_readings")
    arrival_times_df = (
        inputs.raw_hours()
        .groupBy("series_id", "ds")
        .agg(F.max("received_at"), F.min("received_at"))
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        inputs.hourly().join(arrival_times_df, ["series_id", "ds"])
    )

    invalid_rows_sql = "SELECT if(ds IS NULL, 'no_time', 'no_load') AS reason FROM raw_load WHERE ds IS NULL OR NOT usable"
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "quarantine"))
    assert_frames_equal(
        quarantine_df.select("reason"),
        query_cleaned_inputs(inputs.data_dir, invalid_rows_sql),
    )


def test_feed_health_counts_replayed_batch_once(follow):
    result_df, inputs = follow(streams.follow_feed_health, "load_readings")
    readings_pdf = query_cleaned_inputs(
        inputs.data_dir,
        "SELECT *, ds::DATE AS load_date FROM raw_load WHERE ds IS NOT NULL",
    )
    readings_pdf = readings_pdf.assign(
        missing=~readings_pdf.usable,
        late=(readings_pdf.received_at - readings_pdf.ds.dt.floor("D")).dt.days >= 2,
        hour=readings_pdf.ds.where(readings_pdf.usable & readings_pdf.whole_hour),
    )
    expected = readings_pdf.groupby(["series_id", "load_date"], as_index=False).agg(
        n_rows=("ds", "size"),
        n_missing=("missing", "sum"),
        n_late=("late", "sum"),
        n_hours=("hour", "nunique"),
        last_received_at=("received_at", "max"),
    )
    assert_frames_equal(result_df, expected)


def test_expert_forecasts_update_on_revised_readings(spark, follow):
    result_df, inputs = follow(streams.follow_expert_forecast, "load_readings")
    assert result_df.count() == inputs.hourly().count()
    expected = (
        baselines.expert_forecast(spark, inputs.data_dir)
        .dropna(subset="y_lag_1d")
        .drop("y")
    )
    assert_frames_equal(
        result_df.join(inputs.hourly(), ["series_id", "ds"], "left_semi"), expected
    )


def test_late_arriving_weather_backfills_forecast(spark, tmp_path):
    reference_tables = {
        "load_series": sample.SERIES,
        "weather_stations": [("002", 1, None, None, None, 1.0)],
    }
    input_dir = sample.write_tables(tmp_path / "data", reference_tables)
    feed_path = tmp_path / "data" / "load_readings.parquet"
    feed_path.unlink()
    create_df(
        spark,
        [
            (1, timestamp_at(0), 50_000.0, timestamp_at(1)),
            (1, timestamp_at(1), 51_000.0, timestamp_at(2)),
        ],
        "load_readings",
    ).write.parquet(str(feed_path))
    assert collect_sorted_rows(
        streams.follow_expert_forecast(spark, input_dir, tmp_path), "yhat"
    ) == [(None,), (None,)]

    weather_rows = [
        ("002", timestamp_at(0), 10.0, None, timestamp_at(3)),
        ("002", timestamp_at(24), None, 8.0, timestamp_at(3)),
    ]
    pq.write_table(
        create_arrow_table(weather_rows, SCHEMAS["station_weather"]),
        f"{input_dir}/station_weather.parquet",
    )
    assert collect_sorted_rows(
        streams.follow_expert_forecast(spark, input_dir, tmp_path), "yhat"
    ) == [(54_800,), (None,)]


def test_zone_temperatures_are_emitted_only_after_all_stations_report(follow):
    result_df, inputs = follow(streams.follow_zone_temperature, "station_weather")
    assert_frames_equal(
        result_df.drop("complete_at"), inputs.zone_temperatures(["temp_fcst"]).dropna()
    )
    first_arrivals_sql = "SELECT station_id, ds, min(received_at) AS r FROM raw_weather WHERE isfinite(temp_fcst) GROUP BY ALL"
    completion_times_sql = f"""SELECT zone_id, ds, max(r) AS complete_at FROM ({first_arrivals_sql}) JOIN members USING (station_id)
        GROUP BY ALL HAVING count(*) = max(n_stations)"""
    assert_frames_equal(
        result_df.drop("temp_fcst"),
        query_cleaned_inputs(inputs.data_dir, completion_times_sql),
    )


def test_daily_errors_match_batch_regardless_of_arrival_order(follow):
    result_df, inputs = follow(
        streams.follow_daily_errors, "load_readings", "issued_forecasts"
    )
    daily_metrics_df = error_metrics(
        inputs.pairs().withColumn("error_date", utc_date()),
        [*FORECAST_KEYS, "error_date"],
    )
    assert_frames_equal(
        result_df,
        daily_metrics_df.drop("rmse", "r2").withColumn(
            "alert", F.expr("(max_ape >= 0.15) IS TRUE")
        ),
    )
