"""DuckDB SQL equivalents of the cleaned DataFrames in :mod:`morrowatt.plans.inputs`. Timestamps are naive UTC."""

CLEANED_INPUTS = """
raw_load AS (
    SELECT series_id, make_timestamp(epoch_us(ds)) AS ds, y, make_timestamp(epoch_us(received_at)) AS received_at,
           coalesce(isfinite(y), false) AS usable, epoch_us(ds) % 3600000000 = 0 AS whole_hour
    FROM load_readings),
readings AS (
    SELECT series_id, ds, first(y ORDER BY received_at DESC, y DESC) AS y
    FROM raw_load WHERE usable AND ds IS NOT NULL GROUP BY ALL),
hourly AS (SELECT * FROM readings WHERE ds = date_trunc('hour', ds)),
raw_weather AS (
    SELECT station_id, make_timestamp(epoch_us(ds)) AS ds, temp_obs, temp_fcst,
           make_timestamp(epoch_us(received_at)) AS received_at
    FROM station_weather WHERE epoch_us(ds) % 3600000000 = 0),
station_values AS (
    SELECT station_id, ds,
           first(temp_obs ORDER BY received_at DESC, temp_obs DESC) FILTER (isfinite(temp_obs)) AS temp_obs,
           first(temp_fcst ORDER BY received_at DESC, temp_fcst DESC) FILTER (isfinite(temp_fcst)) AS temp_fcst
    FROM raw_weather WHERE isfinite(temp_obs) OR isfinite(temp_fcst) GROUP BY ALL),
members AS (SELECT *, count(*) OVER (PARTITION BY zone_id) AS n_stations FROM weather_stations),
zones AS (
    SELECT zone_id, ds,
           CASE WHEN count_if(isfinite(weight * temp_obs)) = n_stations
                THEN round(sum(weight * temp_obs), 6) END AS temp_obs,
           CASE WHEN count_if(isfinite(weight * temp_fcst)) = n_stations
                THEN round(sum(weight * temp_fcst), 6) END AS temp_fcst,
           n_stations, count(temp_obs) AS n_obs, count(temp_fcst) AS n_fcst
    FROM station_values JOIN members USING (station_id) GROUP BY zone_id, ds, n_stations),
day_ahead AS (
    SELECT h.*, s.size_ratio, now.ds IS NOT NULL AS reported, now.temp_fcst,
           earlier.temp_obs AS temp_obs_lag_1d, earlier.temp_fcst AS temp_fcst_lag_1d,
           l1.y AS y_lag_1h, l24.y AS y_lag_1d, l168.y AS y_lag_1w,
           CASE WHEN now.temp_fcst IS NOT NULL AND earlier.temp_obs IS NOT NULL THEN
               l24.y - 2400 * s.size_ratio * (least(15, now.temp_fcst) - least(15, earlier.temp_obs)) END AS expert
    FROM hourly h
    LEFT JOIN load_series s ON s.series_id = h.series_id
    LEFT JOIN zones now ON now.zone_id = s.zone_id AND now.ds = h.ds
    LEFT JOIN zones earlier ON earlier.zone_id = s.zone_id AND earlier.ds = h.ds - INTERVAL 24 HOUR
    LEFT JOIN hourly l1 ON l1.series_id = h.series_id AND l1.ds = h.ds - INTERVAL 1 HOUR
    LEFT JOIN hourly l24 ON l24.series_id = h.series_id AND l24.ds = h.ds - INTERVAL 24 HOUR
    LEFT JOIN hourly l168 ON l168.series_id = h.series_id AND l168.ds = h.ds - INTERVAL 168 HOUR),
forecasts AS (
    SELECT series_id, model_name, make_timestamp(epoch_us(ds)) AS ds,
           first(yhat ORDER BY issued_at DESC, yhat DESC) AS yhat
    FROM issued_forecasts WHERE isfinite(yhat) GROUP BY ALL),
pairs AS (
    SELECT series_id, model_name, ds, y, yhat, abs((y - yhat) / nullif(y, 0)) AS ape
    FROM forecasts JOIN readings USING (series_id, ds))
"""
