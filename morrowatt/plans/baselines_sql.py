"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.baselines`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS

BASELINE_REPORT = f"""
WITH {CLEANED_INPUTS},
scored AS (
    SELECT series_id, ds, y, unnest(['persistence', 'expert']) AS model_name, unnest([y_lag_1d, expert]) AS yhat
    FROM day_ahead WHERE ds > '2014-01-15' AND ds < '2018-12-20')
SELECT series_id, model_name, if(ds < '2017-12-01', 'train', 'test') AS split, count(*) AS n,
       avg(abs((y - yhat) / nullif(y, 0))) AS mape, max(abs((y - yhat) / nullif(y, 0))) AS max_ape,
       sqrt(avg((y - yhat) ** 2)) AS rmse
FROM scored WHERE yhat IS NOT NULL GROUP BY ALL
"""

EXPERT_FORECAST = f"WITH {CLEANED_INPUTS} SELECT series_id, ds, y, y_lag_1d, expert AS yhat FROM day_ahead"

STATION_EXPERT_FORECAST = f"""
WITH {CLEANED_INPUTS}
SELECT d.series_id, d.ds, y, now.temp_fcst, earlier.temp_fcst AS temp_fcst_lag_1d,
       if(now.temp_fcst < 15, y_lag_1d + 2300 * s.size_ratio * (now.temp_fcst - earlier.temp_fcst), y_lag_1d) AS yhat
FROM day_ahead d JOIN load_series s USING (series_id)
JOIN station_values now ON now.station_id = s.station_id AND now.ds = d.ds
JOIN station_values earlier ON earlier.station_id = s.station_id AND earlier.ds = d.ds - INTERVAL 24 HOUR
WHERE y_lag_1d + s.size_ratio + now.temp_fcst + earlier.temp_fcst IS NOT NULL
"""

POINT_FORECAST_CHECK = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, y, y_lag_1d, temp_fcst, temp_obs_lag_1d, expert AS expert_yhat,
       100 * abs((y - y_lag_1d) / nullif(y, 0)) AS persistence_error_pct,
       100 * abs((y - expert) / nullif(y, 0)) AS expert_error_pct
FROM day_ahead WHERE ds = '2016-12-20 14:00:00'
"""

POINT_IN_TIME_FORECASTS = f"""
WITH {CLEANED_INPUTS},
known AS (
    SELECT h.series_id, h.ds, max(r.ds) AS known_ds
    FROM hourly h JOIN raw_load r ON r.series_id = h.series_id AND r.ds::TIME = h.ds::TIME
    WHERE r.usable AND r.ds < h.ds AND r.received_at <= date_trunc('day', h.ds) GROUP BY ALL)
SELECT h.series_id, h.ds, h.y, known_ds, first(r.y ORDER BY r.received_at DESC, r.y DESC) AS yhat_known,
       earlier.y AS yhat_hindsight
FROM hourly h
LEFT JOIN known k ON k.series_id = h.series_id AND k.ds = h.ds
LEFT JOIN (FROM raw_load WHERE usable) r
    ON r.series_id = h.series_id AND r.ds = known_ds AND r.received_at <= date_trunc('day', h.ds)
LEFT JOIN hourly earlier ON earlier.series_id = h.series_id AND earlier.ds = h.ds - INTERVAL 24 HOUR
GROUP BY ALL
"""
