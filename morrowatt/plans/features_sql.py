"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.features`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS

HOURLY_LOAD = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, ds, first(y ORDER BY received_at DESC, y DESC) AS y, max(received_at) AS received_at,
       count(DISTINCT y) AS n_versions
FROM raw_load WHERE usable AND whole_hour GROUP BY ALL
"""

CALENDAR_FEATURES = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, ds, y, strftime(ds, '%Y-%m-%d') AS day_key, holiday, month(ds)::INT AS month, hour(ds)::INT AS hour,
       (isodow(ds) - 1)::INT AS weekday, dayofyear(ds)::INT AS day_of_year, (isodow(ds) <= 5)::INT AS is_workday,
       [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(ds)] AS season
FROM hourly LEFT JOIN holidays ON holiday_date = ds::DATE
"""

ZONE_TEMPERATURE = f"WITH {CLEANED_INPUTS} SELECT * FROM zones"

ALIGNED_STATION_WEATHER = f"""
WITH {CLEANED_INPUTS}
SELECT z.zone_id, z.ds, list(now.temp_fcst ORDER BY m.station_id) AS temp_fcst,
       list(earlier.temp_fcst ORDER BY m.station_id) AS temp_fcst_lag_1d,
       list(earlier.temp_obs ORDER BY m.station_id) AS temp_obs_lag_1d
FROM zones z JOIN members m USING (zone_id)
LEFT JOIN station_values now ON now.station_id = m.station_id AND now.ds = z.ds
LEFT JOIN station_values earlier ON earlier.station_id = m.station_id AND earlier.ds = z.ds - INTERVAL 24 HOUR
GROUP BY ALL
"""

# Limit the lookback to 40 rows: older values have a relative weight below 1e-40, negligible at double precision.
SMOOTHED_TEMPERATURE = f"""
WITH {CLEANED_INPUTS},
numbered AS (SELECT zone_id, ds, temp_fcst, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS i FROM zones),
means AS (
    SELECT zone_id, i + back AS i, sum(temp_fcst * pow(0.1, back)) / sum(pow(0.1, back)) AS mean
    FROM (SELECT *, unnest(range(41)) AS back FROM numbered WHERE temp_fcst IS NOT NULL)
    GROUP BY 1, 2 HAVING min(back) = 0)
SELECT zone_id, ds, temp_fcst, last_value(mean IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY ds) AS temp_smooth
FROM numbered LEFT JOIN means USING (zone_id, i)
"""

LOAD_LAGS_BY_TIME = f"""
WITH {CLEANED_INPUTS}
SELECT r.*, h.y AS y_lag_1h, d.y AS y_lag_1d, w.y AS y_lag_1w
FROM readings r
LEFT JOIN readings h ON h.series_id = r.series_id AND h.ds = r.ds - INTERVAL 1 HOUR
LEFT JOIN readings d ON d.series_id = r.series_id AND d.ds = r.ds - INTERVAL 24 HOUR
LEFT JOIN readings w ON w.series_id = r.series_id AND w.ds = r.ds - INTERVAL 168 HOUR
"""

LOAD_LAGS_BY_ROWS = f"""
WITH {CLEANED_INPUTS}
SELECT *, lag(y) OVER w AS y_back_1, lag(y, 24) OVER w AS y_back_24, lag(y, 168) OVER w AS y_back_168,
       lag(ds, 24) OVER w AS ds_back_24
FROM readings WINDOW w AS (PARTITION BY series_id ORDER BY ds)
"""

PREVIOUS_MONTH_MEAN_LOAD = f"""
WITH {CLEANED_INPUTS},
months AS (
    SELECT series_id, date_trunc('month', ds) AS first_day, avg(y) AS mean, count(*) AS n FROM hourly GROUP BY ALL)
SELECT h.*, mean AS prev_month_mean, coalesce(n, 0) AS prev_month_hours
FROM hourly h
LEFT JOIN months m ON m.series_id = h.series_id AND first_day = date_trunc('month', ds) - INTERVAL 1 MONTH
"""
