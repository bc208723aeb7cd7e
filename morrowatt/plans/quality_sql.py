"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.quality`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS
from morrowatt.plans.preparation_sql import ENRICHED_FEATURES
from morrowatt.sources.tables import SCHEMAS

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           count(*) - count({column}) AS n_null,
           count(*) FILTER ({f"isnan({column})" if data_type == "double" else "false"}) AS n_nan,
           n_rows - n_null - n_nan AS n_filled
    FROM {table}
    """
    for table in ("load_readings", "station_weather", "issued_forecasts")
    for column, data_type in map(str.split, SCHEMAS[table].split(","))
)

SERIES_COVERAGE = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, count(s.series_id) > 0 AS listed, count(received_at) AS n_rows, count(ds) AS n_timed,
       count(DISTINCT ds) AS n_instants, min(ds) AS first_ds, max(ds) AS last_ds,
       count(*) FILTER (NOT usable) AS n_missing_y
FROM raw_load FULL JOIN load_series s USING (series_id) GROUP BY 1
"""

INCOMPLETE_HOURS = f"""
WITH {CLEANED_INPUTS},
hours AS (SELECT series_id, ds, NOT bool_or(usable) AS no_load FROM raw_load WHERE whole_hour GROUP BY ALL)
SELECT h.*, now.temp_fcst IS NULL AS no_forecast, earlier.temp_obs IS NULL AS no_observation,
       h.ds >= '2014-01-08' AND h.ds < '2018-12-20' AS in_period
FROM hours h LEFT JOIN load_series s USING (series_id)
LEFT JOIN zones now ON now.zone_id = s.zone_id AND now.ds = h.ds
LEFT JOIN zones earlier ON earlier.zone_id = s.zone_id AND earlier.ds = h.ds - INTERVAL 24 HOUR
WHERE no_load OR no_forecast OR no_observation
"""

MISSING_FEATURE_COUNTS = rf"""
SELECT series_id, count(*) AS n_rows, count(*) - count(COLUMNS('^(temp_.*|y_lag_.*)$')) AS "n_missing_\1"
FROM ({ENRICHED_FEATURES}) GROUP BY series_id
"""

MISSING_HOUR_RUNS = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, previous + INTERVAL 1 HOUR AS gap_start, ds - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, ds) - 1 AS n_hours
FROM (SELECT *, lag(ds) OVER (PARTITION BY series_id ORDER BY ds) AS previous FROM hourly) WHERE n_hours > 0
"""

LONGEST_COMPLETE_PERIOD = f"""
WITH {CLEANED_INPUTS},
islands AS (
    SELECT series_id, ds, ds - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY ds)) AS island
    FROM day_ahead WHERE temp_fcst IS NOT NULL AND temp_obs_lag_1d IS NOT NULL),
periods AS (SELECT series_id, island, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n FROM islands GROUP BY ALL)
SELECT series_id, first(first_ds ORDER BY n DESC, first_ds) AS period_start,
       first(last_ds ORDER BY n DESC, first_ds) AS period_end,
       max(n) AS n_hours, count(*) AS n_periods, sum(n)::BIGINT AS n_complete
FROM periods GROUP BY ALL
"""

SPLIT_SUMMARY = f"""
WITH {CLEANED_INPUTS}
SELECT series_id,
       count(*) FILTER (ds < '2017-12-01' AND ds > '2014-01-15' AND ds > first_ds + INTERVAL 24 HOUR) AS n_train,
       count(*) FILTER (ds >= '2017-12-01') AS n_test, count(*) - n_train - n_test AS n_dropped,
       n_train / nullif(n_train + n_test, 0) AS train_share
FROM (SELECT *, min(ds) OVER (PARTITION BY series_id) AS first_ds FROM hourly) GROUP BY series_id
"""

WEATHER_FORECAST_ERROR = f"""
WITH {CLEANED_INPUTS}
SELECT station_id, date_trunc('month', ds)::DATE AS month_start, count(*) AS n, avg(temp_obs) AS mean_obs,
       avg(temp_fcst) AS mean_fcst, avg(abs(temp_fcst - temp_obs)) AS mae,
       sqrt(avg((temp_fcst - temp_obs) ** 2)) AS rmse
FROM station_values WHERE temp_obs IS NOT NULL AND temp_fcst IS NOT NULL GROUP BY ALL
"""

STATION_OUTAGES = f"""
WITH {CLEANED_INPUTS},
grid AS (
    SELECT station_id, zone_id, ds, unnest(['temp_obs', 'temp_fcst']) AS temperature,
           weight * unnest([v.temp_obs, v.temp_fcst]) AS share
    FROM zones JOIN members USING (zone_id) LEFT JOIN station_values v USING (station_id, ds)),
marked AS (SELECT *, isfinite(share) IS NOT TRUE AS missing FROM grid),
counted AS (SELECT *, count(*) FILTER (missing) OVER (PARTITION BY zone_id, ds, temperature) AS n_missing FROM marked)
SELECT station_id, zone_id, temperature, count(ds) AS zone_hours, count(*) FILTER (n_missing > 0) AS lost_hours,
       count(*) FILTER (missing) AS missing_hours, count(*) FILTER (missing AND n_missing = 1) AS sole_hours
FROM (SELECT *, unnest(['temp_obs', 'temp_fcst']) AS temperature FROM weather_stations)
LEFT JOIN counted USING (station_id, zone_id, temperature) GROUP BY ALL
"""

LOAD_OUTLIERS = f"""
WITH {CLEANED_INPUTS},
occasions AS (SELECT *, (series_id, month(ds), hour(ds), isodow(ds) <= 5) AS occasion FROM readings),
medians AS (SELECT *, median(y) OVER (PARTITION BY occasion) AS median_y FROM occasions),
spreads AS (SELECT *, median(abs(y - median_y)) OVER (PARTITION BY occasion) AS mad FROM medians)
SELECT series_id, ds, y, median_y, mad, abs(y - median_y) / (1.4826 * mad) AS score
FROM spreads WHERE mad > 0 AND score > 5
"""

REPAIRED_HISTORY = f"""
WITH {CLEANED_INPUTS},
good AS (SELECT * FROM hourly ANTI JOIN ({LOAD_OUTLIERS}) USING (series_id, ds)),
grid AS (SELECT series_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM hourly GROUP BY 1),
choices AS (
    SELECT g.*, h.y AS raw_y, CASE WHEN a.ds = g.ds THEN a.y END AS measured,
           CASE WHEN b.ds > a.ds AND b.ds <= a.ds + INTERVAL 4 HOUR
                THEN a.y + (b.y - a.y) * epoch(g.ds - a.ds) / epoch(b.ds - a.ds) END AS interpolated,
           list_avg([earlier.y, later.y]) AS weekly
    FROM grid g
    ASOF LEFT JOIN good a ON a.series_id = g.series_id AND a.ds <= g.ds
    ASOF LEFT JOIN good b ON b.series_id = g.series_id AND b.ds >= g.ds
    LEFT JOIN hourly h ON h.series_id = g.series_id AND h.ds = g.ds
    LEFT JOIN good earlier ON earlier.series_id = g.series_id AND earlier.ds = g.ds - INTERVAL 168 HOUR
    LEFT JOIN good later ON later.series_id = g.series_id AND later.ds = g.ds + INTERVAL 168 HOUR)
SELECT series_id, ds, raw_y, coalesce(measured, interpolated, weekly) AS y,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN interpolated IS NOT NULL THEN 'interpolated'
            WHEN weekly IS NOT NULL THEN 'weekly' ELSE 'unfilled' END AS status
FROM choices
"""
