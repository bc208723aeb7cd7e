"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.exploration`."""

from morrowatt.plans.ingestion_sql import TARIFF_FILES
from morrowatt.plans.inputs_sql import CLEANED_INPUTS
from morrowatt.plans.preparation_sql import ENRICHED_FEATURES

LOAD_WEEK_SLICE = f"""
WITH {CLEANED_INPUTS}
SELECT *, ds <= '2016-12-21' AS in_first_day FROM readings WHERE ds BETWEEN '2016-12-20' AND '2016-12-27'
"""

SERIES_PREVIEW = f"""
WITH {CLEANED_INPUTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS row_no,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM readings)
SELECT series_id, 'head' AS section, row_no, ds, y FROM numbered WHERE row_no < 5
UNION ALL SELECT series_id, 'tail', row_no, ds, y FROM numbered WHERE row_no >= n - 5
UNION ALL SELECT series_id, 'slice', row_no, ds, y FROM numbered WHERE row_no BETWEEN 450 AND 500
"""

STATION_SNAPSHOT = f"""
WITH {CLEANED_INPUTS},
first_hours AS (SELECT zone_id, min(ds) AS ds FROM zones WHERE n_obs > 0 GROUP BY ALL)
SELECT station_id, zone_id, station_name, longitude, latitude, ds, temp_obs
FROM weather_stations LEFT JOIN first_hours USING (zone_id) LEFT JOIN station_values USING (station_id, ds)
"""

LOAD_DESCRIPTION = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, count(*) AS n, avg(y) AS mean_y, stddev_samp(y) AS std_y, min(y) AS min_y,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.75) AS q75, max(y) AS max_y
FROM readings GROUP BY ALL
"""

FEATURE_DESCRIPTION = f"""
SELECT series_id, column_name,
       CASE WHEN column_name LIKE 'y%' THEN 'load' WHEN column_name LIKE 'temp%' THEN 'temperature'
            ELSE 'calendar' END AS family,
       count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT series_id, COLUMNS(* EXCLUDE (series_id, ds, holiday))::DOUBLE FROM ({ENRICHED_FEATURES}))
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (series_id))))
GROUP BY series_id, column_name
"""

ZONE_TEMPERATURE_DESCRIPTION = f"""
WITH {CLEANED_INPUTS}
SELECT zone_id, measure, count(*) AS n, avg(t) AS mean_temp, stddev_samp(t) AS std_temp, min(t) AS min_temp,
       quantile_cont(t, 0.25) AS q25, quantile_cont(t, 0.5) AS q50, quantile_cont(t, 0.75) AS q75, max(t) AS max_temp
FROM zones UNPIVOT (t FOR measure IN (temp_obs, temp_fcst)) GROUP BY ALL
"""

SEASONAL_LOAD_PROFILE = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, if(month(ds) IN (6, 7, 8), 'summer', 'winter') AS season, day_type, hour(ds)::INT AS hour,
       count(*) AS n, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
FROM (SELECT *, unnest([lower(strftime(ds, '%a')), if(isodow(ds) <= 5, 'workday', 'weekend')]) AS day_type FROM hourly)
WHERE month(ds) IN (12, 1, 2, 6, 7, 8) GROUP BY ALL
"""

TEMPERATURE_RESPONSE = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, floor(temp_fcst)::INT AS temp_bin, count(*) AS n, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
FROM day_ahead WHERE temp_fcst IS NOT NULL GROUP BY ALL
"""

MONTHLY_DEGREE_HOURS = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_hours, sum(y) AS energy_mwh,
       count(temp_fcst) AS n_with_temp,
       sum(greatest(0, 15 - temp_fcst)) FILTER (temp_fcst IS NOT NULL) AS heat_degree_hours,
       sum(greatest(0, temp_fcst - 18)) FILTER (temp_fcst IS NOT NULL) AS cool_degree_hours,
       avg(least(15, temp_fcst)) FILTER (temp_fcst IS NOT NULL) AS mean_capped_temp
FROM day_ahead GROUP BY ALL
"""

HOLIDAY_LOAD_EFFECT = f"""
WITH {CLEANED_INPUTS}
SELECT h.series_id, holiday, count(*) AS n_hours, count(DISTINCT holiday_date) AS n_days, avg(h.y) AS mean_y,
       avg(w.y) AS mean_y_week_before, avg(h.y) / nullif(avg(w.y), 0) AS load_ratio
FROM hourly h JOIN holidays ON holiday_date = h.ds::DATE
JOIN hourly w ON w.series_id = h.series_id AND w.ds = h.ds - INTERVAL 168 HOUR
WHERE w.ds::DATE NOT IN (SELECT holiday_date FROM holidays) GROUP BY ALL
"""

TARIFF_COLOUR_LOAD = f"""
WITH {CLEANED_INPUTS}, {TARIFF_FILES},
means AS (
    SELECT series_id, coalesce(colour, 'NONE') AS colour, hour(ds)::INT AS hour, count(*) AS n, avg(y) AS mean_y
    FROM hourly LEFT JOIN tariffs ON tariff_date = ds::DATE GROUP BY 1, 2, 3)
SELECT m.*, m.mean_y / nullif(blue.mean_y, 0) AS ratio_to_blue
FROM means m LEFT JOIN (FROM means WHERE colour = 'BLUE') blue USING (series_id, hour)
"""

LAG_CORRELATION = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, lag_hours, count(x) AS n,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(y, x), NULL) AS corr
FROM (SELECT *, unnest([1, 24, 168]) AS lag_hours, unnest([y_lag_1h, y_lag_1d, y_lag_1w]) AS x FROM day_ahead)
GROUP BY ALL
"""

_STATION_PAIRS = f"""
{CLEANED_INPUTS},
observed AS (
    SELECT zone_id, station_id, ds, temp_obs FROM station_values JOIN members USING (station_id)
    WHERE temp_obs IS NOT NULL),
station_pairs AS (
    SELECT zone_id, [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(ds)] AS season,
           one.station_id AS station_a, other.station_id AS station_b, one.temp_obs AS a, other.temp_obs AS b
    FROM observed one JOIN observed other USING (zone_id, ds))
"""
_BOTH_VARY = "count(DISTINCT a) > 1 AND count(DISTINCT b) > 1"

STATION_CORRELATION = f"""
WITH {_STATION_PAIRS}
SELECT zone_id, station_a, station_b, count(*) AS n, if({_BOTH_VARY}, corr(a, b), NULL) AS corr
FROM station_pairs GROUP BY ALL
"""

SEASONAL_STATION_CORRELATION = f"""
WITH {_STATION_PAIRS}
SELECT zone_id, season, station_a, station_b, count(*) AS n, if({_BOTH_VARY}, corr(a, b), NULL) AS corr
FROM station_pairs GROUP BY ALL
"""

STATION_LOAD_CORRELATION = f"""
WITH {_STATION_PAIRS}
SELECT series_id, station_id, count(*) AS n, if({_BOTH_VARY}, corr(a, b), NULL) AS corr,
       if({_BOTH_VARY}, regr_slope(a, b), NULL) AS slope, is_own_station
FROM (
    SELECT series_id, o.station_id, y AS a, temp_obs AS b,
           o.station_id IS NOT DISTINCT FROM s.station_id AS is_own_station
    FROM hourly JOIN load_series s USING (series_id) JOIN observed o USING (zone_id, ds))
GROUP BY ALL
"""
