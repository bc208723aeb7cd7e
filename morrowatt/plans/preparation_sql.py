"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.preparation`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS

ENRICHED_FEATURES = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, ds, y, holiday, temp_fcst, temp_obs_lag_1d, month(ds)::INT AS month, hour(ds)::INT AS hour,
       (isodow(ds) - 1)::INT AS weekday, dayofyear(ds)::INT AS day_of_year,
       y_lag_1h, y_lag_1d, y_lag_1w, temp_fcst_lag_1d
FROM day_ahead LEFT JOIN holidays ON holiday_date = ds::DATE
WHERE reported AND ds >= '2014-01-08' AND ds < '2018-12-20'
"""

PREPARED_DATASET = f"SELECT series_id, ds, y, holiday, temp_fcst, temp_obs_lag_1d FROM ({ENRICHED_FEATURES})"

ENCODED_FEATURES = f"""
SELECT series_id, ds, if(ds < '2017-12-01', 'train', 'test') AS split, y, y_lag_1d, y_lag_1w, temp_fcst,
       temp_fcst_lag_1d,
       if(temp_fcst IS NULL, NULL, greatest(0, 15 - temp_fcst)) AS heat_deg,
       if(temp_fcst IS NULL, NULL, greatest(0, temp_fcst - 18)) AS cool_deg,
       [(level = month)::INT FOR level IN range(1, 13)] AS month_flags,
       [(level = weekday)::INT FOR level IN range(7)] AS weekday_flags,
       [(level = hour)::INT FOR level IN range(24)] AS hour_flags,
       [(name IS NOT DISTINCT FROM holiday)::INT FOR name IN all_names] AS holiday_flags,
       (holiday IS NOT NULL)::INT AS is_holiday
FROM (SELECT *, (SELECT list_sort(list(DISTINCT h.holiday)) FROM holidays h) AS all_names FROM ({ENRICHED_FEATURES}))
WHERE ds > '2014-01-15'
"""
