"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.evaluation`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS

TRAIN_TEST_REPORT = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, model_name, if(ds < '2017-12-01', 'train', 'test') AS split, count(*) AS n, avg(ape) AS mape,
       max(ape) AS max_ape, sqrt(avg((y - yhat) ** 2)) AS rmse,
       if(count(DISTINCT y) > 1, 1 - avg((y - yhat) ** 2) / var_pop(y), NULL) AS r2
FROM pairs GROUP BY ALL
"""

ERROR_BREAKDOWN = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, model_name, dimension, level::INT AS level, count(*) AS n, avg(y) AS mean_y, avg(ape) AS mape
FROM (
    SELECT *, unnest(['weekday', 'hour', 'holiday']) AS dimension,
           unnest([isodow(ds) - 1, hour(ds), (holiday IS NOT NULL)::INT]) AS level
    FROM pairs LEFT JOIN holidays ON holiday_date = ds::DATE)
GROUP BY ALL
"""

ERROR_HISTOGRAM = f"""
WITH {CLEANED_INPUTS},
bounds AS (
    SELECT series_id, model_name, min(ape) - if(min(ape) = max(ape), 0.5, 0) AS lo,
           max(ape) + if(min(ape) = max(ape), 0.5, 0) AS hi
    FROM pairs WHERE ape IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT series_id, model_name, least(99, floor(100 * (ape - lo) / (hi - lo)))::INT AS bin_no, count(*) AS n
    FROM pairs JOIN bounds USING (series_id, model_name) WHERE ape IS NOT NULL GROUP BY ALL)
SELECT series_id, model_name, bin_no, lo + bin_no * (hi - lo) / 100 AS bin_low,
       if(bin_no = 99, hi, lo + (bin_no + 1) * (hi - lo) / 100) AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM bounds) LEFT JOIN counts USING (series_id, model_name, bin_no)
"""

ERROR_QUANTILES = f"""
WITH {CLEANED_INPUTS}
SELECT model_name, count(*) AS n, quantile_cont(ape, 0.5) AS q50, quantile_cont(ape, 0.9975) AS q9975
FROM pairs WHERE ape IS NOT NULL GROUP BY ALL
"""

WORST_ERRORS = f"""
WITH {CLEANED_INPUTS},
thresholds AS (
    SELECT series_id, model_name, list_sort(list(ape)) AS errors, 0.9975::DOUBLE * (count(*) - 1) AS place,
           errors[floor(place)::INT + 1] AS below, errors[ceil(place)::INT + 1] AS above
    FROM pairs WHERE ape IS NOT NULL GROUP BY series_id, model_name)
SELECT pairs.*, below + (place - floor(place)) * (above - below) AS threshold,
       row_number() OVER (PARTITION BY series_id, model_name ORDER BY ape DESC, ds) AS error_rank
FROM pairs JOIN (SELECT * EXCLUDE errors FROM thresholds) USING (series_id, model_name) WHERE ape >= threshold
"""

LARGE_ERRORS = f"WITH {CLEANED_INPUTS} SELECT * FROM pairs WHERE ape >= 0.18"

DAILY_MAX_ERRORS = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, model_name, ds::DATE AS error_date, max(ape) AS max_ape, first(ds ORDER BY ape DESC, ds) AS worst_ds
FROM pairs WHERE ape IS NOT NULL GROUP BY ALL
"""

_NEAREST_DAY_CTES = f"""
{CLEANED_INPUTS},
days AS (
    SELECT series_id, model_name,
           ds::DATE + CASE WHEN ds::TIME < '12:00' THEN 0 WHEN ds::TIME > '12:00' THEN 1
                           ELSE abs(ds::DATE - DATE '1970-01-01') % 2 END::INT AS error_date,
           max(ape) AS max_ape, first(ds ORDER BY ape DESC, ds) AS worst_ds
    FROM pairs WHERE ape IS NOT NULL GROUP BY ALL)
"""

DAILY_MAX_ERROR_SUMMARY = f"""
WITH {_NEAREST_DAY_CTES}
SELECT series_id, model_name, count(*) AS n, avg(max_ape) AS mean_error, stddev_samp(max_ape) AS std_error,
       min(max_ape) AS min_error, quantile_cont(max_ape, 0.25) AS q25, quantile_cont(max_ape, 0.5) AS q50,
       quantile_cont(max_ape, 0.75) AS q75, max(max_ape) AS max_error
FROM days GROUP BY ALL
"""

BAD_DAYS = f"""
WITH {_NEAREST_DAY_CTES}
SELECT days.*, holiday FROM days LEFT JOIN holidays ON holiday_date = error_date WHERE max_ape >= 0.15
"""

_MODEL_PIVOT_COLUMNS = ", ".join(
    f"any_value({col}) FILTER (model_name = '{model}') AS {col}_{model}"
    for col in ("yhat", "ape")
    for model in ("desk", "bureau", "legacy")
)

ERROR_TIMELINE = f"""
WITH {CLEANED_INPUTS}
SELECT series_id, ds, y, count(*) AS n_models, first(model_name ORDER BY abs(y - yhat), model_name) AS best_model,
       {_MODEL_PIVOT_COLUMNS}
FROM pairs GROUP BY ALL
"""

FORECAST_CALIBRATION = f"""
WITH {CLEANED_INPUTS},
bounds AS (
    SELECT series_id, model_name, min(yhat) - if(min(yhat) = max(yhat), 0.5, 0) AS lo,
           max(yhat) + if(min(yhat) = max(yhat), 0.5, 0) AS hi
    FROM pairs GROUP BY ALL)
SELECT series_id, model_name, least(19, floor(20 * (yhat - lo) / (hi - lo)))::INT AS bin_no, count(*) AS n,
       avg(yhat) AS mean_yhat, avg(y) AS mean_y
FROM pairs JOIN bounds USING (series_id, model_name) GROUP BY ALL
"""

FORECASTER_LEADERBOARD = f"""
WITH {CLEANED_INPUTS},
scores AS (
    SELECT p.series_id, model_name, count(*) AS n, sqrt(avg((p.y - yhat) ** 2)) AS rmse,
           sqrt(avg((p.y - r.y) ** 2)) AS persistence_rmse, rmse / nullif(persistence_rmse, 0) AS rmse_ratio
    FROM pairs p JOIN readings r ON r.series_id = p.series_id AND r.ds = p.ds - INTERVAL 24 HOUR GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY rmse_ratio NULLS LAST, model_name)::INT AS place
FROM scores
"""
