"""Key columns and default parameters for the forecasting study. Every job can override them."""

SERIES_KEYS = ("series_id",)
STATION_KEYS = ("station_id",)
ZONE_KEYS = ("zone_id",)
FORECAST_KEYS = ("series_id", "model_name")

# Date range prepared for modelling (UTC, end exclusive).
PERIOD_START = "2014-01-08"
PERIOD_END = "2018-12-20"

# Models that use temperature train strictly between these dates and are tested from the cutoff on.
TRAIN_START = "2014-01-15"
CUTOFF = "2017-12-01"

# Per-series model selection uses the validation errors from this date up to the cutoff.
VALIDATION_START = "2017-11-01"

# Earlier train/test split, with a longer test period, for the seasonal and station models.
EARLY_TRAIN_START = "2013-01-07"
EARLY_CUTOFF = "2017-05-01"

# Minimum history required to estimate weekly seasonality (two weeks).
MIN_TRAINING_HOURS = 336

# Heating starts below, and cooling above, these temperatures (degrees Celsius).
HEATING_BASE_TEMP = 15.0
COOLING_BASE_TEMP = 18.0

# Heuristic sensitivity of national load (MW per degree) to zone and single-station temperature.
HEATING_GRADIENT = 2400.0
STATION_GRADIENT = 2300.0

# Reporting thresholds for relative error: hourly, daily and quantile-based.
LARGE_ERROR_THRESHOLD = 0.18
DAILY_ERROR_THRESHOLD = 0.15
WORST_ERROR_QUANTILE = 0.9975
