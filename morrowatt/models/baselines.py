"""Rule-based baselines that every fitted model should outperform. A missing input gives a null forecast.

Gradients are in national MW per degree; ``size_ratio`` scales them to the series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import HEATING_BASE_TEMP, HEATING_GRADIENT, STATION_GRADIENT
from morrowatt.functions.temperature import cap_temperature


def persistence_forecast(df: DataFrame) -> DataFrame:
    """Use the load at the same hour yesterday as the forecast."""
    return df.withColumn("yhat", F.col("y_lag_1d"))


def expert_forecast(
    df: DataFrame, gradient: float = HEATING_GRADIENT, cap: float = HEATING_BASE_TEMP
) -> DataFrame:
    """Predict yesterday's load plus ``gradient`` per degree of forecast cooling, with temperatures capped at ``cap``."""
    temp_delta = cap_temperature("temp_fcst", cap) - cap_temperature(
        "temp_obs_lag_1d", cap
    )
    return df.withColumn(
        "yhat", F.col("y_lag_1d") - gradient * F.col("size_ratio") * temp_delta
    )


def station_expert_forecast(
    df: DataFrame,
    gradient: float = STATION_GRADIENT,
    temp_threshold: float | None = HEATING_BASE_TEMP,
) -> DataFrame:
    """Predict yesterday's load plus the signed ``gradient`` times the day-over-day rise in one station's forecast.

    The correction applies only when the forecast temperature is below ``temp_threshold``. Pass None to always apply it.
    """
    correction = (
        gradient
        * F.col("size_ratio")
        * (F.col("temp_fcst") - F.col("temp_fcst_lag_1d"))
    )
    if temp_threshold is not None:
        correction = correction * (F.col("temp_fcst") < temp_threshold).cast("int")
    return df.withColumn("yhat", F.col("y_lag_1d") + correction)
