"""Point-in-time replay: the data available at forecast time, compared with its final revised values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions.times import hour_of, start_of_day, utc_date
from morrowatt.operators.filters import filter_whole_hours
from morrowatt.operators.revisions import shuffle_versions, filter_valid_readings


def loads_as_of_midnight(readings: DataFrame) -> DataFrame:
    """Return each hourly load with two persistence forecasts: one as of the start of its day, and one from final data.

    ``known_ds`` is the same hour of the latest earlier day received by that midnight, however old, and ``yhat_known``
    is its load as of that midnight. ``yhat_hindsight`` is the final load from 24 hours earlier.

    Each reading is exploded into three roles with their own effective dates: ``actual`` on its own day, ``hindsight``
    on the next day, and ``news`` (newly available data) at the first midnight by which its day has ended and it has
    arrived. The as-of value is the running maximum of ``news``, over one row per day for each series and hour of day.
    The readings are shuffled once, before the explode.
    """
    day = utc_date()
    arrival_date = utc_date("received_at")
    available_date = F.date_add(
        arrival_date, (F.col("received_at") > start_of_day(arrival_date)).cast("int")
    )
    date_by_role = {
        "actual": day,
        "hindsight": F.date_add(day, 1),
        "news": F.greatest(F.date_add(day, 1), available_date),
    }
    days_late = F.date_diff(date_by_role["news"], day).alias("days_late")

    def get_latest_for_role(role_index: int) -> Column:
        return F.max(
            F.when(F.col("part") == role_index, F.struct("ds", "received_at", "y"))
        )

    daily = (
        shuffle_versions(
            filter_valid_readings(filter_whole_hours(readings)),
            SERIES_KEYS,
            ["y"],
            days_late,
        )
        .select(
            *SERIES_KEYS,
            "ds",
            "received_at",
            "y",
            F.posexplode(F.array(*date_by_role.values())).alias("part", "day")
        )
        .groupBy(*SERIES_KEYS, hour_of().alias("hour"), "day")
        .agg(
            *(
                get_latest_for_role(role_index).alias(role)
                for role_index, role in enumerate(date_by_role)
            )
        )
    )
    running_window = Window.partitionBy(*SERIES_KEYS, "hour").orderBy("day")
    return (
        daily.withColumn("known", F.max("news").over(running_window))
        .where(F.col("actual").isNotNull())
        .select(
            *SERIES_KEYS, "actual.ds", "actual.y", "known.ds", "known.y", "hindsight.y"
        )
        .toDF(*SERIES_KEYS, "ds", "y", "known_ds", "yhat_known", "yhat_hindsight")
    )
