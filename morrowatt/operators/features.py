"""Calendar, holiday and temperature features.

Category levels come from the calendar and the holiday table, never from the input data, so that training
and test sets are encoded consistently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import COOLING_BASE_TEMP, HEATING_BASE_TEMP
from morrowatt.functions import times
from morrowatt.functions.temperature import cooling_degrees, heating_degrees

CALENDAR_FIELDS = {
    "month": times.month_of,
    "hour": times.hour_of,
    "weekday": times.weekday_of,
    "day_of_year": times.day_of_year,
    "is_workday": times.workday_flag,
    "season": times.season_code,
}
LEVELS = {
    "month": range(1, 13),
    "weekday": range(7),
    "hour": range(24),
    "is_workday": range(2),
}


def add_calendar_fields(
    df: DataFrame, fields: Sequence[str] = ("month", "hour", "weekday", "day_of_year")
) -> DataFrame:
    """Add the requested :data:`CALENDAR_FIELDS`, derived from ``ds`` in UTC."""
    return df.withColumns({name: CALENDAR_FIELDS[name]("ds") for name in fields})


def add_degree_features(
    df: DataFrame,
    heating_base: float = HEATING_BASE_TEMP,
    cooling_base: float = COOLING_BASE_TEMP,
    col: str = "temp_fcst",
) -> DataFrame:
    """Add ``heat_deg`` and ``cool_deg``, which allow a piecewise linear fit with knots at the base temperatures."""
    return df.withColumns(
        {
            "heat_deg": heating_degrees(col, heating_base),
            "cool_deg": cooling_degrees(col, cooling_base),
        }
    )


def holiday_names(holidays: DataFrame) -> list[str]:
    """Return the sorted, distinct holiday names for a model's feature layout.

    Collecting them is safe because the calendar is small and does not grow with the grid.
    """
    return sorted(
        row.holiday for row in holidays.select("holiday").distinct().collect()
    )


def holiday_flag() -> Column:
    """Return 1 where ``holiday`` is not null, otherwise 0."""
    return F.col("holiday").isNotNull().cast("int")


def holiday_index(names: Sequence[str]) -> Column:
    """Return the 1-based index of ``holiday`` in ``names``, or 0 for non-holidays."""
    position = F.array_position(
        F.lit(list(names)).cast("array<string>"), F.col("holiday")
    )
    return F.coalesce(position.cast("int"), F.lit(0))


def _indicator(col: str, level: int | str) -> Column:
    return F.col(col).eqNullSafe(level).cast("int")


def one_hot(
    df: DataFrame, col: str, categories: Sequence[int | str] | None = None
) -> DataFrame:
    """Replace ``col`` with a 0/1 column ``<col>_<level>`` per level. Calendar fields default to :data:`LEVELS`."""
    levels = LEVELS[col] if categories is None else categories
    return df.select(
        "*", *(_indicator(col, level).alias(f"{col}_{level}") for level in levels)
    ).drop(col)


def one_hot_array(col: str, categories: Sequence[int | str] | None = None) -> Column:
    """Return the :func:`one_hot` indicators as a single array column."""
    levels = LEVELS[col] if categories is None else categories
    return F.array(*(_indicator(col, level) for level in levels)).cast("array<int>")


def encode_holidays(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``holiday`` with ``is_holiday`` and one indicator per name, all 0 for non-holidays."""
    return one_hot(df.withColumn("is_holiday", holiday_flag()), "holiday", names)
