"""Temperature features for load models. Nulls propagate, whereas `least` and `greatest` would skip them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.defaults import COOLING_BASE_TEMP, HEATING_BASE_TEMP
from morrowatt.functions import ColumnOrName, as_column


def heating_degrees(col: ColumnOrName, below: float = HEATING_BASE_TEMP) -> Column:
    """Return ``max(0, below - T)``."""
    temperature = as_column(col)
    return F.when(temperature >= below, 0.0).otherwise(below - temperature)


def cooling_degrees(col: ColumnOrName, above: float = COOLING_BASE_TEMP) -> Column:
    """Return ``max(0, T - above)``."""
    temperature = as_column(col)
    return F.when(temperature <= above, 0.0).otherwise(temperature - above)


def cap_temperature(col: ColumnOrName, cap: float = HEATING_BASE_TEMP) -> Column:
    """Clip the temperature at ``cap``, above which it no longer affects heating load."""
    temperature = as_column(col)
    return F.when(temperature > cap, float(cap)).otherwise(temperature)
