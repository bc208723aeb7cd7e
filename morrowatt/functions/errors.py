"""Forecast error metrics. Relative errors are expressed as fractions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName, as_column
from morrowatt.functions.numbers import is_non_constant


def relative_error(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Return ``|(y - yhat) / y|``, or null where the load is zero."""
    return F.abs(F.try_divide(as_column(y) - as_column(yhat), y))


def mean_squared_error(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    residual = as_column(y) - as_column(yhat)
    return F.avg(residual * residual)


def root_mean_squared_error(
    y: ColumnOrName = "y", yhat: ColumnOrName = "yhat"
) -> Column:
    return F.sqrt(mean_squared_error(y, yhat))


def r_squared(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: return the fraction of load variance explained by the forecast, or null for constant load."""
    scored_y = F.when(as_column(yhat).isNotNull(), as_column(y))
    return F.when(
        is_non_constant(scored_y),
        1 - F.try_divide(mean_squared_error(y, yhat), F.var_pop(scored_y)),
    )
