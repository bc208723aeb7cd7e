"""Numeric helpers that return null instead of raising when a result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName, as_column


def is_finite(col: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Uses plain comparisons to allow predicate pushdown."""
    value = as_column(col)
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def as_percent(col: ColumnOrName, digits: int = 1) -> Column:
    """Convert a fraction to a rounded percentage for display."""
    return F.bround(as_column(col) * 100, digits)


def is_non_constant(col: ColumnOrName) -> Column:
    """Aggregate: check for at least two distinct values. Floating-point error makes a variance check unreliable."""
    return F.min(col) < F.max(col)


def standard_deviation(col: ColumnOrName, sample: bool = True) -> Column:
    """Aggregate: return the sample or population standard deviation, exactly 0 for constant values."""
    stddev = F.stddev_samp(col) if sample else F.stddev_pop(col)
    return stddev * is_non_constant(col).cast("int")


def correlation_from_sums(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    """Compute the Pearson correlation from centred sums, clamped to [-1, 1]."""
    corr = F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)


def correlation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs, or null if either column is constant over them."""
    a, b = as_column(a), as_column(b)
    both_non_constant = is_non_constant(F.when(b.isNotNull(), a)) & is_non_constant(
        F.when(a.isNotNull(), b)
    )
    return F.when(
        both_non_constant,
        correlation_from_sums(F.regr_sxy(a, b), F.regr_sxx(a, b), F.regr_syy(a, b)),
    )


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Interpolate linearly between ``lower`` and ``upper`` using the fractional part of ``position``."""
    return lower + (position - F.floor(position)) * (upper - lower)


def quantile_of_sorted(values: ColumnOrName, q: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array."""
    position = (F.size(values) - 1) * float(q)
    lower, upper = (
        F.get(values, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return interpolate(lower, upper, position)


def split_codegen(value: Column) -> Column:
    """Return ``value`` unchanged but disable whole-stage codegen. Apply to a cheap expression in a wide projection.

    Whole-stage codegen compiles a projection into one method, and the JVM does not JIT-compile methods over 8,000
    bytes, so they run far slower. With a higher-order function, Spark generates many short methods instead.
    """
    return F.transform(F.array(value), lambda x: x)[0]
