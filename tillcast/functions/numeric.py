"""Arithmetic and statistical expressions that return null instead of raising when a result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    covar_pop,
    regr_r2,
    signum,
    sqrt,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and +/-infinity with null, preserving the data type."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def clip_to_non_negative(value: Column | str) -> Column:
    """Clip negative values to zero, preserving nulls."""
    value = col(value) if isinstance(value, str) else value
    return when(value < 0, 0.0).otherwise(value)


def percent_change(current: Column, baseline: Column) -> Column:
    """Compute the percent change from ``baseline`` to ``current``, or null if the baseline is zero."""
    return 100 * try_divide(current - baseline, baseline)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two decimal places."""
    return bround(try_divide(100.0 * part, total), 2)


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. Compares min and max because variance is subject to rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over non-null pairs, or null if either column is constant across them."""
    both_vary = has_variation(when(y.isNotNull(), x)) & has_variation(
        when(x.isNotNull(), y)
    )
    return when(both_vary, signum(covar_pop(x, y)) * sqrt(regr_r2(y, x)))
