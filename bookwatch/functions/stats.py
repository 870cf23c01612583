"""Rounding helpers, and aggregates that return null or zero on insufficient data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    lit,
    rint,
    signum,
    stddev_pop,
    try_divide,
    when,
)

MIN_CORRELATION_POINTS = 3
FIXED_POINT_SCALE = 10_000

_ROUNDING_EPSILON = 1e-9


def to_fixed_point(statistic: Column) -> Column:
    """Convert `statistic` to fixed point in units of 0.0001, rounding half away from zero.

    Floating-point error can put an exact tie slightly higher or lower depending on row order.
    The epsilon keeps the rounding deterministic across runs.
    """
    return rint(statistic * FIXED_POINT_SCALE + signum(statistic) * _ROUNDING_EPSILON)


def round_to_four_places(statistic: Column) -> Column:
    """Round `statistic` to four decimal places using `to_fixed_point`."""
    return to_fixed_point(statistic) / FIXED_POINT_SCALE


def total(values: Column | str) -> Column:
    """Return the sum of `values`, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def has_multiple_values(values: Column | str) -> Column:
    """Check for multiple distinct values in a group, avoiding the rounding error of a variance."""
    return F.min(values) < F.max(values)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two columns, whose nulls must be in the same rows.

    Returns null for fewer than three points, or for a constant column, where the built-in `corr`
    would divide by zero.
    """
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        (count(x) >= MIN_CORRELATION_POINTS)
        & has_multiple_values(x)
        & has_multiple_values(y),
        pearson,
    )
