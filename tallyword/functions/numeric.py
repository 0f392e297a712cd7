"""Numeric expressions and aggregates that are safe under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

COARSE_SCALE = 2.0**20
FINE_SCALE = 2.0**32


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stable_sum(value: Column) -> Column:
    """Sum doubles with a result that is bitwise independent of row order; 0 if all are null.

    A decision tree can route values that differ in the last bit to different branches, so features
    must not vary with partitioning. Each value is split into two integer-valued fixed-point parts
    that sum without rounding error (pre-rounding; see Demmel and Nguyen, 2013). This holds for
    totals below 2^33 over up to 2^22 values; beyond that, accuracy matches an ordinary sum.
    """
    return from_fixed_point(*map(F.sum, to_fixed_point(value)))


def to_fixed_point(value: Column) -> tuple[Column, Column]:
    """Split a value into the coarse and fine fixed-point parts used by `stable_sum`."""
    scaled = value * COARSE_SCALE
    coarse = F.rint(scaled)
    return coarse, F.rint((scaled - coarse) * FINE_SCALE)


def from_fixed_point(coarse: Column, fine: Column) -> Column:
    """Convert summed `to_fixed_point` parts back to a double, or 0 if they are null."""
    return F.coalesce((coarse + fine / FINE_SCALE) / COARSE_SCALE, F.lit(0.0))


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of the errors, ignoring nulls."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_have_variance,
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
