"""Numeric expressions with half-up rounding and safe handling of nulls and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for +/-infinity and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_positive_amount(value: Column) -> Column:
    """Check whether the value is finite and positive. Never returns null."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def count_ones(flag_col: str) -> Column:
    """Count the rows where the column equals 1."""
    return F.count_if(F.col(flag_col) == 1)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to four decimal places, the precision of published rates."""
    return F.round(percent(numerator, denominator), 4)


def exact_sum(amount_col: str) -> Column:
    """Compute a decimal sum that is independent of row order, for totals that get rounded or ranked.

    Falls back to a floating-point sum on decimal overflow instead of failing the job.
    """
    decimal_sum = F.try_sum(F.col(amount_col).try_cast("decimal(28,10)")).cast("double")
    return F.coalesce(
        F.when(F.max(F.abs(amount_col)) < 1e18, decimal_sum), F.sum(amount_col)
    )


def round_half_up(value: Column, scale: int, operand: Column | None = None) -> Column:
    """Round half up, compensating for floating-point error in arithmetic on decimal inputs.

    The mean of 1.0001 and 1.0002 is an exact tie, but its float value may fall just below the
    midpoint. Shifting the value away from zero by an epsilon corrects this. The error in a
    difference scales with its operands, however small the result, so pass one as `operand`.
    """
    magnitude = F.abs(value) if operand is None else F.abs(value) + F.abs(operand)
    epsilon = F.least(magnitude * 1e-14 + 1e-12, F.lit(10.0 ** -(scale + 3)))
    return F.round(value + F.signum(value) * epsilon, scale)


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a pseudorandom number in [0, 1).

    Unlike `rand`, the result is stable across task retries and changes in row order.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
