"""Rounding, null handling and weighted aggregates.

``weight`` names a frequency column: the number of identical rows that each row represents. It
allows computing statistics on a pre-aggregated table. If omitted, each row counts once.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return F.when(F.abs(value) < math.inf, value)


def round_half_even(column: Column | str, decimals: int) -> Column:
    """Round half to even using double arithmetic, e.g. 0.125 to two decimals gives 0.12."""
    value, scale = as_column(column), 10.0**decimals
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.rint(value * scale) / scale
    ).otherwise(value)


def round_to_bigint(column: Column | str, tolerance: float = 1e-6) -> Column:
    """Round half to even and cast to bigint, treating values within ``tolerance`` of .5 as ties."""
    value = as_column(column)
    midpoint = F.floor(value) + 0.5
    return F.rint(
        F.when(F.abs(value - midpoint) <= tolerance, midpoint).otherwise(value)
    ).cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def count_rows(weight: str | None = None, condition: Column | None = None) -> Column:
    """Aggregate function: count the rows matching ``condition``; 0 if there are none."""
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    row_weight = (
        F.col(weight) if condition is None else F.when(condition, F.col(weight))
    )
    return F.coalesce(F.sum(row_weight), F.lit(0))


def stable_sum(column: Column | str, weight: str | None = None) -> Column:
    """Aggregate function: sum doubles with minimal dependence on row order; 0 if there are none.

    Integer parts sum exactly and the remainders stay small. This keeps the nondeterministic
    floating-point error of a plain sum from propagating to features and models.
    """
    value = as_column(column)
    integer_part = F.rint(value)
    parts = [integer_part, value - integer_part]
    if weight is not None:
        parts = [part * F.col(weight) for part in parts]
    return F.coalesce(F.sum(parts[0]) + F.sum(parts[1]), F.lit(0.0))


def stable_mean(column: Column | str, weight: str | None = None) -> Column:
    """Aggregate function: average the non-null values. Exact when all values are equal."""
    value = as_column(column)
    mean = F.try_divide(
        stable_sum(value, weight), count_rows(weight, value.isNotNull())
    )
    return F.least(F.greatest(mean, F.min(value)), F.max(value))


def stddev_from_sums(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from mergeable sums; null for fewer than two values."""
    n, total = n.cast("double"), total.cast("double")
    variance_numerator = F.greatest(n * sum_of_squares - total * total, F.lit(0.0))
    return F.when(n > 1, F.sqrt(variance_numerator / (n * (n - 1))))
