"""Arithmetic expressions that preserve precision for large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column


def truncating_div(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def floor_div(value: ColumnOrName, bucket_width: int) -> Column:
    """Divide an integer by ``bucket_width``, rounding toward negative infinity."""
    value = as_column(value)
    divisor = F.lit(bucket_width)
    return truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def percent(count: ColumnOrName, total: ColumnOrName, decimals: int = 2) -> Column:
    """Return a percentage rounded half-up with integer arithmetic, or null if ``total`` is 0."""
    count = as_column(count).cast("long")
    total = as_column(total)
    scale = 10**decimals
    return F.when(
        total > 0, truncating_div(count * (200 * scale) + total, total * 2) / scale
    )


def rate_per(count: ColumnOrName, population: ColumnOrName, rate_base: int) -> Column:
    """Return the rate per ``rate_base`` people, or null if the population is not positive."""
    population = as_column(population)
    return F.when(population > 0, as_column(count) * float(rate_base) / population)


def decimal_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return as_column(left).cast("decimal(18, 0)") * as_column(right).cast(
        "decimal(18, 0)"
    )


def uniform_hash(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)
