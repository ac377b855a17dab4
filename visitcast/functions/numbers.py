"""Numeric parsing, revenue log transforms and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    expm1,
    greatest,
    lit,
    log1p,
    nanvl,
    sqrt,
    when,
)

# Decimal notation only. A cast alone would also accept Java literals such as "1d" and "0x1p3".
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a finite number."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)


def to_log(amount: Column) -> Column:
    """Return ln(1 + amount), or null where it is undefined."""
    return nanvl(log1p(amount), lit(None))


def from_log(log_amount: Column) -> Column:
    """Return exp(log_amount) - 1, the inverse of :func:`to_log`."""
    return expm1(log_amount)


def revenue_label(revenue: Column) -> Column:
    """Compute the training label ln(1 + revenue), treating missing and negative revenue as 0."""
    return log1p(greatest(finite_or_null(revenue), lit(0.0)))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    error = actual - predicted
    return sqrt(avg(error * error))


def percent_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half-even to one decimal place. Decimal arithmetic keeps ties exact."""
    return bround(
        (numerator * 100).cast("decimal(19,0)") / denominator.cast("decimal(17,0)"), 1
    ).cast("double")
