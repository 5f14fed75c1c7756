"""Arithmetic that must not depend on floating-point error or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide, when
from pyspark.sql.types import DecimalType

from cityvane.functions.columns import as_column
from cityvane.schemas import DAILY_MEAN


def rounded_ratio(
    total: Column | str, count: Column | str, result_type: DecimalType = DAILY_MEAN
) -> Column:
    """Divide a decimal total by a count, rounding half away from zero; return null when the count is 0."""
    return try_divide(total, count).cast(result_type)


def exact_mean(values: Column | str, result_type: DecimalType = DAILY_MEAN) -> Column:
    """Aggregate decimals to a rounded mean. Avoids ``avg``, where double rounding can change the last digit."""
    return rounded_ratio(F.sum(values), F.count(values), result_type)


def float_mean(values: Column | str) -> Column:
    """Aggregate decimals to an unrounded mean, summing exactly and then dividing as a double."""
    return try_divide(F.sum(values).cast("double"), F.count(values))


def is_finite(value: Column | str) -> Column:
    """Return whether a floating-point value is neither infinite nor NaN. Nulls propagate."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), as_column(value))
