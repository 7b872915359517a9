"""Numeric expressions that return null for undefined values instead of NaN or an error."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    stddev_samp,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(value) if isinstance(value, str) else value
    return when(is_finite(column), column)


def all_not_null(columns: Iterable[Column]) -> Column:
    """Check that all columns are non-null, keeping the expression tree flat for any input size."""
    return least(lit(True), *map(isnotnull, columns))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_constant(value: Column | str) -> Column:
    """Check whether all non-null values in a group are equal. Return null if there are none.

    Merging partial variances can give a constant column a standard deviation slightly above zero,
    so comparing min and max is the only reliable test.
    """
    return F.min(value) == F.max(value)


def sample_deviation(value: Column | str) -> Column:
    """Compute a group's sample stddev: null for fewer than two values, exactly 0 if constant."""
    return stddev_samp(value) * when(is_constant(value), 0.0).otherwise(1.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)
