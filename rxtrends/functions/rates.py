"""Rates and ratios, null instead of an error on a zero or null divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_1000(count: Column | str, population: Column | str) -> Column:
    """``1000 * count / population`` in double precision, multiplying first.

    Null when the population is 0 or null, or the count is null.
    """
    numerator = F.lit(1000.0) * _col(count).cast("double")
    return F.try_divide(numerator, _col(population).cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
