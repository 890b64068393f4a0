"""Monthly periods: month keys, extract file names and month ranges.

A month is always carried as a ``DateType`` holding the first day of the
month. Extract files are named ``EPD_yyyyMM``; the month of a line is taken
from that name, never from the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of a monthly extract file: the prefix, then year and month.
FILE_PREFIX = "EPD_"
FILE_NAME_PATTERN = r"^EPD_([0-9]{4})([0-9]{2})\z"

# Default analysis range of the prescribing series.
DEFAULT_FIRST_MONTH = "2014-01"
DEFAULT_LAST_MONTH = "2023-02"


def parse_month(value: str | dt.date) -> dt.date:
    """Return the first day of the month for ``'yyyy-MM'``, ``'yyyy-MM-dd'`` or a date."""
    if isinstance(value, dt.datetime):
        return dt.date(value.year, value.month, 1)
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, 1)
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) < 2:
        raise ValueError(f"not a month: {value!r}")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def month_from_file_name(name: Column | str) -> Column:
    """First day of the month named by ``EPD_yyyyMM``; null for any other text.

    The name must match exactly (case-sensitive, untrimmed) and the month
    must be 01 to 12, so ``EPD_202213`` or ``epd_201405`` give null.
    """
    col = F.col(name) if isinstance(name, str) else name
    # The nested conditions keep the integer casts away from text that is
    # not six digits, so they can never fail.
    year = F.substring(col, 5, 4).cast("int")
    month = F.substring(col, 9, 2).cast("int")
    return F.when(
        col.rlike(FILE_NAME_PATTERN),
        F.when((year >= 1) & month.between(1, 12), F.make_date(year, month, F.lit(1))),
    )


def file_name_range(
    name: Column | str, first: str | dt.date | None, last: str | dt.date | None
) -> Column:
    """A plain string range on the file name that every ``EPD_yyyyMM`` in range satisfies.

    Names have fixed width, so text order is month order; the range is a
    necessary condition that Parquet scans evaluate against row-group
    statistics, ahead of the exact month test.
    """
    col = F.col(name) if isinstance(name, str) else name
    cond = F.lit(True)
    if first is not None:
        lo = parse_month(first)
        cond = cond & (col >= F.lit(f"{FILE_PREFIX}{lo.year:04d}{lo.month:02d}"))
    if last is not None:
        hi = parse_month(last)
        cond = cond & (col <= F.lit(f"{FILE_PREFIX}{hi.year:04d}{hi.month:02d}"))
    return cond


def file_name_for_month(month: Column | str) -> Column:
    """``EPD_yyyyMM`` for a month date."""
    col = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit(FILE_PREFIX), F.date_format(col, "yyyyMM"))


def month_label(month: Column | str) -> Column:
    """Three-letter English month name, ``Jan`` to ``Dec``."""
    col = F.col(month) if isinstance(month, str) else month
    return F.date_format(col, "MMM")


def months_between_start(month: Column | str, origin: str | dt.date) -> Column:
    """Whole months from ``origin`` to ``month`` (0 for the origin month)."""
    col = F.col(month) if isinstance(month, str) else month
    start = parse_month(origin)
    return ((F.year(col) - start.year) * 12 + (F.month(col) - start.month)).cast("int")


def period_range(
    spark: SparkSession,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """One row per month from ``first`` to ``last`` inclusive: ``month``, ``file_name``.

    Generated by Spark from the two bounds, so its size is the number of
    months in the range.
    """
    lo, hi = parse_month(first), parse_month(last)
    if hi < lo:
        raise ValueError(f"empty month range {lo} .. {hi}")
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )
    return months.select("month", file_name_for_month("month").alias("file_name"))
