"""Seasonal views of cohort series: month-by-year pivots and chart data.

All inputs here are series (one row per cohort and month), whose size is
cohorts times months however large the raw data grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.periods import month_label
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort, cohort_dimension

# Years shown side by side in the seasonal views.
DEFAULT_PIVOT_YEARS = tuple(range(2014, 2024))

# Years drawn hidden by default in charts (the pandemic years), still in the data.
DEFAULT_HIDDEN_YEARS = (2020, 2021)


def with_calendar(series: DataFrame, date: str = "date") -> DataFrame:
    """Add ``year``, ``month_no`` (1 to 12) and ``months`` (``Jan`` to ``Dec``)."""
    return series.withColumns(
        {
            "year": F.year(date).cast("int"),
            "month_no": F.month(date).cast("int"),
            "months": month_label(date),
        }
    )


def seasonal_pivot(
    series: DataFrame, value: str, years: Iterable[int] = DEFAULT_PIVOT_YEARS
) -> DataFrame:
    """Month-of-year by year reshape of one series value, per cohort.

    One row per cohort and calendar month present; one column per year,
    named by the year, holding the value or null. Cells are placed, never
    aggregated: two series rows for one cell fail the job.
    """
    years = [int(y) for y in years]
    cells = (
        with_calendar(series)
        .groupBy("cohort", "month_no", "months", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    )
    message = F.concat(
        F.lit("two series rows for one cell: "),
        F.col("cohort"),
        F.lit(" "),
        F.col("year").cast("string"),
        F.lit("-"),
        F.col("month_no").cast("string"),
    )
    value_type = series.schema[value].dataType
    checked = cells.select(
        "cohort",
        "month_no",
        "months",
        "year",
        F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.col("_v")).cast(value_type).alias("_v"),
    )
    wide = checked.groupBy("cohort", "month_no", "months").pivot("year", years).agg(F.first("_v"))
    return wide.select("cohort", "month_no", "months", *[F.col(f"`{y}`") for y in years])


def chart_feed(
    series: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    hidden_years: Iterable[int] = DEFAULT_HIDDEN_YEARS,
) -> DataFrame:
    """Chart data: a line per year of the rate by calendar month, per cohort.

    Carries the cohort's title, comparison link and filter text, and
    ``visible`` false for the hidden years. The cohort dimension has one row
    per definition, so it is broadcast.
    """
    dim = cohort_dimension(series.sparkSession, cohorts).drop("ordinal")
    hidden = [int(y) for y in hidden_years]
    rows = with_calendar(series).join(F.broadcast(dim), "cohort", "inner")
    return rows.select(
        "cohort",
        "title",
        "link",
        "filter_text",
        "year",
        "month_no",
        "months",
        "ItemsPer1000",
        (~F.col("year").isin(hidden)).alias("visible"),
    )
