"""Merge recomputed months into a stored series table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtrends.functions.periods import parse_month
from rxtrends.plans.publish import read_series_table, replace_series, series_table
from rxtrends.schemas import SERIES_COLUMNS

DEFAULT_UPSERT_MONTHS = ("2022-12", "2023-01", "2023-02")


def upsert_series_months(
    spark: SparkSession,
    stored_path: str,
    recomputed: DataFrame,
    months: Iterable[str | dt.date] = DEFAULT_UPSERT_MONTHS,
    population: DataFrame | None = None,
) -> DataFrame:
    """Merge ``recomputed`` series rows of ``months`` into the stored series by (cohort, date).

    Within those months a changed row is updated, a new row inserted and a
    stored row without a recomputed counterpart deleted; rows of other
    months keep their stored values. Only the years of those months are
    rewritten. Merging the same rows twice gives the same table as once.
    ``population`` is the one that the rates were made with; by default the one
    noted before. Returns the whole stored series after the merge.
    """
    chosen = sorted({parse_month(m) for m in months})
    if not chosen:
        return read_series_table(spark, stored_path)
    years = F.col("year").isin(sorted({m.year for m in chosen}))
    parts = series_table(stored_path).record(spark).where(years)
    if population is None:
        population = parts.groupBy("year").agg(F.max("population").alias("population"))
    stored = series_table(stored_path).read(spark).where(years & ~F.col("date").isin(chosen)).select(*SERIES_COLUMNS)
    fresh = recomputed.select(*SERIES_COLUMNS).where(F.col("date").isin(chosen))
    return replace_series(stored.unionByName(fresh), stored_path, parts, population)
