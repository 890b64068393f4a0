"""The scheduled refresh: backfill, fact table, series, CSVs and chart data, in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxtrends.functions.periods import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from rxtrends.operators.cohorts import STANDARD_COHORTS, cohort_series
from rxtrends.operators.seasonal import chart_feed
from rxtrends.plans import backfill, publish


def refresh(
    spark: SparkSession,
    landed: DataFrame,
    catalogue: DataFrame,
    population: DataFrame,
    root: str,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Bring every output under ``root`` up to date and return the series table.

    Only months not yet recorded are rolled up; the fact table is then
    rebuilt from the stored rollup and published, and the series table,
    series CSVs (``<root>/csv``) and chart data (``<root>/charts``) are
    rewritten from it. A rerun with no new lines writes the same values; a
    new month's lines change only that month's rollup, and every output
    equals a run from scratch.
    """
    store = backfill.RollupStore(root)
    rollup = backfill.incremental_backfill(spark, landed, catalogue, store, first, last)
    base = root.rstrip("/")
    fact = publish.publish_fact(spark, rollup, population, base)
    series = publish.write_series(
        spark, cohort_series(fact, STANDARD_COHORTS), f"{base}/series", population=population
    )
    publish.export_series_csv(series, f"{base}/csv")
    publish.write_chart_data(chart_feed(series), f"{base}/charts")
    return series
