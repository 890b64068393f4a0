"""Shared inputs of the jobs: scanned lines, rollup, population, facts, series.

These build lazily on each other, so a job that needs the cohort series
runs one plan from the raw scan to its own output and Spark prunes every
column and row it does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxtrends.functions.periods import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from rxtrends.operators.cohorts import STANDARD_COHORTS, cohort_series
from rxtrends.operators.fact import build_fact
from rxtrends.operators.rollup import kept_lines, monthly_rollup
from rxtrends.sources.extracts import scan_raw_lines
from rxtrends.sources.population import population_from_release
from rxtrends.sources.tables import read_table

RAW_TABLE = "rx_lines"
POPULATION_TABLE = "pop_estimates"
CATALOGUE_TABLE = "extract_catalogue"

Month = str | dt.date | None


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw lines, every column as delivered."""
    return read_table(spark, tables_dir, RAW_TABLE)


def scanned_lines(
    spark: SparkSession,
    tables_dir: str,
    first: Month = DEFAULT_FIRST_MONTH,
    last: Month = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Raw lines of months in range, bound by name and typed, ``month`` first."""
    return scan_raw_lines(landed_lines(spark, tables_dir), first, last)


def analysis_lines(
    spark: SparkSession,
    tables_dir: str,
    first: Month = DEFAULT_FIRST_MONTH,
    last: Month = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Scanned lines of kept practices (not null, not ending in 998)."""
    return kept_lines(scanned_lines(spark, tables_dir, first, last))


def rollup_rows(
    spark: SparkSession,
    tables_dir: str,
    first: Month = DEFAULT_FIRST_MONTH,
    last: Month = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """The monthly rollup of the range, computed from the raw lines."""
    return monthly_rollup(scanned_lines(spark, tables_dir, first, last))


def population_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """England's population per year, assumed years appended."""
    return population_from_release(read_table(spark, tables_dir, POPULATION_TABLE))


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows: the rollup of the default range joined with population."""
    return build_fact(rollup_rows(spark, tables_dir), population_rows(spark, tables_dir))


def series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 cohort series: ``cohort``, ``date``, ``items``, ``ItemsPer1000``."""
    return cohort_series(fact_rows(spark, tables_dir), STANDARD_COHORTS)
