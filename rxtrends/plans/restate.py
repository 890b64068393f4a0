"""Restating published rates after a new population release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.literals import literal_rows
from rxtrends.functions.materialize import materialize
from rxtrends.functions.rates import per_1000
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort, cohort_series
from rxtrends.operators.fact import build_fact
from rxtrends.plans.publish import replace_series, series_table

_YEARS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("old_population", T.LongType()),
        T.StructField("new_population", T.LongType()),
        T.StructField("listed", T.BooleanType()),
    ]
)


def changed_years(spark: SparkSession, series_path: str, population: DataFrame) -> DataFrame:
    """Years whose population differs from the one noted with the stored series; none differs from any number.

    ``year, old_population, new_population`` and ``listed``, whether the new
    release has the year at all.
    """
    used = series_table(series_path).record(spark).where("version is not null")
    used = used.groupBy("year").agg(F.max("population").alias("old_population"))
    new = population.select("year", F.col("population").alias("new_population"), F.lit(True).alias("listed"))
    both = used.join(new, "year", "full_outer").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return both.where(~F.col("old_population").eqNullSafe(F.col("new_population"))).select(*_YEARS.names)


def restate_rates(
    spark: SparkSession,
    rollup: DataFrame,
    series_path: str,
    population: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
) -> DataFrame:
    """Bring the stored series up to a new ``population`` and report each rate that changes.

    Only years whose population differs are made again from ``rollup`` and
    replaced, all in one step; files of other years stay. A year that the new
    release lacks loses its series, as it would in a run from scratch. One row
    per cohort and month of these years: ``cohort, date, items, old_population,
    new_population, old_rate, new_rate``. With the release that the series was
    made with there are no rows and nothing is written.
    """
    # At most one row per four-digit year.
    years = literal_rows(spark, [tuple(r) for r in changed_years(spark, series_path, population).collect()], _YEARS)
    affected = [r["year"] for r in years.collect()]
    lines = rollup.where(F.year("month").isin(affected))
    fact = build_fact(lines, years.withColumnRenamed("new_population", "population"))
    series = cohort_series(fact, cohorts).withColumn("year", F.year("date")).join(F.broadcast(years), "year")
    report = materialize(
        series.select(
            "cohort",
            "date",
            "items",
            "old_population",
            "new_population",
            per_1000("items", "old_population").alias("old_rate"),
            per_1000("items", "new_population").alias("new_rate"),
            "listed",
        )
    )
    if not report.isEmpty():
        ours = F.col("cohort").isin([c.cohort_id for c in cohorts]) & F.col("year").isin(affected)
        rows = report.where("listed").withColumnRenamed("new_rate", "ItemsPer1000")
        replace_series(rows, series_path, series_table(series_path).record(spark).where(ours), population)
    return report.drop("listed")
