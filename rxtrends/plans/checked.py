"""Loading landed lines past a check: good ones are rolled up, bad ones set apart with a reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxtrends.functions.periods import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, period_range
from rxtrends.operators.quality import passing, quarantined
from rxtrends.plans.backfill import RollupStore, month_reload
from rxtrends.plans.storage import PartTable

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("practice_code", T.StringType()),
        T.StructField("bnf_code", T.StringType()),
        T.StructField("items", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def quarantine_table(root: str) -> PartTable:
    """Lines set apart under ``root``, in a part for each batch in which they arrived."""
    return PartTable(f"{root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA, ("batch",))


def load_checked(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> tuple[DataFrame, DataFrame]:
    """Check all of ``landed``: store failing lines with their reason and the rollup of the others.

    Passing lines reach the rollup unchanged. A second run replaces both
    tables. Returns the rollup of ``RollupStore(root)`` and the quarantine.
    """
    quarantine = quarantine_table(root)
    quarantine.replace(quarantined(landed).selectExpr("*", "0L as batch"), spark.range(1).toDF("batch"))
    months = [r["month"] for r in period_range(spark, first, last).collect()]
    rollup = month_reload(spark, passing(landed), RollupStore(root), months)
    return rollup, quarantine.read(spark).drop("batch")
