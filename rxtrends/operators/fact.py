"""The fact table: the monthly rollup joined with yearly population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.schemas import FACT_COLUMNS


def build_fact(rollup: DataFrame, population: DataFrame) -> DataFrame:
    """Inner join of rollup rows to population on the year of their month.

    A rollup row whose year has no population is dropped. The population
    table has at most one row per four-digit year, a fixed bound whatever
    the size of the rollup, so it is broadcast and the rollup is never
    shuffled for this join.
    """
    pop = population.select("year", "population")
    return (
        rollup.withColumn("year", F.year("month"))
        .join(F.broadcast(pop), "year", "inner")
        .select(*FACT_COLUMNS)
    )
