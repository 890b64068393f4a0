"""Yearly population estimates, as published in a statistics release.

The release is a text table: a header naming the geography codes, a few
metadata rows, then one row per year whose first column (``CDID``) holds a
four-digit year. Values are text; an empty string means no value.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.literals import literal_rows

# Geography column used for rates: the population of England.
DEFAULT_GEOGRAPHY = "ENPOP"

# Assumed populations for years the release does not cover yet: an outside
# estimate of England's population, 56,550,138, for both 2022 and 2023.
DEFAULT_ASSUMED_POPULATION: Mapping[int, int] = {2022: 56550138, 2023: 56550138}

YEAR_PATTERN = r"^[0-9]{4}$"


def population_from_release(
    release: DataFrame,
    geography: str = DEFAULT_GEOGRAPHY,
    assumed: Mapping[int, int] | None = None,
    year_column: str = "CDID",
) -> DataFrame:
    """One row per year: ``year`` int, ``population`` bigint, ``source`` string.

    Rows whose ``year_column`` is exactly four digits are years; the rest
    are metadata and ignored. Identical repeated year rows count once; two
    different values for one year fail the job. Each ``assumed`` year that
    the release lacks is appended with source ``'assumed'``; a year in the
    release always keeps its own value, so nothing is doubled.

    The result has at most one row per four-digit year (under 10,000 rows),
    which is what makes it safe to broadcast.
    """
    if assumed is None:
        assumed = DEFAULT_ASSUMED_POPULATION
    if geography not in release.columns:
        raise ValueError(f"population release has no column {geography}")
    value = F.col(f"`{geography}`")
    if isinstance(release.schema[geography].dataType, T.StringType):
        text = F.nullif(F.trim(value), F.lit(""))
        unreadable = F.raise_error(F.concat(F.lit("population not a whole number: "), text)).cast("bigint")
        value = F.when(text.isNotNull(), F.coalesce(text.try_cast("bigint"), unreadable))
    else:
        value = value.cast("bigint")
    from_file = release.where(F.col(year_column).rlike(YEAR_PATTERN)).select(
        F.col(year_column).cast("int").alias("year"),
        value.alias("population"),
        F.lit(True).alias("_file"),
    )
    extra = literal_rows(
        release.sparkSession,
        [(int(y), int(p), False) for y, p in sorted(assumed.items())],
        _CANDIDATE_SCHEMA,
    )
    # One aggregation per year: file rows win over assumed ones, identical
    # file rows count once, and different file values fail the job.
    file_pop = F.when(F.col("_file"), F.col("population"))
    # The release is a fixed-size text table (one row per year, under 10,000
    # rows), so it is gathered into one partition and aggregated there,
    # without a shuffle.
    per_year = from_file.unionByName(extra).coalesce(1).groupBy("year").agg(
        F.count(F.when(F.col("_file"), F.lit(1))).alias("_n"),
        F.count(file_pop).alias("_n_values"),
        F.min(file_pop).alias("_lo"),
        F.max(file_pop).alias("_hi"),
        F.max(F.when(~F.col("_file"), F.col("population"))).alias("_assumed"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_n_values") > 0) & (F.col("_n_values") < F.col("_n"))
    )
    message = F.concat(
        F.lit("population release has different values for year "), F.col("year").cast("string")
    )
    in_file = F.col("_n") > 0
    population = F.when(
        in_file, F.when(conflict, F.raise_error(message)).otherwise(F.col("_lo"))
    ).otherwise(F.col("_assumed"))
    return per_year.select(
        "year",
        population.cast("bigint").alias("population"),
        F.when(in_file, F.lit("file")).otherwise(F.lit("assumed")).alias("source"),
    )


_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("population", T.LongType()),
        T.StructField("_file", T.BooleanType()),
    ]
)


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a release CSV as text rows keyed by its own header.

    The header is the line whose first value is ``CDID``; it names the
    columns, and every line is read against those names as text (short
    lines such as a title get nulls). Title and metadata lines stay as rows
    and are later ignored by :func:`population_from_release`, which keeps
    only year rows. Only the one header line reaches the driver.
    """
    first = F.split(F.col("value"), ",").getItem(0)
    header = (
        spark.read.text(path)
        .where(F.regexp_replace(first, '"', "") == "CDID")
        .limit(1)
        .collect()
    )
    if not header:
        raise ValueError(f"no CDID header line in {path}")
    names = next(csv.reader([header[0]["value"]]))
    schema = T.StructType([T.StructField(n or f"_c{i}", T.StringType()) for i, n in enumerate(names)])
    raw = spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE").csv(path)
    return raw.where(F.col("CDID").isNull() | (F.col("CDID") != "CDID"))
