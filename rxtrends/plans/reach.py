"""How many practices prescribed a chemical over any span of months, from stored monthly summaries.

A distinct count cannot be added up from monthly counts. Each month stores a
sketch of its practices per chemical instead, and the sketches of a span merge
into its answer, without going back to the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.literals import literal_rows
from rxtrends.functions.periods import parse_month
from rxtrends.operators.products import chemical_code
from rxtrends.plans.storage import PartTable

# Sketches of at most 16 KB, with a standard error of 0.8 %; up to some hundreds of practices they are exact or nearly so.
SKETCH_BITS = 14

_SUMMARIES = T.StructType(
    [
        T.StructField("chemical_code", T.StringType()),
        T.StructField("practices", T.BinaryType()),
        T.StructField("month", T.DateType()),
    ]
)
_SPANS = T.StructType([T.StructField("first_month", T.DateType()), T.StructField("last_month", T.DateType())])


def reach_table(path: str) -> PartTable:
    """Stored sketches of the practices that prescribed each chemical, a part for each month."""
    return PartTable(path.rstrip("/"), _SUMMARIES, ("month",))


def store_reach(kept: DataFrame, path: str, months: DataFrame) -> None:
    """Replace the summaries of ``months`` (``month``) by those of the scanned lines ``kept``; others stay."""
    lines = kept.join(F.broadcast(months.select("month")), "month", "left_semi")
    sketches = lines.groupBy("month", chemical_code().alias("chemical_code")).agg(
        F.hll_sketch_agg("practice_code", SKETCH_BITS).alias("practices")
    )
    reach_table(path).replace(sketches, months.select("month"), sort_by=["chemical_code"])


def practice_reach(spark: SparkSession, path: str, spans: Iterable[tuple[str | dt.date, str | dt.date]]) -> DataFrame:
    """Estimated number of practices per chemical and span: ``chemical_code, first_month, last_month, practices``.

    ``spans`` are pairs of a first and a last month, both included. A chemical
    without lines in a span has no row for it.
    """
    rows = sorted({(parse_month(first), parse_month(last)) for first, last in spans})
    wanted = literal_rows(spark, rows, _SPANS).where("first_month <= last_month")
    by_month = wanted.select("*", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")).alias("month"))
    merged = reach_table(path).read(spark).join(by_month, "month")
    return merged.groupBy("chemical_code", "first_month", "last_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("practices")).cast("double").alias("practices")
    )
