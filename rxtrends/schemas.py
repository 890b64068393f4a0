"""Fixed schemas of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract columns in use: (name in the extract, name downstream, type).
RAW_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("PRACTICE_CODE", "practice_code", T.StringType()),
    ("BNF_CODE", "bnf_code", T.StringType()),
    ("BNF_CHAPTER_PLUS_CODE", "bnf_chapter", T.StringType()),
    ("BNF_DESCRIPTION", "bnf_name", T.StringType()),
    ("ITEMS", "items", T.LongType()),
    ("NIC", "nic", T.DecimalType(18, 2)),
    ("ACTUAL_COST", "actual_cost", T.DecimalType(18, 5)),
    ("TOTAL_QUANTITY", "total_quantity", T.DoubleType()),
]

# Output columns of the raw scan, in order.
RAW_SCAN_COLUMNS = ["month"] + [out for _, out, _ in RAW_COLUMNS]

# The monthly rollup, in column order.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("bnf_code", T.StringType()),
        T.StructField("bnf_chapter", T.StringType()),
        T.StructField("bnf_chapter_code", T.StringType()),
        T.StructField("bnf_section_code", T.StringType()),
        T.StructField("bnf_subsection_code", T.StringType()),
        T.StructField("bnf_name", T.StringType()),
        T.StructField("items", T.LongType()),
        T.StructField("net_cost", T.DecimalType(28, 2)),
        T.StructField("actual_cost", T.DecimalType(28, 5)),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("month", T.DateType()),
    ]
)
ROLLUP_COLUMNS = ROLLUP_SCHEMA.fieldNames()

# Rollup rows are keyed by month and the three text columns exactly as given.
ROLLUP_KEYS = ["month", "bnf_code", "bnf_chapter", "bnf_name"]

# The fact table: the rollup plus year and population.
FACT_COLUMNS = ROLLUP_COLUMNS + ["year", "population"]

# A cohort series, one row per cohort and month.
SERIES_SCHEMA = T.StructType(
    [
        T.StructField("cohort", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("items", T.LongType()),
        T.StructField("ItemsPer1000", T.DoubleType()),
    ]
)
SERIES_COLUMNS = SERIES_SCHEMA.fieldNames()

# Population per year.
POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("population", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)
