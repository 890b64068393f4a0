"""Readers for tables this library writes: the monthly rollup and series CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.schemas import ROLLUP_COLUMNS, ROLLUP_SCHEMA


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every stored monthly rollup under ``root`` as one table.

    Rows are stored in one folder per month (``month=yyyy-MM-dd``); the month
    is recovered from that layout and rows are stacked without removing
    duplicates. The schema is fixed, so codes stay text whatever the files
    look like.
    """
    data_fields = [f for f in ROLLUP_SCHEMA.fields if f.name != "month"]
    schema = T.StructType(data_fields + [T.StructField("month", T.DateType())])
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(root)
        .select(*ROLLUP_COLUMNS)
    )


# Series CSV layout: an unnamed leading index, then date, items, rate.
SERIES_CSV_WITH_INDEX = T.StructType(
    [
        T.StructField("_idx", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("items", T.StringType()),
        T.StructField("ItemsPer1000", T.StringType()),
    ]
)


def read_series_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read exported cohort series CSVs under ``root``: one folder per cohort.

    Files may carry the leading index column or not; the header decides,
    per file. ``cohort`` comes from the ``cohort=<id>`` folder, or else from
    the file name without its extension. ``items`` accepts ``5`` or ``5.0``.
    Returns ``cohort``, ``date``, ``items``, ``ItemsPer1000``.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(root)
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
    ).where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
    cohort_dir = F.regexp_extract("path", r"/cohort=([^/]+)/[^/]*$", 1)
    cohort_file = F.regexp_extract("file_name", r"^(.*?)(\.csv)?$", 1)
    cohort = F.when(cohort_dir != "", F.url_decode(cohort_dir)).otherwise(cohort_file)
    fields = F.split(F.col("value"), ",", -1)
    n = F.size(fields)
    # Data lines start with an index (4 fields) or with the date (3 fields).
    date_text = F.when(n == 4, fields[1]).otherwise(fields[0])
    items_text = F.when(n == 4, fields[2]).otherwise(fields[1])
    rate_text = F.when(n == 4, fields[3]).otherwise(fields[2])
    parsed = lines.select(
        cohort.alias("cohort"),
        F.try_to_date(date_text, "yyyy-MM-dd").alias("date"),
        items_text.alias("_items"),
        rate_text.alias("_rate"),
        date_text.alias("_date_text"),
    )
    data = parsed.where(F.col("_date_text") != "date")
    items_num = F.nullif(F.col("_items"), F.lit("")).try_cast("double")
    items = F.when(
        F.col("_items") != "",
        F.when(
            items_num.isNull() | (items_num != F.floor(items_num)),
            F.raise_error(F.concat(F.lit("series items not a whole number: "), F.col("_items"))),
        ).otherwise(items_num.cast("bigint")),
    )
    rate_text = F.nullif(F.col("_rate"), F.lit(""))
    bad_rate = F.raise_error(F.concat(F.lit("series rate not a number: "), rate_text)).cast("double")
    rate = F.when(rate_text.isNotNull(), F.coalesce(rate_text.try_cast("double"), bad_rate))
    bad_date = F.raise_error(F.concat(F.lit("series date not yyyy-MM-dd: "), F.col("_date_text")))
    return data.select(
        "cohort",
        F.when(F.col("date").isNull(), bad_date).otherwise(F.col("date")).cast("date").alias("date"),
        items.cast("bigint").alias("items"),
        rate.alias("ItemsPer1000"),
    )
