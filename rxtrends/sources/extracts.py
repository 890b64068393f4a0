"""Raw prescribing extracts: one line per practice, product and month.

Columns are always bound by name with a fixed schema, never by position,
and codes stay text so leading zeros survive. The month of a line comes
from the name of the file it was delivered in (``EPD_yyyyMM``).
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.files import file_system, hadoop_path
from rxtrends.functions.periods import file_name_range, month_from_file_name, parse_month
from rxtrends.schemas import RAW_COLUMNS, RAW_SCAN_COLUMNS

# Column of a landed table that names the extract file of each line.
SOURCE_FILE_COLUMN = "source_file"


def _compatible(actual: T.DataType, target: T.DataType) -> bool:
    if actual == target:
        return True
    if isinstance(target, T.LongType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if isinstance(target, T.DoubleType):
        return isinstance(
            actual, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        )
    if isinstance(target, T.DecimalType) and isinstance(actual, T.DecimalType):
        return (
            actual.scale <= target.scale
            and actual.precision - actual.scale <= target.precision - target.scale
        )
    if isinstance(target, T.DecimalType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    return False


def _typed(column: Column, name: str, actual: T.DataType, target: T.DataType) -> Column:
    """``column`` as ``target``; a value that cannot take the type fails the job."""
    if _compatible(actual, target):
        return column.cast(target)
    if isinstance(actual, T.StringType):
        converted = column.try_cast(target)
        message = F.concat(
            F.lit(f"raw column {name} has a value that is not {target.simpleString()}: "),
            column,
        )
        return F.when(column.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(
            converted
        )
    raise TypeError(
        f"raw column {name} has type {actual.simpleString()}, "
        f"which cannot be read as {target.simpleString()}"
    )


def bind_raw_columns(raw: DataFrame, month: Column) -> DataFrame:
    """Select the raw columns in use by name, typed, with ``month`` first.

    Raises ``ValueError`` when a required column is missing and
    ``TypeError`` when its type cannot be read as the fixed one; a text value
    that does not parse fails the job when it is reached.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    missing = [name for name, _, _ in RAW_COLUMNS if name not in fields]
    if missing:
        raise ValueError(f"raw extract is missing required columns: {', '.join(missing)}")
    cols = [month.alias("month")]
    for name, out, target in RAW_COLUMNS:
        cols.append(_typed(F.col(f"`{name}`"), name, fields[name], target).alias(out))
    return raw.select(*cols)


def month_filter(
    first: str | dt.date | None, last: str | dt.date | None, column: str = "month"
) -> Column:
    """True for a non-null month inside ``[first, last]`` (either bound optional)."""
    cond = F.col(column).isNotNull()
    if first is not None:
        cond = cond & (F.col(column) >= F.lit(parse_month(first)))
    if last is not None:
        cond = cond & (F.col(column) <= F.lit(parse_month(last)))
    return cond


def scan_raw_lines(
    landed: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Raw lines of a landed table whose ``source_file`` names a month in range.

    Returns ``month`` plus the eight columns in use, renamed and typed;
    repeated lines are kept and nothing else is filtered. Without bounds,
    every line with a valid month is returned.
    """
    if SOURCE_FILE_COLUMN not in landed.columns:
        raise ValueError(f"landed lines need a {SOURCE_FILE_COLUMN} column")
    # File names have fixed width, so for a valid name the text range is the
    # month range: the exact test only has to check that the name is valid,
    # and the text range is evaluated by the Parquet scan.
    month = month_from_file_name(F.col(SOURCE_FILE_COLUMN))
    in_range = landed.where(file_name_range(SOURCE_FILE_COLUMN, first, last) & month.isNotNull())
    return bind_raw_columns(in_range, month).select(*RAW_SCAN_COLUMNS)


# How extract files are written: doubled quotes inside quoted values, which may hold
# line breaks. Only an unquoted empty value is null; the null text is one no file holds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def extract_month(path: str) -> dt.date:
    """The month an extract file is named after; ``ValueError`` when its name gives none."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    found = re.fullmatch(r"EPD_([0-9]{4})(0[1-9]|1[0-2])(\.csv)?", name)
    if not found or found[1] == "0000":
        raise ValueError(f"extract file name gives no month: {name!r}")
    return dt.date(int(found[1]), int(found[2]), 1)


def extract_files(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """The monthly extract files of ``folder`` by month.

    Hidden files and markers (names starting with ``.`` or ``_``) are skipped.
    ``ValueError`` when another name gives no month or two files name one.
    """
    files: dict[dt.date, str] = {}
    for status in file_system(spark, folder).listStatus(hadoop_path(spark, folder)):
        path = status.getPath().toString()
        if path.rsplit("/", 1)[-1].startswith((".", "_")):
            continue
        month = extract_month(path)
        if month in files:
            raise ValueError(f"two extract files for {month:%Y-%m}: {files[month]} and {path}")
        files[month] = path
    return files


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a file; nothing else of it is read."""
    java = spark.sparkContext._jvm.java.io
    stream = file_system(spark, path).open(hadoop_path(spark, path))
    try:
        line = java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def files_with_inner_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """Which CSV files have a line break inside a quoted value.

    The first such value leaves a line with an odd number of quotes. Lines are
    checked in parallel, wherever a file is split.
    """
    if not paths:
        return set()
    lines = spark.read.text(paths)
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    found = lines.where(odd).select(F.col("_metadata.file_path").alias("path")).distinct()
    names = {r["path"].rsplit("/", 1)[-1] for r in found.collect()}
    return {path for path in paths if path.rsplit("/", 1)[-1] in names}


def _larger_than_a_split(spark: SparkSession, path: str) -> bool:
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return file_system(spark, path).getFileStatus(hadoop_path(spark, path)).getLen() > split


def read_raw_csv(
    spark: SparkSession,
    paths: list[str],
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Read monthly extract CSV files (header line, named ``EPD_yyyyMM``, with or without ``.csv``).

    Every value is read as text and then cast, so codes keep their leading
    zeros; an unreadable number fails the job. Files are grouped by header
    layout and each group is bound by name, so a month whose columns come in
    another order is still read correctly. The month comes from each file's
    name, and a name that gives none is an error.

    A file whose values hold line breaks is read by one task, as a stream. Others
    are read by many: a first pass over files larger than one task's share finds
    out which they are. Months are read side by side.
    """
    if not paths:
        raise ValueError("no extract files given")
    large = [path for path in paths if _larger_than_a_split(spark, path)]
    splittable = set(large) - files_with_inner_breaks(spark, large)
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for path in paths:
        extract_month(path)
        layouts[_header(spark, path), path not in splittable].append(path)
    frames = []
    for (header, whole), files in layouts.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        raw = spark.read.options(**CSV_OPTIONS, multiLine=whole).schema(schema).csv(files)
        name = F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", "")
        raw = raw.select("*", name.alias("_file_name"))
        frames.append(bind_raw_columns(raw, month_from_file_name(F.col("_file_name"))))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.where(month_filter(first, last)).select(*RAW_SCAN_COLUMNS)
