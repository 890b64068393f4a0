"""Data-quality views over landed raw lines, and validation with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.periods import month_from_file_name

# Reasons a raw line is set apart, in the order they are tested.
QUARANTINE_REASONS = ("bad_file_name", "month_mismatch", "null_practice", "bad_code", "null_items")

# Length of a full product code.
CODE_LENGTH = 15


def quarantine_reason(
    source_file: str = "source_file",
    year_month: str = "YEAR_MONTH",
    practice: str = "PRACTICE_CODE",
    code: str = "BNF_CODE",
    items: str = "ITEMS",
) -> Column:
    """The first failing check of a raw line, or null when it passes.

    ``bad_file_name``: the file is not ``EPD_`` plus a real year and month;
    ``month_mismatch``: ``YEAR_MONTH`` is set and differs from the file's;
    ``null_practice``; ``bad_code``: the code is not 15 characters;
    ``null_items``. Codes ending in 998, lower-case codes and a null
    ``YEAR_MONTH`` pass.
    """
    month = month_from_file_name(F.col(source_file))
    file_ym = F.year(month) * 100 + F.month(month)
    return (
        F.when(month.isNull(), F.lit("bad_file_name"))
        .when(F.col(year_month).isNotNull() & (F.col(year_month) != file_ym), F.lit("month_mismatch"))
        .when(F.col(practice).isNull(), F.lit("null_practice"))
        .when(F.coalesce(F.length(F.col(code)) != CODE_LENGTH, F.lit(True)), F.lit("bad_code"))
        .when(F.col(items).isNull(), F.lit("null_items"))
    )


def with_quarantine_reason(landed: DataFrame) -> DataFrame:
    """Landed lines with a ``reason`` column (null for passing lines)."""
    return landed.withColumn("reason", quarantine_reason())


def quarantined(landed: DataFrame) -> DataFrame:
    """Failing lines, each time they occur: file, practice, code, items, reason."""
    return (
        with_quarantine_reason(landed)
        .where(F.col("reason").isNotNull())
        .select(
            "source_file",
            F.col("PRACTICE_CODE").alias("practice_code"),
            F.col("BNF_CODE").alias("bnf_code"),
            F.col("ITEMS").alias("items"),
            "reason",
        )
    )


def passing(landed: DataFrame) -> DataFrame:
    """Lines that pass every check, unchanged."""
    return with_quarantine_reason(landed).where(F.col("reason").isNull()).drop("reason")


def duplicate_lines(landed: DataFrame) -> DataFrame:
    """Groups of lines identical in every column (nulls equal), with ``copies`` >= 2."""
    cols = landed.columns
    return (
        landed.groupBy(*[F.col(f"`{c}`") for c in cols])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def raw_quality_report(landed: DataFrame) -> DataFrame:
    """Per extract file: line count and counts of each kind of dirt.

    Repeated lines are counted by grouping on every column (partial
    aggregation keeps this a single shuffle) rather than comparing pairs.
    """
    desc = F.col("BNF_DESCRIPTION")
    untidy = desc.isNotNull() & (
        desc.startswith(" ") | desc.endswith(" ") | desc.contains("  ")
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    cols = landed.columns
    groups = landed.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    weighted = groups.select(
        "source_file",
        F.col("_copies"),
        (F.col("PRACTICE_CODE").isNull()).alias("_np"),
        (F.col("BNF_DESCRIPTION").isNull()).alias("_nd"),
        (F.col("BNF_CHAPTER_PLUS_CODE").isNull()).alias("_nc"),
        (F.col("ITEMS").isNull()).alias("_ni"),
        (F.col("TOTAL_QUANTITY").isNull()).alias("_nq"),
        (F.col("YEAR_MONTH").isNull()).alias("_ny"),
        F.coalesce(F.col("BNF_CODE") != F.upper("BNF_CODE"), F.lit(False)).alias("_lc"),
        untidy.alias("_ud"),
    )

    def w(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("_copies"))), F.lit(0)).cast("bigint")

    return weighted.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("lines"),
        w("_np").alias("null_practice"),
        w("_nd").alias("null_description"),
        w("_nc").alias("null_chapter"),
        w("_ni").alias("null_items"),
        w("_nq").alias("null_total_quantity"),
        w("_ny").alias("null_year_month"),
        w("_lc").alias("lower_codes"),
        w("_ud").alias("untidy_descriptions"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    )


def late_lines(landed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per extract file: first and last landing, and lines landing after the grace period.

    Lines are first counted per (file, landing time): deliveries arrive in
    batches, so this partial aggregation shrinks the data by orders of
    magnitude before anything is joined, and no file's lines ever meet in
    one task. The per-file first landing is then joined back onto those
    counts, both sides small.
    """
    arrivals = landed.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ITEMS").alias("_items")
    )
    per_file = arrivals.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )
    cutoff = F.col("first_landed") + F.make_dt_interval(F.lit(grace_days))
    late = F.col("landed_at") > cutoff
    joined = arrivals.join(per_file, "source_file")
    agg = joined.groupBy("source_file", "first_landed", "last_landed").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("_items"))), F.lit(0)).cast("bigint").alias("late_items"),
    )
    # Whole days between first and last landing, on the timestamps as
    # written (no time zone, so no daylight-saving hour can shift a day).
    micros = F.timestamp_diff("MICROSECOND", F.col("first_landed"), F.col("last_landed"))
    delay = F.floor(micros / F.lit(86400 * 1000000)).cast("int")
    return agg.select(
        "source_file",
        "first_landed",
        "last_landed",
        "lines",
        "late_lines",
        "late_items",
        delay.alias("max_delay_days"),
    )


def extract_inventory(landed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Months listed in the catalogue or landed, with counts and a status.

    ``status``: 'ok' (one listing, lines landed), 'unlisted', 'ambiguous'
    (several listings) or 'not_landed', tested in that order.
    """
    listed = (
        catalogue.select(month_from_file_name(F.col("name")).alias("month"), "last_modified")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("catalogue_entries"),
            F.max("last_modified").alias("catalogue_modified"),
        )
    )
    arrived = (
        landed.select(month_from_file_name(F.col("source_file")).alias("month"), "landed_at")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed"))
    )
    both = listed.join(arrived, "month", "full_outer")
    entries = F.coalesce(F.col("catalogue_entries"), F.lit(0)).cast("bigint")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when((entries == 1) & (lines > 0), F.lit("ok"))
        .when(entries == 0, F.lit("unlisted"))
        .when(entries > 1, F.lit("ambiguous"))
        .when(lines == 0, F.lit("not_landed"))
    )
    return both.select(
        "month",
        F.concat(F.lit("EPD_"), F.date_format("month", "yyyyMM")).alias("file_name"),
        entries.alias("catalogue_entries"),
        "catalogue_modified",
        lines.alias("lines"),
        "first_landed",
        status.alias("status"),
    )
