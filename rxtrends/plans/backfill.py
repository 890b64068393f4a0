"""Incremental monthly rollup: load only months not yet recorded as done.

The rollup is a table of months under ``<root>/rollup``. Its record is the load
record: a month is done once it is listed there, which happens in the same step
in which its rows begin to count. A load that stopped halfway is redone, and
redoing one never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.codes import practice_kept
from rxtrends.functions.periods import (
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    file_name_range,
    month_from_file_name,
    parse_month,
    period_range,
)
from rxtrends.functions.literals import literal_rows
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.plans.storage import PartTable
from rxtrends.schemas import ROLLUP_SCHEMA
from rxtrends.sources.catalogue import resolve_months
from rxtrends.sources.extracts import SOURCE_FILE_COLUMN, extract_files, read_raw_csv, scan_raw_lines

#: What the load record says about a month: where it came from, how it was loaded, the
#: landing time of its last line then, and the streamed batch that changed it.
LOAD_NOTES = (
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("landed_to", T.TimestampNTZType()),
    T.StructField("batch", T.LongType()),
)
_LOADS = T.StructType(
    [T.StructField("month", T.DateType()), *(T.StructField(c, T.StringType()) for c in ("url", "kind", "landed_to"))]
)


@dataclass(frozen=True)
class RollupStore:
    """Location of a stored monthly rollup and its load record."""

    root: str

    @property
    def table(self) -> PartTable:
        return PartTable(f"{self.root.rstrip('/')}/rollup", ROLLUP_SCHEMA, ("month",), LOAD_NOTES)

    def rollup(self, spark: SparkSession) -> DataFrame:
        """Every stored rollup row; empty before the first load."""
        return self.table.read(spark)

    def recorded(self, spark: SparkSession) -> DataFrame:
        """Months recorded as done (``month``), once each."""
        return self.table.record(spark).select("month")

    def load(self, rollup: DataFrame, loads: Iterable[tuple]) -> None:
        """Replace months by their rows in ``rollup`` and record them as done.

        ``loads`` has a month, its source, the kind of load and the landing time
        of its last line for each; a month without rows ends up empty.
        """
        rows = [(m, url, kind, landed and landed.isoformat()) for m, url, kind, landed in loads]
        self.table.replace(rollup, literal_rows(rollup.sparkSession, rows, _LOADS), sort_by=["bnf_code"])


def pending_periods(
    spark: SparkSession,
    store: RollupStore,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Months of the range with no completed load recorded: ``month``, ``file_name``."""
    return period_range(spark, first, last).join(store.recorded(spark), "month", "left_anti")


def _roll_up_months(landed: DataFrame, months: list[dt.date]) -> DataFrame:
    """Rollup rows of exactly ``months`` from landed lines.

    The filter is on the file name column, which Parquet scans evaluate, so
    only the requested months' lines are read.
    """
    names = [f"EPD_{m.year:04d}{m.month:02d}" for m in months]
    lines = scan_raw_lines(landed.where(F.col(SOURCE_FILE_COLUMN).isin(names)))
    return monthly_rollup(lines)


def _last_landings(landed: DataFrame, months: Iterable[dt.date]) -> dict[dt.date, dt.datetime | None]:
    """When the last line of each of ``months`` that has any landed; null if the lines do not say."""
    names = [f"EPD_{m.year:04d}{m.month:02d}" for m in months]
    time = F.col("landed_at").cast("timestamp_ntz") if "landed_at" in landed.columns else F.lit(None).cast("timestamp_ntz")
    lines = landed.where(F.col(SOURCE_FILE_COLUMN).isin(names))
    found = lines.groupBy(month_from_file_name(F.col(SOURCE_FILE_COLUMN)).alias("month")).agg(F.max(time).alias("last"))
    return {r["month"]: r["last"] for r in found.collect()}


def incremental_backfill(
    spark: SparkSession,
    landed: DataFrame,
    catalogue: DataFrame,
    store: RollupStore,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Roll up every month of the range not yet recorded; return the whole stored rollup.

    Each pending month must resolve to exactly one catalogue entry, else the
    job fails before writing anything. Pending months whose extract has
    landed are rolled up and recorded as done in one job; a month without
    landed lines stays pending. A rerun with nothing new writes nothing.
    """
    pending = pending_periods(spark, store, first, last)
    # One row per pending month (bounded by the range), checked here so the
    # job fails before anything is written.
    resolved = resolve_months(spark, catalogue, months=pending, fail=False).collect()
    bad = sorted(f"{r['file_name']}={r['n_entries']}" for r in resolved if r["n_entries"] != 1)
    if bad:
        raise ValueError("months without exactly one catalogue entry: " + ", ".join(bad))
    if resolved:
        # Only months whose extract has landed are loaded and recorded; a
        # listed month without lines yet stays pending for a later run. A
        # month whose lines are all excluded is loaded, with no rows.
        arrived = _last_landings(landed, [r["month"] for r in resolved])
        if arrived:
            loads = [(r["month"], r["url"], "backfill", arrived[r["month"]]) for r in resolved if r["month"] in arrived]
            store.load(_roll_up_months(landed, sorted(arrived)), loads)
    return store.rollup(spark)


def month_reload(
    spark: SparkSession,
    landed: DataFrame,
    store: RollupStore,
    months: Iterable[str | dt.date] = ("2022-12", "2023-01", "2023-02"),
) -> DataFrame:
    """Recompute the given months from all landed lines and replace their rows.

    A month whose lines are now all dropped ends with no rows. Other months
    are untouched. The months are recorded as done with it. Returns the whole
    stored rollup.
    """
    chosen = sorted({parse_month(m) for m in months})
    if not chosen:
        return store.rollup(spark)
    arrived = _last_landings(landed, chosen)
    store.load(_roll_up_months(landed, chosen), [(m, None, "reload", arrived.get(m)) for m in chosen])
    return store.rollup(spark)


_STALE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("is_new", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("lines_before", "items_before", "lines_after", "items_after")),
    ]
)


def stale_months(
    landed: DataFrame,
    store: RollupStore,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Months with lines that the stored rollup lacks, because they landed after it was made.

    ``is_new`` marks months never loaded. Lines and items (null as none) are
    counted up to the month's last load and over all that have landed; only
    lines of kept practices count. One pass over the lines: each task adds up
    its own before anything is shuffled.
    """
    lines = landed.where(file_name_range(SOURCE_FILE_COLUMN, first, last) & practice_kept("PRACTICE_CODE")).select(
        month_from_file_name(F.col(SOURCE_FILE_COLUMN)).alias("month"),
        F.col("ITEMS").cast("long").alias("items"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    loads = store.table.record(landed.sparkSession).select("month", "landed_to", F.lit(True).alias("loaded"))
    # A load that does not know when its lines landed is taken to have had them all.
    known = F.coalesce(F.col("loaded") & F.coalesce(F.col("landed_at") <= F.col("landed_to"), F.lit(True)), F.lit(False))
    lines = lines.where("month is not null").join(loads, "month", "left").withColumn("known", known)
    counted = lines.groupBy("month").agg(
        F.bool_and(F.col("loaded").isNull()).alias("is_new"),
        F.count_if("known").alias("lines_before"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("items"))), F.lit(0)).alias("items_before"),
        F.count("*").alias("lines_after"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items_after"),
    )
    return counted.where("lines_after > lines_before").select(*_STALE_SCHEMA.names)


def refresh_stale_months(
    spark: SparkSession,
    landed: DataFrame,
    store: RollupStore,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Reload the :func:`stale_months`, and no others, and return what was found stale.

    The months take effect together; after a stop before that, the next run
    finds them again. Without new lines nothing is written.
    """
    found = [tuple(r) for r in stale_months(landed, store, first, last).collect()]  # a row per month
    if found:
        month_reload(spark, landed, store, [row[0] for row in found])
    return literal_rows(spark, found, _STALE_SCHEMA)


def csv_backfill(
    spark: SparkSession,
    folder: str,
    store: RollupStore,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
    reload: Iterable[str | dt.date] = (),
) -> DataFrame:
    """Roll up the monthly CSV files of ``folder`` not yet recorded; return the whole stored rollup.

    Only the files of pending months are opened, so a run after one month was
    added reads that month alone and a run with nothing new writes nothing.
    Months in ``reload`` are read again and their rows replaced, recorded or
    not; one without a file is an error. A month is recorded after its rows are
    written.
    """
    files = extract_files(spark, folder)
    again = {parse_month(m) for m in reload}
    missing = sorted(again - set(files))
    if missing:
        raise ValueError("no extract file to reload for " + ", ".join(f"{m:%Y-%m}" for m in missing))
    done = {r["month"] for r in store.recorded(spark).collect()}
    lo, hi = parse_month(first), parse_month(last)
    fresh = {m for m in files if lo <= m <= hi} - done - again
    months = sorted(fresh | again)
    if months:
        lines = read_raw_csv(spark, [files[m] for m in months])
        loads = [(m, files[m], "reload" if m in again else "backfill", None) for m in months]
        store.load(monthly_rollup(lines), loads)
    return store.rollup(spark)
