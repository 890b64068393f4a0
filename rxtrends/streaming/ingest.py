"""Streaming ingest of extract lines: rollup, cohort series and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.periods import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from rxtrends.operators.cohorts import STANDARD_COHORTS, cohort_series
from rxtrends.operators.fact import build_fact
from rxtrends.operators.quality import passing, quarantined
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.plans.backfill import RollupStore
from rxtrends.plans.checked import quarantine_table
from rxtrends.plans.publish import read_series_table
from rxtrends.plans.upsert import upsert_series_months
from rxtrends.schemas import ROLLUP_COLUMNS, ROLLUP_KEYS, ROLLUP_SCHEMA
from rxtrends.sources.extracts import scan_raw_lines

# Columns of a landed extract line, as delivered.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("YEAR_MONTH", T.IntegerType()),
        T.StructField("ICB_CODE", T.StringType()),
        T.StructField("PRACTICE_NAME", T.StringType()),
        T.StructField("PRACTICE_CODE", T.StringType()),
        T.StructField("BNF_CHEMICAL_SUBSTANCE", T.StringType()),
        T.StructField("CHEMICAL_SUBSTANCE_BNF_DESCR", T.StringType()),
        T.StructField("BNF_CODE", T.StringType()),
        T.StructField("BNF_DESCRIPTION", T.StringType()),
        T.StructField("BNF_CHAPTER_PLUS_CODE", T.StringType()),
        T.StructField("QUANTITY", T.DoubleType()),
        T.StructField("ITEMS", T.LongType()),
        T.StructField("TOTAL_QUANTITY", T.DoubleType()),
        T.StructField("ADQUSAGE", T.DoubleType()),
        T.StructField("NIC", T.DecimalType(18, 2)),
        T.StructField("ACTUAL_COST", T.DecimalType(18, 5)),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


def landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines arriving as Parquet files in ``landing_dir``, oldest files first.

    By default each micro-batch takes every file landed since the last one,
    which keeps the per-batch merge cost low when a backlog arrives;
    ``max_files_per_trigger`` caps a batch instead.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def rollup_updates(
    lines: DataFrame,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Streaming rollup with the batch rules; no watermark, so late lines revise their month.

    The state holds one row per rollup key, the size of the rollup itself.
    """
    return monthly_rollup(scan_raw_lines(lines, first, last))


def merge_rollup_updates(spark: SparkSession, updates: DataFrame, store: RollupStore) -> list:
    """Merge changed rollup rows (full totals) into the stored rollup, month by month.

    Stored rows of the touched months whose key was not updated are kept,
    updated keys take the new totals, and only those months are replaced.
    Returns the touched months.
    """
    changed = updates.select(*ROLLUP_COLUMNS)
    months = _months_of(changed)
    if not months:
        return months
    touched = store.rollup(spark).where(F.col("month").isin(months))
    s, u = touched.alias("s"), changed.select(*ROLLUP_KEYS).alias("u")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"u.{k}")) for k in ROLLUP_KEYS]
    kept = s.join(u, cond, "left_anti").select(*ROLLUP_COLUMNS)
    store.load(kept.unionByName(changed), [(m, None, "stream", None) for m in months])
    return months


def _months_of(df: DataFrame) -> list[dt.date]:
    return [r[0] for r in df.select("month").distinct().collect()]


def _persisted(batch: DataFrame) -> DataFrame:
    # A micro-batch is read more than once by the sink; persisting it keeps
    # the stateful aggregation from running again for each read.
    return batch.persist(StorageLevel.MEMORY_AND_DISK)


def _run(query_builder, checkpoint_location: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_rollup_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not yet processed and return the stored rollup.

    Progress and aggregation state live in ``<root>/_stream_rollup``; the
    rollup is that of ``RollupStore(root)``.
    """
    base, store = root.rstrip("/"), RollupStore(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates = _persisted(batch)
        try:
            merge_rollup_updates(batch.sparkSession, updates, store)
        finally:
            updates.unpersist()

    updates = rollup_updates(landing_stream(spark, landing_dir, max_files_per_trigger), first, last)
    _run(updates.writeStream.outputMode("update").foreachBatch(sink), f"{base}/_stream_rollup")
    return store.rollup(spark)


def run_cohort_series_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    population: DataFrame,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the rollup and the 16 cohort series current as lines land.

    Each micro-batch merges its rollup changes, then recomputes the series
    rows of exactly the months it touched from those months' full rollup
    and replaces them in ``<root>/series``, so late lines revise past months.
    Returns the stored series.
    """
    base, store = root.rstrip("/"), RollupStore(root)
    series_path = f"{base}/series"

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        updates = _persisted(batch)
        try:
            months = merge_rollup_updates(session, updates, store)
        finally:
            updates.unpersist()
        if months:
            # The touched months are read back whole from the rewritten rollup.
            month_rows = store.rollup(session).where(F.col("month").isin(months))
            series = cohort_series(build_fact(month_rows, population), STANDARD_COHORTS)
            upsert_series_months(session, series_path, series, months, population)

    updates = rollup_updates(landing_stream(spark, landing_dir, max_files_per_trigger), first, last)
    _run(updates.writeStream.outputMode("update").foreachBatch(sink), f"{base}/_stream_series")
    return read_series_table(spark, series_path)


def add_batch(store: RollupStore, lines: DataFrame, batch_id: int, first: str | dt.date, last: str | dt.date) -> None:
    """Add a batch of landed lines to the stored rollup, once.

    The batch is summed first; its sums then join the stored ones of the months
    it touches. These months and the batch's number are recorded in one step,
    so a batch that is read a second time finds its number and changes nothing.
    """
    spark = lines.sparkSession
    if not store.table.history(spark).where(F.col("batch") == batch_id).isEmpty():
        return
    added = monthly_rollup(scan_raw_lines(lines, first, last)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = _months_of(added)
        if months:
            both = store.rollup(spark).where(F.col("month").isin(months)).unionByName(added)
            sums = [F.sum(c).cast(ROLLUP_SCHEMA[c].dataType).alias(c) for c in ("items", "net_cost", "actual_cost", "quantity")]
            keys = [c for c in ROLLUP_COLUMNS if c not in ("items", "net_cost", "actual_cost", "quantity")]
            loads = added.select("month", F.lit("stream").alias("kind"), F.lit(batch_id).alias("batch")).distinct()
            store.table.replace(both.groupBy(*keys).agg(*sums), loads, sort_by=["bnf_code"])
    finally:
        added.unpersist()


def run_checked_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    first: str | dt.date = DEFAULT_FIRST_MONTH,
    last: str | dt.date = DEFAULT_LAST_MONTH,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Check landed lines as they arrive: good ones go into the rollup, bad ones into the quarantine.

    Every line counts in one of the two tables, once: a batch that is read
    again after a stop replaces its own part of the quarantine and is not added
    to the rollup a second time. Progress is kept in ``<root>/_stream_checked``.
    Returns the stored rollup of ``RollupStore(root)`` and the quarantine, with
    the reason for each line.
    """
    store, quarantine = RollupStore(root), quarantine_table(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _persisted(batch)
        try:
            failing = quarantined(lines).withColumn("batch", F.lit(batch_id).cast("long"))
            quarantine.replace(failing, failing.sparkSession.range(batch_id, batch_id + 1).toDF("batch"))
            add_batch(store, passing(lines), batch_id, first, last)
        finally:
            lines.unpersist()

    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{root.rstrip('/')}/_stream_checked")
    return store.rollup(spark), quarantine.read(spark).drop("batch")
