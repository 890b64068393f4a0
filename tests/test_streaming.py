"""Streaming ingest over files landing in two waves equals the batch result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxtrends.operators.cohorts import cohort_series
from rxtrends.operators.fact import build_fact
from rxtrends.operators.quality import passing, quarantined
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.plans.checked import load_checked
from rxtrends.sources import population_from_release, scan_raw_lines
from rxtrends.streaming import ingest, run_checked_ingest, run_cohort_series_ingest, run_rollup_ingest
from rxtrends.streaming.ingest import add_batch
from tests.builders import landed, line


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _waves(spark):
    first = [
        line("2022-11", items=3),
        line("2022-11", items=3),
        line("2022-12", items=5, practice="Z00998"),
        line("2022-12", items=7, description="Amoxicillin 125mg/5ml oral suspension"),
        line("2023-01", items=2, practice=None),
    ]
    second = [
        # A late line for 2022-11 and a brand-new month.
        line("2022-11", items=10, landed=dt.datetime(2023, 6, 1)),
        line("2023-01", items=4, code="0501013b0AAABAB"),
        line("2023-02", items=1, source_file="EPD_2023-2"),
    ]
    return landed(spark, first), landed(spark, second)


def test_rollup_stream_with_restart_equals_batch(spark, scratch):
    first, second = _waves(spark)
    landing = f"{scratch}/landing"
    first.coalesce(1).write.parquet(landing)
    run_rollup_ingest(spark, landing, scratch)
    second.coalesce(1).write.mode("append").parquet(landing)
    streamed = _rows(run_rollup_ingest(spark, landing, scratch))
    batch = _rows(monthly_rollup(scan_raw_lines(first.unionByName(second), "2014-01", "2023-02")))
    assert streamed == batch
    # A third run with nothing new leaves the rollup as it is.
    assert _rows(run_rollup_ingest(spark, landing, scratch)) == batch


def test_series_stream_revises_months_on_late_lines(spark, scratch):
    first, second = _waves(spark)
    pop = population_from_release(spark.createDataFrame([("2022", "1000")], "CDID string, ENPOP string"))
    landing = f"{scratch}/landing"
    first.coalesce(1).write.parquet(landing)
    run_cohort_series_ingest(spark, landing, scratch, pop)
    second.coalesce(1).write.mode("append").parquet(landing)
    streamed = _rows(run_cohort_series_ingest(spark, landing, scratch, pop))
    lines = scan_raw_lines(first.unionByName(second), "2014-01", "2023-02")
    batch = _rows(cohort_series(build_fact(monthly_rollup(lines), pop)))
    assert streamed == batch
    nov = [r for r in streamed if r[0] == "spending-05" and r[1] == dt.date(2022, 11, 1)]
    assert nov[0][2] == 16


def test_checked_stream_counts_each_line_in_one_table(spark, scratch, monkeypatch):
    first, second = _waves(spark)
    landing = f"{scratch}/landing"
    first.coalesce(1).write.parquet(landing)
    run_checked_ingest(spark, landing, scratch)
    second.coalesce(1).write.mode("append").parquet(landing)

    # A stop after the second batch was added, before it counts as done: it is read again.
    def stopped(*args):
        add_batch(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "add_batch", stopped)
        with pytest.raises(Exception, match="stopped"):
            run_checked_ingest(spark, landing, scratch)
    lines = first.unionByName(second)
    for _ in range(2):
        rollup, quarantine = run_checked_ingest(spark, landing, scratch)
        assert _rows(quarantine) == _rows(quarantined(lines))
        assert _rows(rollup) == _rows(monthly_rollup(scan_raw_lines(passing(lines), "2014-01", "2023-02")))
    assert {r["reason"] for r in quarantine.collect()} == {"null_practice", "bad_file_name"}
    assert rollup.agg(F.sum("items")).first()[0] == 27


def test_checked_load_stores_both_kinds_of_lines(spark, scratch):
    first, second = _waves(spark)
    lines = first.unionByName(second)
    for _ in range(2):
        rollup, quarantine = load_checked(spark, lines, scratch)
        assert quarantine.count() == 2 and rollup.agg(F.sum("items")).first()[0] == 27
