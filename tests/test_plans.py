"""Stored tables: backfill reruns, restarts, forced reloads, series replacement, upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxtrends.operators.cohorts import cohort_series
from rxtrends.operators.fact import build_fact
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.plans import backfill
from rxtrends.sources import population_from_release, scan_raw_lines
from tests.builders import catalogue, landed, line, month_list


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def lines(spark):
    return landed(
        spark,
        [
            line("2022-11", items=3),
            line("2022-11", items=3),  # a repeated line counts twice
            line("2022-12", items=5, practice="Z00998"),  # unattributed, dropped
            line("2022-12", items=7, description="Amoxicillin 125mg/5ml oral suspension"),
            line("2023-01", items=2, practice=None),  # null practice, dropped
            line("2023-01", items=4, code="0501013b0AAABAB"),
            line("2023-02", items=9, source_file="EPD_202302"),
        ],
    )


def test_backfill_rerun_writes_nothing(spark, scratch, lines):
    store = backfill.RollupStore(scratch)
    cat = catalogue(spark, month_list("2022-11", "2023-02"))
    first = _rows(backfill.incremental_backfill(spark, lines, cat, store, "2022-11", "2023-02"))
    record_before = store.recorded(spark).count()
    second = _rows(backfill.incremental_backfill(spark, lines, cat, store, "2022-11", "2023-02"))
    assert first == second
    assert store.recorded(spark).count() == record_before == 4
    expected = _rows(monthly_rollup(scan_raw_lines(lines, "2022-11", "2023-02")))
    assert first == expected
    assert sorted(r[6] for r in first) == [4, 6, 7, 9]


def test_backfill_needs_one_catalogue_entry_per_pending_month(spark, scratch, lines):
    store = backfill.RollupStore(scratch)
    cat = catalogue(spark, ["2022-11", "2022-12", "2022-12", "2023-02"])
    with pytest.raises(Exception, match="EPD_202212=2"):
        backfill.incremental_backfill(spark, lines, cat, store, "2022-11", "2023-02")
    assert store.recorded(spark).count() == 0


def test_backfill_redoes_unrecorded_month_without_duplicates(spark, scratch, lines):
    store = backfill.RollupStore(scratch)
    cat = catalogue(spark, month_list("2022-11", "2023-02"))
    # A stop after writing a month but before recording it: data written, no record.
    partial = monthly_rollup(scan_raw_lines(lines, "2022-11", "2022-11"))
    partial.write.partitionBy("month").parquet(f"{store.table.path}/rows/version=1-stopped")
    assert store.recorded(spark).count() == 0 and store.rollup(spark).isEmpty()
    got = _rows(backfill.incremental_backfill(spark, lines, cat, store, "2022-11", "2023-02"))
    assert got == _rows(monthly_rollup(scan_raw_lines(lines, "2022-11", "2023-02")))


def test_backfill_in_two_runs_equals_one(spark, scratch, lines):
    cat = catalogue(spark, month_list("2022-11", "2023-02"))
    one = backfill.RollupStore(f"{scratch}/one")
    two = backfill.RollupStore(f"{scratch}/two")
    full = _rows(backfill.incremental_backfill(spark, lines, cat, one, "2022-11", "2023-02"))
    backfill.incremental_backfill(spark, lines, cat, two, "2022-11", "2022-12")
    assert backfill.pending_periods(spark, two, "2022-11", "2023-02").count() == 2
    assert _rows(backfill.incremental_backfill(spark, lines, cat, two, "2022-11", "2023-02")) == full
    assert backfill.pending_periods(spark, two, "2022-11", "2023-02").count() == 0


def test_month_reload_replaces_and_clears(spark, scratch, lines):
    store = backfill.RollupStore(scratch)
    cat = catalogue(spark, month_list("2022-11", "2023-02"))
    early = lines.where(F.col("ITEMS") != 9)  # 2023-02's line has not landed yet
    backfill.incremental_backfill(spark, early, cat, store, "2022-11", "2023-02")
    assert store.rollup(spark).where("month = DATE'2023-02-01'").count() == 0
    # Later the 2023-02 line lands and every 2022-12 line is withdrawn.
    later = lines.where(~F.col("source_file").isin("EPD_202212"))
    reloaded = _rows(backfill.month_reload(spark, later, store, ["2022-12", "2023-02"]))
    by_month = {r[10]: r[6] for r in reloaded}
    assert dt.date(2022, 12, 1) not in by_month
    assert by_month[dt.date(2023, 2, 1)] == 9
    assert by_month[dt.date(2022, 11, 1)] == 6
    again = backfill.month_reload(spark, later, store, ["2022-12", "2023-02"])
    assert _rows(again) == reloaded


def _population(spark):
    rel = spark.createDataFrame([("2022", "1000"), ("2021", "0")], "CDID string, ENPOP string")
    return population_from_release(rel)


def test_fact_join_is_broadcast_and_drops_years_without_population(spark, lines):
    rollup = monthly_rollup(scan_raw_lines(lines))
    fact = build_fact(rollup, _population(spark))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert {r["year"] for r in fact.collect()} == {2022, 2023}


def test_series_rate_uses_population_once_and_null_for_zero(spark):
    rows = [line("2022-11", items=3), line("2022-11", items=4, code="0501013B0AAACAC"),
            line("2021-11", items=4)]
    fact = build_fact(monthly_rollup(scan_raw_lines(landed(spark, rows))), _population(spark))
    got = {(r["cohort"], r["date"]): (r["items"], r["ItemsPer1000"]) for r in cohort_series(fact).collect()}
    assert got[("spending-05", dt.date(2022, 11, 1))] == (7, 7.0)
    assert got[("spending-05", dt.date(2021, 11, 1))] == (4, None)
    assert ("lqd_spending-05", dt.date(2022, 11, 1)) not in got  # no empty-month rows


def test_rollup_keeps_each_description_and_label_as_its_own_row(spark):
    rows = [
        line("2022-11", items=1, description="Amoxicillin 250mg capsules"),
        line("2022-11", items=2, description="Amoxicillin 250mg  capsules"),
        line("2022-11", items=4, description=None),
        line("2022-11", items=8, chapter="05: infections"),
        line("2022-11", items=16, code="0501013b0AAABAB"),
    ]
    got = monthly_rollup(scan_raw_lines(landed(spark, rows))).collect()
    assert sorted(r["items"] for r in got) == [1, 2, 4, 8, 16]
    assert len(got) == 5
    assert {r["bnf_code"] for r in got} == {"0501013B0AAABAB", "0501013b0AAABAB"}
    assert all(r["bnf_chapter_code"] == "05" and r["bnf_subsection_code"] == "050101" for r in got)


def test_refresh_rerun_and_new_month_equal_a_run_from_scratch(spark, scratch, lines):
    from rxtrends.plans.refresh import refresh

    pop = _population(spark)
    cat = catalogue(spark, month_list("2022-11", "2023-02"))
    early = lines.where(F.col("source_file") != "EPD_202302")
    root = f"{scratch}/scheduled"
    first = _rows(refresh(spark, early, cat, pop, root, "2022-11", "2023-02"))
    assert _rows(refresh(spark, early, cat, pop, root, "2022-11", "2023-02")) == first
    # The 2023-02 lines land; only that month is rolled up anew.
    store = backfill.RollupStore(root)
    assert [r["month"] for r in backfill.pending_periods(spark, store, "2022-11", "2023-02").collect()] == [
        dt.date(2023, 2, 1)
    ]
    rerun = _rows(refresh(spark, lines, cat, pop, root, "2022-11", "2023-02"))
    scratch_run = _rows(refresh(spark, lines, cat, pop, f"{scratch}/fresh", "2022-11", "2023-02"))
    assert rerun == scratch_run
    assert any(r[1] == dt.date(2023, 2, 1) for r in rerun)
    csv = spark.read.option("header", True).csv(f"{root}/csv")
    assert csv.count() == len(rerun)
