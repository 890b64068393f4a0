"""What changes after it was published: late lines of loaded months, and population releases."""

import datetime as dt

import pytest
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.plans.backfill import RollupStore, month_reload, refresh_stale_months
from rxtrends.sources import scan_raw_lines
from tests.builders import landed, line

LATE = dt.datetime(2023, 6, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _written(root):
    return {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_only_stale_months_are_reloaded(spark, tmp_path):
    lines = [line("2022-10", items=1), line("2022-11", items=2), line("2022-12", items=None)]
    store = RollupStore(str(tmp_path))
    month_reload(spark, landed(spark, lines), store, ["2022-10", "2022-11", "2022-12"])
    lines += [
        line("2022-10", items=9, practice="Z00998", landed=LATE),  # not counted, so the month stays as it is
        line("2022-11", items=3, landed=LATE),
        line("2022-11", items=3, landed=LATE),  # a repeated line counts twice
        line("2022-12", items=4, landed=LATE),
        line("2023-01", items=5),
        line("2023-03", items=6),  # outside the range
    ]
    now = landed(spark, lines)
    assert _rows(refresh_stale_months(spark, now, store)) == [
        (dt.date(2022, 11, 1), False, 1, 2, 3, 8),
        (dt.date(2022, 12, 1), False, 1, 0, 2, 4),
        (dt.date(2023, 1, 1), True, 0, 0, 1, 5),
    ]
    assert _rows(store.rollup(spark)) == _rows(monthly_rollup(scan_raw_lines(now, "2014-01", "2023-02")))
    versions = {r["month"].month: r["nth"] for r in store.table.record(spark).collect()}
    assert versions == {10: 1, 11: 2, 12: 2, 1: 2}
    before = _written(tmp_path)
    assert refresh_stale_months(spark, now, store).isEmpty() and _written(tmp_path) == before
