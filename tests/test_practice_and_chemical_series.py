"""Level shifts, practices over spans of months, and rates by the latest known list size."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from rxtrends.operators.practices import practice_cohort_rates
from rxtrends.operators.shifts import chemical_level_shifts, level_runs
from rxtrends.plans.reach import practice_reach, reach_table, store_reach
from rxtrends.sources import scan_raw_lines
from tests.builders import landed, line, month_list


def _divisions(n, start=0):
    yield [start]
    for cut in range(start + 3, n - 2):
        for rest in _divisions(n, cut):
            yield [start, *rest]


def test_cheapest_division_equals_trying_all():
    pick = np.random.default_rng(5)
    for n in (2, 5, 6, 9, 13, 16):
        for _ in range(6):
            values = np.round(pick.normal(size=n) + 3 * (np.arange(n) > n // 2), 2)
            price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2

            def cost(starts):
                runs = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
                return sum(((r - r.mean()) ** 2).sum() for r in runs) + price * (len(starts) - 1)

            assert level_runs(values) == min(_divisions(n), key=lambda starts: (round(cost(starts), 9), len(starts)))
    assert level_runs(np.full(110, 0.1) + 0.2) == [0]


def test_planted_shift_is_found_and_flat_shares_have_none(spark):
    pick, rows = random.Random(1), []
    for i, month in enumerate(month_list("2014-01", "2023-02")):
        season = 20 if month.endswith(("-12", "-01")) else 0
        moved = 60 if i >= 70 else 0  # from 2019-11 on
        rows.append(line(month, items=100 + season + moved + pick.randrange(5), code="0501013B0AAABAB"))
        rows.append(line(month, items=300 - season - moved, code="0501013b0AAABAB"[:4] + "050B0AAABAB"))
        rows.append(line(month, items=None, code="0212000B0AAABAB"))
    found = chemical_level_shifts(scan_raw_lines(landed(spark, rows))).collect()
    assert {(r["chemical_code"], r["month"]) for r in found} == {
        ("0501013B0", dt.date(2019, 11, 1)),
        ("0501050B0", dt.date(2019, 11, 1)),
    }
    up = next(r for r in found if r["chemical_code"] == "0501013B0")
    assert 0.1 < up["level_after"] - up["level_before"] < 0.2


def test_any_span_is_answered_from_stored_months(spark, scratch):
    rows = [
        line(month, practice=f"Z{p:05d}")
        for i, month in enumerate(("2022-01", "2022-02", "2022-03"))
        for p in range(i * 200, i * 200 + 300)
    ]
    lines, path = scan_raw_lines(landed(spark, rows + rows[:50])), f"{scratch}/reach"
    months = lines.select("month").distinct()
    store_reach(lines, path, months)
    spans = [("2022-01", "2022-03"), ("2022-02", "2022-02"), ("2022-02", "2023-01"), ("2021-01", "2021-12")]
    found = {(r["first_month"].month, r["last_month"].month): r["practices"] for r in practice_reach(spark, path, spans).collect()}
    assert found.keys() == {(1, 3), (2, 2), (2, 1)}
    assert all(abs(found[span] / exact - 1) < 0.05 for span, exact in (((1, 3), 700), ((2, 2), 300), ((2, 1), 500)))
    # February is withdrawn; the other months' summaries stay as they are.
    store_reach(lines.where("month != '2022-02-01'"), path, months.where("month = '2022-02-01'"))
    assert {r["month"].month: r["nth"] for r in reach_table(path).record(spark).collect()} == {1: 1, 2: 2, 3: 1}
    assert practice_reach(spark, path, [("2022-02", "2022-02")]).isEmpty()


def test_rates_take_the_latest_list_size_known(spark):
    rows = [line(m, items=i) for i, m in enumerate(("2022-01", "2022-02", "2022-04", "2022-06"), 1)]
    rows.append(line("2022-04", items=None, practice="Z00002"))
    sites = [
        ("Z00001", "Z00001-01", 202202, 400), ("Z00001", "Z00001-01", 202202, 400),  # identical rows count once
        ("Z00001", "Z00001-02", 202202, 600),
        ("Z00001", "Z00001-01", 202203, 500), ("Z00001", "Z00001-02", 202203, None),  # a gap: no list size
        ("Z00001", "Z00001-01", 202206, 0),
        ("Z00001", "Z00001-01", 202207, 9000),  # later than every line
    ]
    lists = spark.createDataFrame(sites, "PRACTICE_CODE string, SITE_CODE string, YEAR_MONTH int, REGISTERED_PATIENTS bigint")
    rates = practice_cohort_rates(scan_raw_lines(landed(spark, rows)), lists).where(F.col("cohort") == "spending-05")
    found = {(r["practice_code"], r["month"].month): (r["items"], r["list_month"] and r["list_month"].month, r["patients"], r["ItemsPer1000"]) for r in rates.collect()}
    assert found == {
        ("Z00001", 1): (1, None, None, None),
        ("Z00001", 2): (2, 2, 1000, 2.0),
        ("Z00001", 4): (3, 2, 1000, 3.0),
        ("Z00001", 6): (4, 6, 0, None),
        ("Z00002", 4): (0, None, None, None),
    }
