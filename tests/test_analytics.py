"""Jobs whose result no single SQL statement states: checked against brute force or bounds."""

import datetime as dt
import math

import numpy as np
import pytest

from rxtrends.jobs import practices, products
from rxtrends.jobs.inputs import analysis_lines
from rxtrends.operators import clusters
from rxtrends.operators.seasonal import seasonal_pivot
from rxtrends.operators.series_relations import cohort_invariants
from tests.oracle import duck


def _kmeans(names, totals, profiles, k=3):
    order = sorted(range(len(names)), key=lambda i: (-totals[i], names[i]))
    centres = [profiles[i].copy() for i in order[:k]]
    prev = None
    while True:
        d = np.array([[math.sqrt(sum((a - b) * (a - b) for a, b in zip(p, c))) for c in centres] for p in profiles])
        assign = [min(range(len(centres)), key=lambda j: (row[j], j)) for row in d]
        if prev is not None and assign == prev:
            return assign, [d[i][assign[i]] for i in range(len(names))]
        for j in range(len(centres)):
            members = [profiles[i] for i in range(len(names)) if assign[i] == j]
            if members:
                centres[j] = np.mean(members, axis=0)
        prev = assign


def test_clusters_match_brute_force(spark, tables):
    got = {r["chemical_code"]: r for r in products.seasonal_profile_clusters(spark, tables).collect()}
    prof = clusters.seasonal_profiles(analysis_lines(spark, tables, "2014-01", "2022-12")).collect()
    names = [r["chemical_code"] for r in prof]
    totals = [r["total_items"] for r in prof]
    profiles = [np.array(r["profile"], dtype=float) for r in prof]
    assign, dist = _kmeans(names, totals, profiles)
    assert set(got) == set(names)
    for name, a, d in zip(names, assign, dist):
        assert got[name]["cluster"] == a, name
        assert math.isclose(got[name]["distance"], d, rel_tol=1e-9, abs_tol=1e-12)


def test_profiles_are_shares(spark, tables):
    prof = clusters.seasonal_profiles(analysis_lines(spark, tables, "2014-01", "2022-12")).collect()
    assert prof and all(math.isclose(sum(r["profile"]), 1.0, rel_tol=1e-9) for r in prof)


def test_quantiles_within_rank_error(spark, tables):
    got = products.approx_items_quantiles(spark, tables).collect()
    con = duck(tables)
    sql = """
      SELECT left(BNF_CODE, 2) AS c, year(make_date(CAST(substr(source_file, 5, 4) AS INT),
             CAST(substr(source_file, 9, 2) AS INT), 1)) AS y, list(ITEMS) AS v
      FROM rx_lines
      WHERE source_file BETWEEN 'EPD_201401' AND 'EPD_202302'
        AND PRACTICE_CODE IS NOT NULL AND NOT ends_with(PRACTICE_CODE, '998') AND ITEMS IS NOT NULL
      GROUP BY 1, 2
    """
    exact = {(c, y): np.array(v) for c, y, v in con.execute(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["chapter_code"], r["year"])]
        assert r["n_lines"] == len(values)
        for p, answer in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert np.mean(values <= answer) >= p - 0.01
            assert np.mean(values < answer) <= p + 0.01


def test_distinct_practices_within_five_percent(spark, tables):
    got = {(r["cohort"], r["month"]): r["practices"] for r in practices.approx_distinct_practices(spark, tables).collect()}
    con = duck(tables)
    sql = """
      WITH k AS (
        SELECT make_date(CAST(substr(source_file, 5, 4) AS INT), CAST(substr(source_file, 9, 2) AS INT), 1) AS month,
               PRACTICE_CODE, upper(BNF_CODE) AS code
        FROM rx_lines
        WHERE regexp_full_match(source_file, 'EPD_[0-9]{6}') AND source_file BETWEEN 'EPD_201401' AND 'EPD_202302'
          AND PRACTICE_CODE IS NOT NULL AND NOT ends_with(PRACTICE_CODE, '998')
      ), d(cohort, inc) AS (VALUES ('spending-05', '05'), ('spending-0501', '0501'),
           ('spending-050101', '050101'), ('spending-0501013B0', '0501013B0'), ('spending-0502', '0502'))
      SELECT cohort, month, count(DISTINCT PRACTICE_CODE) FROM k JOIN d ON starts_with(code, inc) GROUP BY 1, 2
    """
    exact = {(c, m): n for c, m, n in con.execute(sql).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_pivot_places_values_and_rejects_duplicate_cells(spark):
    cols = "cohort string, date date, items bigint, ItemsPer1000 double"
    series = spark.createDataFrame(
        [("c", dt.date(2014, 3, 1), 3, 0.3), ("c", dt.date(2015, 3, 1), 4, 0.4), ("c", dt.date(2014, 1, 1), 1, 0.1)], cols
    )
    rows = {r["month_no"]: r for r in seasonal_pivot(series, "items").collect()}
    assert rows[3]["2014"] == 3 and rows[3]["2015"] == 4 and rows[1]["2015"] is None
    assert rows[3]["months"] == "Mar" and set(rows) == {1, 3}
    dup = series.unionByName(spark.createDataFrame([("c", dt.date(2014, 3, 1), 9, 0.9)], cols))
    with pytest.raises(Exception, match="two series rows for one cell"):
        seasonal_pivot(dup, "items").collect()


def test_invariants_report_each_violation(spark):
    cols = "cohort string, date date, items bigint, ItemsPer1000 double"
    d = dt.date(2020, 1, 1)
    rows = [
        ("spending-05", d, 10, 1.0), ("spending-0501", d, 8, 1.0), ("spending-050101", d, 9, 1.0),
        ("spending-0501013B0", d, 2, 1.0), ("spending-0502", d, 1, 1.0),
        ("exsa_spending-05", d, 9, 1.0), ("exsa_spending-0501", d, 8, 1.0), ("exsa_spending-050101", d, 9, 1.0),
        ("lqd_spending-05", d, 11, 1.0),
    ]
    got = {(r["rule"], r["left_cohort"]): (r["left_items"], r["right_items"])
           for r in cohort_invariants(spark.createDataFrame(rows, cols)).collect()}
    assert got[("pen_le_antibac", "spending-050101")] == (9, 8)
    assert got[("same_exclusion", "spending-05")] == (1, 0)
    assert got[("lqd_le_twin", "lqd_spending-05")] == (11, 10)
    assert ("exsa_le_base", "exsa_spending-050101") not in got
    assert ("amox_le_pen", "spending-0501013B0") not in got
