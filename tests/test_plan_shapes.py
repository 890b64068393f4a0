"""Physical plans: one scan for all cohorts, broadcast population, pushdown, no Python."""

import pytest

from rxtrends.jobs import practices, products, quality
from rxtrends.jobs.inputs import scanned_lines, series_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_cohorts_from_one_raw_scan_with_broadcast_population(spark, tables):
    plan = _plan(series_rows(spark, tables))
    assert plan.count("rx_lines.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cohort_prefilter_and_month_range_reach_the_scan(spark, tables):
    plan = _plan(series_rows(spark, tables))
    assert "StringStartsWith(BNF_CODE,05)" in plan
    assert "GreaterThanOrEqual(source_file,EPD_201401)" in plan
    assert "LessThanOrEqual(source_file,EPD_202302)" in plan


@pytest.mark.parametrize(
    "job",
    [
        products.liquid_products,
        products.top_chemicals_per_section,
        practices.practice_activity,
        quality.raw_quality_report,
        quality.late_line_report,
    ],
)
def test_no_python_in_plans(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_raw_scan_has_no_shuffle(spark, tables):
    assert "Exchange" not in _plan(scanned_lines(spark, tables))
