"""Jobs at the practice grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtrends.functions.codes import practice_kept
from rxtrends.functions.periods import file_name_range, month_from_file_name, period_range
from rxtrends.jobs.inputs import analysis_lines, landed_lines, scanned_lines
from rxtrends.jobs.expected_sql import with_base
from rxtrends.operators import practices
from rxtrends.plans.reach import practice_reach as reach_of_spans
from rxtrends.plans.reach import store_reach
from rxtrends.session import fresh_folder
from rxtrends.sources.extracts import month_filter
from rxtrends.sources.tables import read_table


def practice_exclusion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, lines and items the practice exclusion removes and keeps."""
    return practices.exclusion_audit(scanned_lines(spark, tables_dir))


PRACTICE_EXCLUSION_AUDIT_SQL = with_base(
    """
SELECT month, count(*) AS lines_total,
       count(*) FILTER (WHERE ends_with(PRACTICE_CODE, '998')) AS lines_998,
       count(*) FILTER (WHERE PRACTICE_CODE IS NULL) AS lines_null,
       count(*) FILTER (WHERE PRACTICE_CODE IS NOT NULL AND NOT ends_with(PRACTICE_CODE, '998')) AS lines_kept,
       CAST(coalesce(sum(ITEMS) FILTER (WHERE ends_with(PRACTICE_CODE, '998')), 0) AS BIGINT) AS items_998,
       CAST(coalesce(sum(ITEMS) FILTER (WHERE PRACTICE_CODE IS NULL), 0) AS BIGINT) AS items_null,
       CAST(coalesce(sum(ITEMS) FILTER (WHERE PRACTICE_CODE IS NOT NULL
                                        AND NOT ends_with(PRACTICE_CODE, '998')), 0) AS BIGINT) AS items_kept
FROM in_range GROUP BY month
"""
)


def practice_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, items, net cost and products per practice and month."""
    return practices.practice_monthly_totals(analysis_lines(spark, tables_dir))


PRACTICE_MONTHLY_TOTALS_SQL = with_base(
    """
SELECT PRACTICE_CODE AS practice_code, month, count(*) AS lines, CAST(sum(ITEMS) AS BIGINT) AS items,
       CAST(sum(NIC) AS DECIMAL(28, 2)) AS net_cost, count(DISTINCT upper(BNF_CODE)) AS n_products
FROM kept GROUP BY PRACTICE_CODE, month
"""
)

_BASE_TAGS_SQL = """
, base_defs(cohort, inc) AS (VALUES
  ('spending-05', '05'), ('spending-0501', '0501'), ('spending-050101', '050101'),
  ('spending-0501013B0', '0501013B0'), ('spending-0502', '0502')
),
base_tagged AS (
  SELECT b.cohort, k.* FROM kept k JOIN base_defs b ON starts_with(upper(k.BNF_CODE), b.inc)
)
"""


def practice_cohort_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly items per practice for the five base cohorts."""
    return practices.practice_cohort_items(analysis_lines(spark, tables_dir))


PRACTICE_COHORT_ITEMS_SQL = with_base(
    _BASE_TAGS_SQL
    + """
SELECT PRACTICE_CODE AS practice_code, cohort, CAST(year(month) AS INTEGER) AS year,
       CAST(sum(ITEMS) AS BIGINT) AS items, count(*) AS lines,
       CAST(count(DISTINCT month) AS INTEGER) AS months
FROM base_tagged GROUP BY 1, 2, 3
"""
)


def practice_cohort_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly items per 1,000 registered patients per practice and base cohort, by the latest known list size."""
    sites = read_table(spark, tables_dir, "practice_list_sizes")
    return practices.practice_cohort_rates(analysis_lines(spark, tables_dir), sites)


PRACTICE_COHORT_RATES_SQL = with_base(
    _BASE_TAGS_SQL
    + """
, sums AS (
  SELECT PRACTICE_CODE AS practice_code, cohort, month, CAST(coalesce(sum(ITEMS), 0) AS BIGINT) AS items
  FROM base_tagged GROUP BY 1, 2, 3
),
lists AS (
  SELECT PRACTICE_CODE AS practice_code, make_date(YEAR_MONTH // 100, YEAR_MONTH % 100, 1) AS list_month,
         CAST(sum(REGISTERED_PATIENTS) AS BIGINT) AS patients
  FROM (SELECT DISTINCT * FROM practice_list_sizes)
  GROUP BY 1, 2 HAVING count(*) = count(REGISTERED_PATIENTS)
)
SELECT s.*, l.list_month, l.patients, 1000 * CAST(items AS DOUBLE) / nullif(patients, 0) AS ItemsPer1000
FROM sums s ASOF LEFT JOIN lists l ON s.practice_code = l.practice_code AND s.month >= l.list_month
"""
)


def practice_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices per chemical over the twelve months ending at each month, from stored monthly summaries."""
    path = f"{fresh_folder(spark, 'reach')}/reach"
    months = period_range(spark)
    store_reach(analysis_lines(spark, tables_dir), path, months)
    ends = sorted(r["month"] for r in months.collect())
    return reach_of_spans(spark, path, list(zip(ends, ends[11:])))


def practice_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, practices prescribing and those seen for the first or last time."""
    return practices.practice_activity(analysis_lines(spark, tables_dir))


PRACTICE_ACTIVITY_SQL = with_base(
    """
, active AS (SELECT DISTINCT PRACTICE_CODE AS p, month FROM kept),
span AS (SELECT p, min(month) AS f, max(month) AS l FROM active GROUP BY p)
SELECT a.month, count(*) AS n_practices, count(*) FILTER (WHERE a.month = s.f) AS n_first,
       count(*) FILTER (WHERE a.month = s.l) AS n_last
FROM active a JOIN span s ON a.p = s.p GROUP BY a.month
"""
)


def _board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines of 2014-01 to 2023-02 with their care board."""
    landed = landed_lines(spark, tables_dir)
    return landed.where(file_name_range("source_file", "2014-01", "2023-02")).select(
        month_from_file_name(F.col("source_file")).alias("month"),
        F.col("ICB_CODE").alias("icb_code"),
        F.col("PRACTICE_CODE").alias("practice_code"),
        F.col("BNF_CODE").alias("bnf_code"),
        F.col("ITEMS").cast("bigint").alias("items"),
    ).where(month_filter("2014-01", "2023-02") & practice_kept("practice_code"))


def icb_infection_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infection-chapter items, practices and items per practice per care board and month."""
    return practices.care_board_infection_items(_board_lines(spark, tables_dir))


ICB_INFECTION_ITEMS_SQL = with_base(
    """
SELECT ICB_CODE AS icb_code, month, CAST(sum(ITEMS) AS BIGINT) AS items,
       count(DISTINCT PRACTICE_CODE) AS practices,
       CAST(sum(ITEMS) AS DOUBLE) / count(DISTINCT PRACTICE_CODE) AS items_per_practice
FROM kept WHERE starts_with(BNF_CODE, '05') GROUP BY ICB_CODE, month
"""
)


def approx_distinct_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated practices prescribing each base cohort each month."""
    return practices.approx_cohort_practices(analysis_lines(spark, tables_dir))


def care_board_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly items per 1,000 residents of each care board and base cohort, next to all boards together."""
    return practices.care_board_rates(
        _board_lines(spark, tables_dir), read_table(spark, tables_dir, "board_populations")
    )


CARE_BOARD_RATES_SQL = with_base(
    _BASE_TAGS_SQL
    + """
, board_years AS (
  SELECT ICB_CODE AS icb, CAST(right(label, 4) AS INTEGER) AS y, pop
  FROM (UNPIVOT board_populations ON COLUMNS('POP_.*') INTO NAME label VALUE pop) WHERE pop > 0
),
sums AS (
  SELECT b.icb, b.y, b.pop, t.cohort, coalesce(sum(t.ITEMS), 0) AS n
  FROM base_tagged t JOIN board_years b ON b.icb = t.ICB_CODE AND b.y = year(t.month) GROUP BY ALL
)
SELECT icb AS icb_code, cohort, y AS year, CAST(n AS BIGINT) AS items, pop AS population, 1000 * n / pop AS ItemsPer1000,
       1000 * (SELECT sum(n) FROM sums o WHERE o.cohort = s.cohort AND o.y = s.y)
         / (SELECT sum(pop) FROM board_years o WHERE o.y = s.y) AS all_boards_rate
FROM sums s
"""
)


def practice_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices whose yearly antibacterial items per patient sit far from their care board's distribution."""
    patients = practices.patients_per_month(read_table(spark, tables_dir, "practice_list_sizes"))
    counted = patients.where(month_filter("2014-01", "2023-02") & practice_kept("practice_code"))
    return practices.rate_outliers(analysis_lines(spark, tables_dir), counted)


PRACTICE_RATE_OUTLIERS_SQL = with_base(
    """
, lists AS (
  SELECT PRACTICE_CODE AS p, make_date(YEAR_MONTH // 100, YEAR_MONTH % 100, 1) AS m,
         sum(REGISTERED_PATIENTS) AS patients, min(ICB_CODE) AS icb
  FROM (SELECT DISTINCT * FROM practice_list_sizes)
  WHERE YEAR_MONTH BETWEEN 201401 AND 202302 AND PRACTICE_CODE NOT LIKE '%998'
  GROUP BY ALL HAVING sum(REGISTERED_PATIENTS) > 0
),
used AS (
  SELECT PRACTICE_CODE AS p, month AS m, sum(ITEMS) AS n FROM kept WHERE starts_with(BNF_CODE, '0501') GROUP BY ALL
),
rates AS (
  SELECT l.p, year(l.m) AS y, arg_max(l.icb, l.m) AS icb, coalesce(sum(n), 0) AS n, sum(patients) AS pm,
         12 * coalesce(sum(n), 0) / sum(patients) AS rate
  FROM lists l LEFT JOIN used u ON u.p = l.p AND u.m = l.m GROUP BY ALL
),
boards AS (
  SELECT icb, y, quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS q2, quantile_cont(rate, 0.75) AS q3
  FROM rates GROUP BY ALL
)
SELECT p AS practice_code, CAST(y AS INTEGER) AS year, icb AS icb_code, CAST(n AS BIGINT) AS items,
       CAST(pm AS BIGINT) AS patient_months, rate, q1, q2 AS median, q3,
       CASE WHEN rate > q3 + 1.5 * (q3 - q1) THEN 'high' WHEN rate < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'inside' END AS position
FROM rates JOIN boards USING (icb, y)
"""
)
