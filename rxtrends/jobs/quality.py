"""Jobs on raw-line quality, the file catalogue and the basic scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxtrends.jobs.inputs import (
    CATALOGUE_TABLE,
    landed_lines,
    population_rows,
    rollup_rows,
    scanned_lines,
)
from rxtrends.jobs.expected_sql import with_base
from rxtrends.operators import quality
from rxtrends.plans.checked import load_checked
from rxtrends.session import fresh_folder
from rxtrends.sources.catalogue import resolve_months
from rxtrends.sources.tables import read_table

_ALL_COLUMNS = (
    "source_file, YEAR_MONTH, ICB_CODE, PRACTICE_NAME, PRACTICE_CODE, BNF_CHEMICAL_SUBSTANCE, "
    "CHEMICAL_SUBSTANCE_BNF_DESCR, BNF_CODE, BNF_DESCRIPTION, BNF_CHAPTER_PLUS_CODE, QUANTITY, "
    "ITEMS, TOTAL_QUANTITY, ADQUSAGE, NIC, ACTUAL_COST, landed_at"
)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, counts of nulls, case and spacing problems and repeated lines."""
    return quality.raw_quality_report(landed_lines(spark, tables_dir))


RAW_QUALITY_REPORT_SQL = f"""
WITH g AS (
  SELECT {_ALL_COLUMNS}, count(*) AS copies FROM rx_lines GROUP BY ALL
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS lines,
  CAST(coalesce(sum(copies) FILTER (WHERE PRACTICE_CODE IS NULL), 0) AS BIGINT) AS null_practice,
  CAST(coalesce(sum(copies) FILTER (WHERE BNF_DESCRIPTION IS NULL), 0) AS BIGINT) AS null_description,
  CAST(coalesce(sum(copies) FILTER (WHERE BNF_CHAPTER_PLUS_CODE IS NULL), 0) AS BIGINT) AS null_chapter,
  CAST(coalesce(sum(copies) FILTER (WHERE ITEMS IS NULL), 0) AS BIGINT) AS null_items,
  CAST(coalesce(sum(copies) FILTER (WHERE TOTAL_QUANTITY IS NULL), 0) AS BIGINT) AS null_total_quantity,
  CAST(coalesce(sum(copies) FILTER (WHERE YEAR_MONTH IS NULL), 0) AS BIGINT) AS null_year_month,
  CAST(coalesce(sum(copies) FILTER (WHERE BNF_CODE <> upper(BNF_CODE)), 0) AS BIGINT) AS lower_codes,
  CAST(coalesce(sum(copies) FILTER (WHERE BNF_DESCRIPTION LIKE ' %' OR BNF_DESCRIPTION LIKE '% '
                                      OR contains(BNF_DESCRIPTION, '  ')), 0) AS BIGINT)
    AS untidy_descriptions,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_lines
FROM g GROUP BY source_file
"""


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines occurring more than once, identical in every column, with their count."""
    return quality.duplicate_lines(landed_lines(spark, tables_dir))


DUPLICATE_LINES_SQL = f"""
SELECT {_ALL_COLUMNS}, count(*) AS copies FROM rx_lines GROUP BY ALL HAVING count(*) >= 2
"""


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, lines landing more than 7 days after the first, and the longest delay."""
    return quality.late_lines(landed_lines(spark, tables_dir), grace_days=7)


LATE_LINE_REPORT_SQL = """
WITH f AS (
  SELECT source_file, min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM rx_lines GROUP BY source_file
)
SELECT r.source_file, f.first_landed, f.last_landed, count(*) AS lines,
       count(*) FILTER (WHERE r.landed_at > f.first_landed + INTERVAL 7 DAY) AS late_lines,
       CAST(coalesce(sum(r.ITEMS) FILTER (WHERE r.landed_at > f.first_landed + INTERVAL 7 DAY), 0)
            AS BIGINT) AS late_items,
       CAST(floor(epoch(f.last_landed - f.first_landed) / 86400) AS INTEGER) AS max_delay_days
FROM rx_lines r JOIN f ON r.source_file = f.source_file
GROUP BY r.source_file, f.first_landed, f.last_landed
"""


def raw_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be rolled up correctly, stored with the first failing reason; the others are rolled up."""
    return load_checked(spark, landed_lines(spark, tables_dir), fresh_folder(spark, "checked"))[1]


RAW_QUARANTINE_SQL = with_base(
    """
SELECT source_file, PRACTICE_CODE AS practice_code, BNF_CODE AS bnf_code, ITEMS AS items, reason
FROM (
  SELECT *, CASE
      WHEN month IS NULL THEN 'bad_file_name'
      WHEN YEAR_MONTH IS NOT NULL AND YEAR_MONTH <> year(month) * 100 + month(month) THEN 'month_mismatch'
      WHEN PRACTICE_CODE IS NULL THEN 'null_practice'
      WHEN BNF_CODE IS NULL OR length(BNF_CODE) <> 15 THEN 'bad_code'
      WHEN ITEMS IS NULL THEN 'null_items'
    END AS reason
  FROM lines) t
WHERE reason IS NOT NULL
"""
)


def extract_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed extract months against the catalogue's listing, with a status per month."""
    return quality.extract_inventory(
        landed_lines(spark, tables_dir), read_table(spark, tables_dir, CATALOGUE_TABLE)
    )


EXTRACT_INVENTORY_SQL = with_base(
    """
, listed AS (
  SELECT make_date(CAST(substr(name, 5, 4) AS INTEGER), CAST(substr(name, 9, 2) AS INTEGER), 1) AS month,
         count(*) AS n, max(last_modified) AS modified
  FROM extract_catalogue
  WHERE regexp_full_match(name, 'EPD_[0-9]{6}')
    AND TRY_CAST(substr(name, 9, 2) AS INTEGER) BETWEEN 1 AND 12
  GROUP BY 1
),
arrived AS (
  SELECT month, count(*) AS n, min(landed_at) AS first_landed FROM lines
  WHERE month IS NOT NULL GROUP BY month
)
SELECT coalesce(l.month, a.month) AS month, 'EPD_' || strftime(coalesce(l.month, a.month), '%Y%m') AS file_name,
       CAST(coalesce(l.n, 0) AS BIGINT) AS catalogue_entries, l.modified AS catalogue_modified,
       CAST(coalesce(a.n, 0) AS BIGINT) AS lines, a.first_landed,
       CASE WHEN coalesce(l.n, 0) = 1 AND coalesce(a.n, 0) > 0 THEN 'ok'
            WHEN coalesce(l.n, 0) = 0 THEN 'unlisted'
            WHEN l.n > 1 THEN 'ambiguous'
            WHEN coalesce(a.n, 0) = 0 THEN 'not_landed' END AS status
FROM listed l FULL OUTER JOIN arrived a ON l.month = a.month
"""
)


def manifest_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month of 2014-01 to 2023-02 resolved to its single catalogue entry."""
    return resolve_months(spark, read_table(spark, tables_dir, CATALOGUE_TABLE))


MANIFEST_RESOLVE_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month, 'EPD_' || strftime(m, '%Y%m') AS file_name
  FROM range(DATE '2014-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) t(m)
)
SELECT m.month, m.file_name, count(c.name) AS n_entries,
       CASE WHEN count(c.name) = 1 THEN max(c.url) END AS url
FROM months m LEFT JOIN extract_catalogue c ON c.name = m.file_name
GROUP BY m.month, m.file_name
"""


def raw_extract_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of 2014-01 to 2023-02 by a fixed schema, month from the file name."""
    return scanned_lines(spark, tables_dir)


RAW_EXTRACT_SCAN_SQL = with_base(
    """
SELECT month, PRACTICE_CODE AS practice_code, BNF_CODE AS bnf_code,
       BNF_CHAPTER_PLUS_CODE AS bnf_chapter, BNF_DESCRIPTION AS bnf_name, ITEMS AS items,
       NIC AS nic, ACTUAL_COST AS actual_cost, TOTAL_QUANTITY AS total_quantity
FROM in_range
"""
)


def population_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """England's population per year from the release, 2022 and 2023 assumed when missing."""
    return population_rows(spark, tables_dir)


POPULATION_SCAN_SQL = with_base("SELECT year, population, source FROM population")


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines summed per product and month for every month present."""
    return rollup_rows(spark, tables_dir, None, None)


MONTHLY_ROLLUP_SQL = with_base(
    """
, all_kept AS (
  SELECT * FROM lines
  WHERE month IS NOT NULL AND PRACTICE_CODE IS NOT NULL AND NOT ends_with(PRACTICE_CODE, '998')
)
SELECT BNF_CODE AS bnf_code, BNF_CHAPTER_PLUS_CODE AS bnf_chapter,
       left(BNF_CODE, 2) AS bnf_chapter_code, left(BNF_CODE, 4) AS bnf_section_code,
       left(BNF_CODE, 6) AS bnf_subsection_code, BNF_DESCRIPTION AS bnf_name,
       CAST(sum(ITEMS) AS BIGINT) AS items, CAST(sum(NIC) AS DECIMAL(28, 2)) AS net_cost,
       CAST(sum(ACTUAL_COST) AS DECIMAL(28, 5)) AS actual_cost, sum(TOTAL_QUANTITY) AS quantity,
       month
FROM all_kept GROUP BY month, BNF_CODE, BNF_CHAPTER_PLUS_CODE, BNF_DESCRIPTION
"""
)

