"""DuckDB SQL stating what the jobs compute, used to test them.

Each constant is a complete query over the input tables registered as
views named ``rx_lines``, ``pop_estimates`` and ``extract_catalogue``. The
shared common-table expressions below restate, independently of the Spark
code, how lines become facts and cohort series.
"""

# Lines with their month from the file name, kept lines of the default
# range, the rollup, population, facts and the 16 cohort series.
BASE_CTES = r"""
lines AS (
  SELECT
    CASE WHEN regexp_full_match(source_file, 'EPD_[0-9]{6}')
          AND TRY_CAST(substr(source_file, 9, 2) AS INTEGER) BETWEEN 1 AND 12
          AND TRY_CAST(substr(source_file, 5, 4) AS INTEGER) >= 1
         THEN make_date(TRY_CAST(substr(source_file, 5, 4) AS INTEGER),
                        TRY_CAST(substr(source_file, 9, 2) AS INTEGER), 1)
    END AS month,
    *
  FROM rx_lines
),
in_range AS (
  SELECT * FROM lines WHERE month BETWEEN DATE '2014-01-01' AND DATE '2023-02-01'
),
kept AS (
  SELECT * FROM in_range
  WHERE PRACTICE_CODE IS NOT NULL AND NOT ends_with(PRACTICE_CODE, '998')
),
rollup AS (
  SELECT BNF_CODE AS bnf_code, BNF_CHAPTER_PLUS_CODE AS bnf_chapter,
         left(BNF_CODE, 2) AS bnf_chapter_code, left(BNF_CODE, 4) AS bnf_section_code,
         left(BNF_CODE, 6) AS bnf_subsection_code, BNF_DESCRIPTION AS bnf_name,
         CAST(sum(ITEMS) AS BIGINT) AS items,
         CAST(sum(NIC) AS DECIMAL(28, 2)) AS net_cost,
         CAST(sum(ACTUAL_COST) AS DECIMAL(28, 5)) AS actual_cost,
         sum(TOTAL_QUANTITY) AS quantity,
         month
  FROM kept
  GROUP BY month, BNF_CODE, BNF_CHAPTER_PLUS_CODE, BNF_DESCRIPTION
),
pop_file AS (
  SELECT DISTINCT CAST(CDID AS INTEGER) AS year,
         TRY_CAST(NULLIF(trim(ENPOP), '') AS BIGINT) AS population
  FROM pop_estimates WHERE regexp_full_match(CDID, '[0-9]{4}')
),
population AS (
  SELECT year, population, 'file' AS source FROM pop_file
  UNION ALL
  SELECT y, CAST(56550138 AS BIGINT), 'assumed' FROM (VALUES (2022), (2023)) v(y)
  WHERE y NOT IN (SELECT year FROM pop_file)
),
fact AS (
  SELECT r.*, CAST(year(r.month) AS INTEGER) AS year, p.population
  FROM rollup r JOIN population p ON year(r.month) = p.year
),
cohort_defs(cohort, inc, exsa, lqd) AS (VALUES
  ('exsa_spending-05', '05', true, false),
  ('exsa_spending-0501', '0501', true, false),
  ('exsa_spending-050101', '050101', true, false),
  ('spending-05', '05', false, false),
  ('spending-0501', '0501', false, false),
  ('spending-050101', '050101', false, false),
  ('spending-0501013B0', '0501013B0', false, false),
  ('spending-0502', '0502', false, false),
  ('lqd_exsa_spending-05', '05', true, true),
  ('lqd_exsa_spending-0501', '0501', true, true),
  ('lqd_exsa_spending-050101', '050101', true, true),
  ('lqd_spending-05', '05', false, true),
  ('lqd_spending-0501', '0501', false, true),
  ('lqd_spending-050101', '050101', false, true),
  ('lqd_spending-0501013B0', '0501013B0', false, true),
  ('lqd_spending-0502', '0502', false, true)
),
fact_flags AS (
  SELECT f.*,
         upper(bnf_code) AS ucode,
         (starts_with(upper(bnf_code), '0501011P0') OR starts_with(upper(bnf_code), '0501050B0')
          OR starts_with(upper(bnf_code), '0501050C0')) AS strep_a,
         (regexp_matches(bnf_name, ' susp |suspension|drop|solution| soln |[0-9].ml')
          AND NOT regexp_matches(bnf_name, ' cap | tab | capsule|tablet')) AS liquid
  FROM fact f
),
tagged AS (
  SELECT c.cohort, f.*
  FROM fact_flags f JOIN cohort_defs c
    ON starts_with(f.ucode, c.inc)
   AND (NOT c.exsa OR NOT f.strep_a)
   AND (NOT c.lqd OR f.liquid)
),
series AS (
  SELECT cohort, month AS date, CAST(sum(items) AS BIGINT) AS items,
         CASE WHEN population = 0 THEN NULL
              ELSE 1000 * CAST(sum(items) AS DOUBLE) / population END AS ItemsPer1000
  FROM tagged
  GROUP BY cohort, month, population
)
"""


def with_base(select: str) -> str:
    """A full query: the shared expressions followed by ``select``."""
    return "WITH " + BASE_CTES.strip() + "\n" + select.strip()
