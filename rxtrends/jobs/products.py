"""Jobs over products: liquid classification, code dimension, totals per level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtrends.functions.periods import month_from_file_name
from rxtrends.jobs.inputs import analysis_lines, fact_rows, landed_lines, population_rows, rollup_rows
from rxtrends.jobs.expected_sql import with_base
from rxtrends.operators import clusters, products
from rxtrends.operators.fact import build_fact
from rxtrends.operators.shifts import chemical_level_shifts as shifts_of_lines


def liquid_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct description with its liquid class."""
    return products.liquid_products(landed_lines(spark, tables_dir))


_LIQUID = (
    "(regexp_matches({c}, ' susp |suspension|drop|solution| soln |[0-9].ml') "
    "AND NOT regexp_matches({c}, ' cap | tab | capsule|tablet'))"
)

LIQUID_PRODUCTS_SQL = f"""
SELECT DISTINCT BNF_DESCRIPTION AS bnf_name, {_LIQUID.format(c='BNF_DESCRIPTION')} AS liquid
FROM rx_lines WHERE BNF_DESCRIPTION IS NOT NULL
"""


def liquid_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions whose liquid class depends on letter case."""
    return products.liquid_rule_disagreements(landed_lines(spark, tables_dir))


LIQUID_RULE_DISAGREEMENTS_SQL = f"""
SELECT * FROM (
  SELECT BNF_DESCRIPTION AS bnf_name, {_LIQUID.format(c='BNF_DESCRIPTION')} AS liquid,
         {_LIQUID.format(c='lower(BNF_DESCRIPTION)')} AS liquid_folded, count(*) AS lines
  FROM rx_lines WHERE BNF_DESCRIPTION IS NOT NULL GROUP BY BNF_DESCRIPTION
) t WHERE liquid <> liquid_folded
"""


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes seen under more than one description or chapter label."""
    return products.description_variants(analysis_lines(spark, tables_dir))


DESCRIPTION_VARIANTS_SQL = with_base(
    """
, counts AS (
  SELECT BNF_CODE AS bnf_code, count(DISTINCT BNF_DESCRIPTION) AS n_descriptions,
         count(DISTINCT BNF_CHAPTER_PLUS_CODE) AS n_labels
  FROM kept GROUP BY BNF_CODE
),
firsts AS (
  SELECT BNF_CODE AS bnf_code, 'd' AS kind, BNF_DESCRIPTION AS v, min(month) AS fm
  FROM kept WHERE BNF_DESCRIPTION IS NOT NULL GROUP BY BNF_CODE, BNF_DESCRIPTION
  UNION ALL
  SELECT BNF_CODE, 'l', BNF_CHAPTER_PLUS_CODE, min(month)
  FROM kept WHERE BNF_CHAPTER_PLUS_CODE IS NOT NULL GROUP BY BNF_CODE, BNF_CHAPTER_PLUS_CODE
),
ranked AS (
  SELECT bnf_code, fm, row_number() OVER (PARTITION BY bnf_code, kind ORDER BY fm, v) AS rn
  FROM firsts
)
SELECT c.bnf_code, c.n_descriptions, c.n_labels,
       (SELECT min(fm) FROM ranked r WHERE r.bnf_code = c.bnf_code AND r.rn = 2) AS first_variant_month
FROM counts c WHERE c.n_descriptions > 1 OR c.n_labels > 1
"""
)


def code_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: each code, its prefixes, months seen and description count."""
    landed = landed_lines(spark, tables_dir)
    lines = landed.select(
        month_from_file_name(F.col("source_file")).alias("month"),
        F.col("BNF_CODE").alias("bnf_code"),
        F.col("BNF_DESCRIPTION").alias("bnf_name"),
    )
    return products.code_hierarchy(lines)


CODE_HIERARCHY_SQL = with_base(
    """
SELECT BNF_CODE AS bnf_code, left(BNF_CODE, 2) AS chapter_code, left(BNF_CODE, 4) AS section_code,
       left(BNF_CODE, 6) AS subsection_code, left(BNF_CODE, 9) AS chemical_code,
       min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT BNF_DESCRIPTION) AS n_descriptions
FROM lines GROUP BY BNF_CODE
"""
)


def chapter_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, costs, quantity and rate per chapter code and month."""
    return products.chapter_monthly_totals(fact_rows(spark, tables_dir))


CHAPTER_MONTHLY_TOTALS_SQL = with_base(
    """
SELECT bnf_chapter_code, month, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(net_cost) AS DECIMAL(38, 2)) AS net_cost,
       CAST(sum(actual_cost) AS DECIMAL(38, 5)) AS actual_cost, sum(quantity) AS quantity,
       count(DISTINCT bnf_chapter) AS n_labels,
       CASE WHEN population = 0 THEN NULL
            ELSE 1000 * CAST(sum(items) AS DOUBLE) / population END AS ItemsPer1000
FROM fact GROUP BY bnf_chapter_code, month, population
"""
)


def chemical_monthly_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, costs and rate per chemical and month."""
    return products.chemical_monthly_items(fact_rows(spark, tables_dir))


CHEMICAL_MONTHLY_ITEMS_SQL = with_base(
    """
SELECT left(upper(bnf_code), 9) AS chemical_code, month, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(net_cost) AS DECIMAL(38, 2)) AS net_cost,
       CAST(sum(actual_cost) AS DECIMAL(38, 5)) AS actual_cost,
       CASE WHEN population = 0 THEN NULL
            ELSE 1000 * CAST(sum(items) AS DOUBLE) / population END AS ItemsPer1000
FROM fact GROUP BY left(upper(bnf_code), 9), month, population
"""
)


def top_chemicals_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five chemicals with most items in each section and year."""
    return products.top_chemicals_per_section(fact_rows(spark, tables_dir))


TOP_CHEMICALS_PER_SECTION_SQL = with_base(
    """
, per_chem AS (
  SELECT left(upper(bnf_code), 4) AS section_code, year, left(upper(bnf_code), 9) AS chemical_code,
         CAST(sum(items) AS BIGINT) AS items
  FROM fact GROUP BY 1, 2, 3
)
SELECT section_code, year, rank, chemical_code, items FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY section_code, year
                                    ORDER BY items DESC NULLS LAST, chemical_code) AS INTEGER) AS rank
  FROM per_chem) t
WHERE rank <= 5
"""
)


def cost_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and actual cost per item for each section and month."""
    return products.cost_per_item(fact_rows(spark, tables_dir))


COST_PER_ITEM_SQL = with_base(
    """
SELECT bnf_section_code, month, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(net_cost) AS DECIMAL(38, 2)) AS net_cost,
       CAST(sum(actual_cost) AS DECIMAL(38, 5)) AS actual_cost,
       CASE WHEN sum(items) IS NULL OR sum(items) = 0 THEN NULL
            ELSE CAST(sum(net_cost) AS DOUBLE) / sum(items) END AS net_per_item,
       CASE WHEN sum(items) IS NULL OR sum(items) = 0 THEN NULL
            ELSE CAST(sum(actual_cost) AS DOUBLE) / sum(items) END AS actual_per_item
FROM fact GROUP BY bnf_section_code, month
"""
)


def net_cost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net ingredient cost per 1,000 people per chapter code and month."""
    return products.net_cost_rate(fact_rows(spark, tables_dir))


NET_COST_RATE_SQL = with_base(
    """
SELECT bnf_chapter_code, month, CAST(sum(net_cost) AS DECIMAL(38, 2)) AS net_cost, population,
       CASE WHEN population = 0 THEN NULL
            ELSE 1000 * CAST(sum(net_cost) AS DOUBLE) / population END AS cost_per_1000
FROM fact GROUP BY bnf_chapter_code, month, population
"""
)


def approx_items_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of items per line, per chapter and year."""
    return products.items_quantiles(analysis_lines(spark, tables_dir))


def seasonal_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemicals grouped into three clusters by the shape of their yearly season."""
    lines = analysis_lines(spark, tables_dir, "2014-01", "2022-12")
    return clusters.cluster_profiles(clusters.seasonal_profiles(lines), k=3)


def chemical_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month shift of items between the chemicals of each section, to see substitution in shortages."""
    return products.chemical_switching(fact_rows(spark, tables_dir))


CHEMICAL_SWITCHING_SQL = with_base(
    """
, monthly AS (
  SELECT left(upper(bnf_code), 9) AS chem, left(upper(bnf_code), 4) AS sec, month, coalesce(sum(items), 0) AS n
  FROM fact GROUP BY ALL
),
sections AS (SELECT sec, month, sum(n) AS total FROM monthly GROUP BY ALL),
pairs AS (
  SELECT now.sec, now.month, now.total, old.total AS old_total
  FROM sections now JOIN sections old ON now.sec = old.sec AND old.month = now.month - INTERVAL 1 MONTH
  WHERE now.total > 0 AND old.total > 0
),
moves AS (
  SELECT p.*, c.chem, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS old_n
  FROM pairs p JOIN (SELECT DISTINCT sec, chem FROM monthly) c ON c.sec = p.sec
  LEFT JOIN monthly a ON a.chem = c.chem AND a.month = p.month
  LEFT JOIN monthly b ON b.chem = c.chem AND b.month = p.month - INTERVAL 1 MONTH
)
SELECT sec AS section_code, month, chem AS chemical_code, CAST(n AS BIGINT) AS items, CAST(old_n AS BIGINT) AS prev_items,
       n / total AS share, old_n / old_total AS prev_share, n / total - old_n / old_total AS share_change,
       sum(abs(n / total - old_n / old_total)) OVER (PARTITION BY sec, month) / 2 AS moved
FROM moves WHERE n <> 0 OR old_n <> 0
"""
)


def spend_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each section's yearly growth in net cost, split into volume, price and product mix, 2014 to 2022."""
    rollup = rollup_rows(spark, tables_dir, "2014-01", "2022-12")
    return products.spend_growth_drivers(build_fact(rollup, population_rows(spark, tables_dir)))


SPEND_GROWTH_DRIVERS_SQL = with_base(
    """
, yearly AS (
  SELECT upper(bnf_code) AS code, left(upper(bnf_code), 4) AS sec, year,
         coalesce(sum(items), 0) AS n, coalesce(sum(net_cost), 0) AS cost
  FROM fact WHERE year <= 2022 GROUP BY ALL
),
sections AS (SELECT sec, year, sum(n) AS n, sum(cost) AS cost FROM yearly GROUP BY ALL),
prices AS (
  SELECT a.sec, a.year, CAST(sum(a.cost) AS DOUBLE) / nullif(sum(a.n * (CAST(b.cost AS DOUBLE) / b.n)), 0) AS price
  FROM yearly a JOIN yearly b ON a.code = b.code AND b.year = a.year - 1
  WHERE a.n > 0 AND b.n > 0 GROUP BY ALL
)
SELECT a.sec AS section_code, a.year, CAST(a.cost AS DECIMAL(38, 2)) AS net_cost,
       CAST(a.cost AS DOUBLE) / CAST(b.cost AS DOUBLE) AS growth, a.n / b.n AS volume, p.price,
       (CAST(a.cost AS DOUBLE) / CAST(b.cost AS DOUBLE)) / nullif(a.n / b.n * p.price, 0) AS mix
FROM sections a JOIN sections b ON a.sec = b.sec AND b.year = a.year - 1
LEFT JOIN prices p ON p.sec = a.sec AND p.year = a.year
WHERE a.n > 0 AND b.n > 0 AND a.cost > 0 AND b.cost > 0
"""
)


def chemical_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a chemical's share of all items moved to a lasting new level."""
    return shifts_of_lines(analysis_lines(spark, tables_dir))
