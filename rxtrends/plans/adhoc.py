"""Ad-hoc SQL over the published tables.

The fact table is served as the view ``prescriptions`` and the cohort
series as ``series``; user SQL runs in Spark's dialect with named
parameters, so values never need splicing into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxtrends.plans.publish import read_series_table, register_fact_view

SERIES_VIEW = "series"


def register_views(spark: SparkSession, root: str, series_path: str | None = None) -> None:
    """Register ``prescriptions`` (latest published fact table) and, if given, ``series``."""
    register_fact_view(spark, root)
    if series_path:
        read_series_table(spark, series_path).createOrReplaceTempView(SERIES_VIEW)


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run ``text`` with named parameters (``:name`` markers) against the registered views."""
    return spark.sql(text, args=params or None)


# Items and net cost per chapter and year, with the chapter's share of the
# year's items; a typical question asked of the fact table.
YEARLY_CHAPTER_ITEMS_TEXT = """
SELECT year, bnf_chapter_code,
       CAST(sum(items) AS BIGINT) AS items,
       sum(net_cost) AS net_cost,
       try_divide(CAST(sum(items) AS DOUBLE), sum(sum(items)) OVER (PARTITION BY year)) AS share_of_year
FROM prescriptions
WHERE year BETWEEN :first_year AND :last_year
GROUP BY year, bnf_chapter_code
"""

# Each cohort's share of everything prescribed in a month, over both views.
SERIES_SHARE_TEXT = """
SELECT s.cohort, s.date, s.items, p.all_items,
       try_divide(CAST(s.items AS DOUBLE), p.all_items) AS share
FROM series s
LEFT JOIN (SELECT month, CAST(sum(items) AS BIGINT) AS all_items FROM prescriptions GROUP BY month) p
  ON p.month = s.date
WHERE year(s.date) BETWEEN :first_year AND :last_year
"""
