"""Monthly rollup: raw lines summed across practices per product and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.codes import (
    CHAPTER_LEN,
    SECTION_LEN,
    SUBSECTION_LEN,
    UNATTRIBUTED_PRACTICE_SUFFIX,
    hierarchy_prefix,
    practice_kept,
)
from rxtrends.schemas import ROLLUP_COLUMNS


def kept_lines(lines: DataFrame, suffix: str = UNATTRIBUTED_PRACTICE_SUFFIX) -> DataFrame:
    """Scanned raw lines whose practice code is not null and does not end in ``suffix``."""
    return lines.where(practice_kept("practice_code", suffix))


def with_hierarchy(df: DataFrame, code: str = "bnf_code") -> DataFrame:
    """Add the chapter, section and subsection codes (first 2, 4, 6 characters)."""
    return df.withColumns(
        {
            "bnf_chapter_code": hierarchy_prefix(code, CHAPTER_LEN),
            "bnf_section_code": hierarchy_prefix(code, SECTION_LEN),
            "bnf_subsection_code": hierarchy_prefix(code, SUBSECTION_LEN),
        }
    )


def monthly_rollup(lines: DataFrame, suffix: str = UNATTRIBUTED_PRACTICE_SUFFIX) -> DataFrame:
    """Sum scanned raw lines of kept practices per month and product.

    The key is the month and the code, chapter label and description exactly
    as given, so one code with two descriptions gives two rows and a null
    label is a value of its own. Items, costs and quantity are summed over
    every kept line, repeated lines included, nulls skipped. Money stays
    decimal so sums do not depend on partitioning.

    Spark aggregates partially before the shuffle, so a practice holding a
    large share of the lines only adds rows to each task's hash table, not
    to one reducer.
    """
    summed = (
        kept_lines(lines, suffix)
        .groupBy("month", "bnf_code", "bnf_chapter", "bnf_name")
        .agg(
            F.sum("items").alias("items"),
            F.sum("nic").alias("net_cost"),
            F.sum("actual_cost").alias("actual_cost"),
            F.sum("total_quantity").alias("quantity"),
        )
    )
    return with_hierarchy(summed).select(*ROLLUP_COLUMNS)
