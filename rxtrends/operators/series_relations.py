"""Relations between cohort series: shares, gaps and nesting laws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.codes import code_starts_with_any
from rxtrends.functions.liquid import is_liquid
from rxtrends.functions.rates import safe_ratio
from rxtrends.operators.cohorts import (
    LIQUID_ID_PREFIX,
    STANDARD_COHORTS,
    STREP_A_CHEMICALS,
    Cohort,
)


def liquid_share(series: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS) -> DataFrame:
    """Per base cohort and month: items, liquid twin's items (0 if none) and the share."""
    bases = [c.cohort_id for c in cohorts if not c.liquid_only]
    base = series.where(F.col("cohort").isin(bases)).select("cohort", "date", "items")
    twin = series.where(F.col("cohort").startswith(LIQUID_ID_PREFIX)).select(
        F.substr("cohort", F.lit(len(LIQUID_ID_PREFIX) + 1)).alias("cohort"),
        "date",
        F.col("items").alias("liquid_items"),
    )
    joined = base.join(twin, ["cohort", "date"], "left")
    liquid = F.coalesce(F.col("liquid_items"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort",
        "date",
        "items",
        liquid.alias("liquid_items"),
        safe_ratio(liquid, "items").alias("liquid_share"),
    )


def strep_a_gap(fact: DataFrame) -> DataFrame:
    """Per month and variant ('all', 'liquid'): Strep A items, antibacterial items, share."""
    antibac = fact.where(code_starts_with_any("bnf_code", ["0501"]))
    strep = code_starts_with_any("bnf_code", STREP_A_CHEMICALS)
    flagged = antibac.select(
        "month",
        "items",
        strep.alias("_strep"),
        F.coalesce(is_liquid("bnf_name"), F.lit(False)).alias("_liquid"),
    )
    variants = flagged.withColumn(
        "variant",
        F.explode(
            F.array_compact(F.array(F.lit("all"), F.when(F.col("_liquid"), F.lit("liquid"))))
        ),
    )
    agg = variants.groupBy("month", "variant").agg(
        F.coalesce(F.sum(F.when(F.col("_strep"), F.col("items"))), F.lit(0))
        .cast("bigint")
        .alias("strep_a_items"),
        F.sum("items").cast("bigint").alias("antibacterial_items"),
    )
    return agg.select(
        "month",
        "variant",
        "strep_a_items",
        "antibacterial_items",
        safe_ratio("strep_a_items", "antibacterial_items").alias("share"),
    )


def month_gaps(
    series: DataFrame,
    fact_months: DataFrame,
    months: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
) -> DataFrame:
    """Cohort months of the range without a series row, and whether facts exist then.

    ``months`` is the range (``month``); ``fact_months`` the distinct months
    with any fact row. The cohort list is a literal array exploded onto the
    range, so no join multiplies data-sized inputs.
    """
    ids = F.array(*[F.lit(c.cohort_id) for c in cohorts])
    grid = months.select("month", F.explode(ids).alias("cohort"))
    present = series.select("cohort", F.col("date").alias("month"))
    missing = grid.join(present, ["cohort", "month"], "left_anti")
    has = fact_months.select("month", F.lit(True).alias("has_lines"))
    return missing.join(has, "month", "left").select(
        "cohort", "month", F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines")
    )


# Nesting laws between the cohorts: (rule, left cohort, right cohorts to sum
# on the right side, comparison). Checked for the ids as written and again
# with every id prefixed lqd_.
_NESTING_RULES = [
    ("amox_le_pen", "spending-0501013B0", "<=", ["spending-050101"], []),
    ("pen_le_antibac", "spending-050101", "<=", ["spending-0501"], []),
    ("antibac_antifungal_le_infections", "spending-0501", "<=", ["spending-05"], ["spending-0502"]),
    ("exsa_le_base", "exsa_spending-05", "<=", ["spending-05"], []),
    ("exsa_le_base", "exsa_spending-0501", "<=", ["spending-0501"], []),
    ("exsa_le_base", "exsa_spending-050101", "<=", ["spending-050101"], []),
    ("amox_le_exsa_pen", "spending-0501013B0", "<=", ["exsa_spending-050101"], []),
]


def _items(col: str) -> Column:
    return F.coalesce(F.col(f"`{col}`"), F.lit(0)).cast("bigint")


def cohort_invariants(series: DataFrame) -> DataFrame:
    """Every violated nesting law per month: ``month, rule, left_cohort, left_items, right_items``.

    The series is pivoted to one row per month with one column per cohort
    (a missing cohort-month counts 0), then every law is a column
    expression over that row; violations are unpivoted by ``stack``.
    """
    ids = [c.cohort_id for c in STANDARD_COHORTS]
    wide = series.groupBy(F.col("date").alias("month")).pivot("cohort", ids).agg(F.sum("items"))
    checks = []
    for prefix in ("", LIQUID_ID_PREFIX):
        for rule, left, _, right, extra_left in _NESTING_RULES:
            lhs = _items(prefix + left)
            for e in extra_left:
                lhs = lhs + _items(prefix + e)
            rhs = _items(prefix + right[0])
            checks.append((rule, prefix + left, lhs, rhs, lhs <= rhs))
        # Removing the Strep A chemicals takes the same count from 05 and 0501.
        lhs = _items(prefix + "spending-05") - _items(prefix + "exsa_spending-05")
        rhs = _items(prefix + "spending-0501") - _items(prefix + "exsa_spending-0501")
        checks.append(("same_exclusion", prefix + "spending-05", lhs, rhs, lhs == rhs))
    for c in STANDARD_COHORTS:
        if c.liquid_only:
            twin = c.cohort_id[len(LIQUID_ID_PREFIX):]
            lhs, rhs = _items(c.cohort_id), _items(twin)
            checks.append(("lqd_le_twin", c.cohort_id, lhs, rhs, lhs <= rhs))
    structs = [
        F.when(
            ~ok,
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(left).alias("left_cohort"),
                lhs.alias("left_items"),
                rhs.alias("right_items"),
            ),
        )
        for rule, left, lhs, rhs, ok in checks
    ]
    failed = wide.select("month", F.explode(F.array_compact(F.array(*structs))).alias("v"))
    return failed.select("month", "v.rule", "v.left_cohort", "v.left_items", "v.right_items")
