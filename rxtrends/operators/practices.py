"""Practice-level views: the grain that the product rollup sums away.

One practice can hold a large share of all lines. Every aggregation here is
keyed by (practice, month) or coarser and Spark aggregates partially before
the shuffle, so the hot practice reaches each reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxtrends.functions.codes import UNATTRIBUTED_PRACTICE_SUFFIX, code_prefix_candidates
from rxtrends.functions.rates import per_1000, safe_ratio
from rxtrends.operators.cohorts import BASE_COHORTS, Cohort


def exclusion_audit(lines: DataFrame, suffix: str = UNATTRIBUTED_PRACTICE_SUFFIX) -> DataFrame:
    """Per month: lines and items removed by the practice exclusion, and kept."""
    practice = F.col("practice_code")
    is_null = practice.isNull()
    is_998 = practice.isNotNull() & practice.endswith(suffix)
    kept = practice.isNotNull() & ~practice.endswith(suffix)

    def lines_where(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    def items_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("items"))), F.lit(0)).cast("bigint")

    return lines.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines_total"),
        lines_where(is_998).alias("lines_998"),
        lines_where(is_null).alias("lines_null"),
        lines_where(kept).alias("lines_kept"),
        items_where(is_998).alias("items_998"),
        items_where(is_null).alias("items_null"),
        items_where(kept).alias("items_kept"),
    )


def practice_monthly_totals(kept: DataFrame) -> DataFrame:
    """Lines, items, net cost and distinct products per practice and month."""
    return kept.groupBy("practice_code", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("nic").alias("net_cost"),
        F.countDistinct(F.upper("bnf_code")).alias("n_products"),
    )


def tag_base_cohorts(kept: DataFrame, cohorts: Sequence[Cohort] = BASE_COHORTS) -> DataFrame:
    """Kept lines once per base cohort whose prefix their upper-cased code has."""
    tags = F.array_compact(
        F.array(*[F.when(c.predicate(F.col("bnf_code")), F.lit(c.cohort_id)) for c in cohorts])
    )
    prefixes = sorted({p for c in cohorts for p in c.include})
    return kept.where(code_prefix_candidates("bnf_code", prefixes)).withColumn(
        "cohort", F.explode(tags)
    )


def practice_cohort_items(kept: DataFrame, cohorts: Sequence[Cohort] = BASE_COHORTS) -> DataFrame:
    """Yearly items, lines and active months per practice and base cohort."""
    tagged = tag_base_cohorts(kept, cohorts)
    return tagged.groupBy("practice_code", "cohort", F.year("month").cast("int").alias("year")).agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("month").cast("int").alias("months"),
    )


def monthly_list_sizes(sites: DataFrame) -> DataFrame:
    """``practice_code, list_month, patients``: patients over all sites of a practice in each month.

    Rows identical in every column count once. A month in which a site has no
    number is left out, as its sum would be too small.
    """
    counted = sites.distinct().groupBy(
        F.col("PRACTICE_CODE").alias("practice_code"), F.to_date(F.col("YEAR_MONTH").cast("string"), "yyyyMM").alias("list_month")
    )
    sums = counted.agg(F.sum("REGISTERED_PATIENTS").alias("patients"), F.bool_or(F.col("REGISTERED_PATIENTS").isNull()).alias("_gap"))
    return sums.where("not _gap").drop("_gap")


def practice_cohort_rates(kept: DataFrame, sites: DataFrame, cohorts: Sequence[Cohort] = BASE_COHORTS) -> DataFrame:
    """Monthly items per 1,000 patients for each practice and base cohort, by the latest list size known by then.

    List sizes and sums stand in one sequence per practice, in which each sum
    takes the last list size before it. A practice has a few rows a month there,
    however many lines it has.
    """
    sums = tag_base_cohorts(kept, cohorts).groupBy("practice_code", "cohort", "month").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items")
    )
    lists = monthly_list_sizes(sites).select(
        "practice_code", F.col("list_month").alias("month"), F.struct("list_month", "patients").alias("_list")
    )
    known = Window.partitionBy("practice_code").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sums.unionByName(lists, allowMissingColumns=True).withColumn("_list", F.max("_list").over(known))
    return rows.where("cohort is not null").select(
        "practice_code",
        "cohort",
        "month",
        "items",
        "_list.list_month",
        "_list.patients",
        per_1000("items", "_list.patients").alias("ItemsPer1000"),
    )


def practice_activity(kept: DataFrame) -> DataFrame:
    """Per month: practices prescribing, and those seen for the first or last time."""
    active = kept.select("practice_code", "month").distinct()
    span = active.groupBy("practice_code").agg(
        F.min("month").alias("_first"), F.max("month").alias("_last")
    )
    flagged = active.join(span, "practice_code")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_practices"),
        F.count(F.when(F.col("month") == F.col("_first"), F.lit(1))).cast("bigint").alias("n_first"),
        F.count(F.when(F.col("month") == F.col("_last"), F.lit(1))).cast("bigint").alias("n_last"),
    )


def care_board_infection_items(kept: DataFrame) -> DataFrame:
    """Infection-chapter items, practices and items per practice per care board and month.

    ``kept`` needs ``icb_code`` besides the scanned columns.
    """
    rows = kept.where(F.col("bnf_code").startswith("05"))
    agg = rows.groupBy(F.col("icb_code"), "month").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.countDistinct("practice_code").alias("practices"),
    )
    return agg.select(
        "icb_code",
        "month",
        "items",
        "practices",
        safe_ratio("items", "practices").alias("items_per_practice"),
    )


def approx_cohort_practices(
    kept: DataFrame, cohorts: Sequence[Cohort] = BASE_COHORTS, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct practices per base cohort and month (HyperLogLog++).

    Each group keeps a fixed-size sketch merged across tasks, so the cost does
    not grow with the number of practices. ``rsd`` 0.01 is the relative
    standard deviation; small counts are close to exact.
    """
    tagged = tag_base_cohorts(kept, cohorts)
    return tagged.groupBy("cohort", "month").agg(
        F.approx_count_distinct("practice_code", rsd).cast("double").alias("practices")
    )


def yearly_board_populations(boards: DataFrame) -> DataFrame:
    """``icb_code``, ``year`` and ``population`` from one row per board with a column ``POP_yyyy`` per year.

    Missing and zero figures are left out.
    """
    years = [c for c in boards.columns if c.startswith("POP_") and c[4:].isdigit()]
    figures = F.array(
        *[F.struct(F.lit(int(c[4:])).alias("year"), F.col(c).cast("bigint").alias("population")) for c in years]
    )
    return boards.select(F.col("ICB_CODE").alias("icb_code"), F.inline(figures)).where("population > 0")


def care_board_rates(kept: DataFrame, boards: DataFrame, cohorts: Sequence[Cohort] = BASE_COHORTS) -> DataFrame:
    """Yearly items per 1,000 residents for each care board and base cohort, and for all boards together.

    ``kept`` needs ``icb_code`` besides the scanned columns. A board without a
    population in a year counts nowhere in that year, not even in the rate of
    all boards.
    """
    populations = yearly_board_populations(boards).withColumn(
        "_everyone", F.sum("population").over(Window.partitionBy("year"))
    )
    items = (
        tag_base_cohorts(kept, cohorts)
        .groupBy("icb_code", "cohort", F.year("month").alias("year"))
        .agg(F.coalesce(F.sum("items"), F.lit(0)).alias("items"))
    )
    all_items = F.sum("items").over(Window.partitionBy("cohort", "year"))
    return items.join(populations, ["icb_code", "year"]).select(
        "icb_code", "cohort", "year", "items", "population",
        per_1000("items", "population").alias("ItemsPer1000"),
        per_1000(all_items, "_everyone").alias("all_boards_rate"),
    )


def patients_per_month(lists: DataFrame) -> DataFrame:
    """``practice_code``, ``month``, ``patients`` and ``icb_code``: site lists summed per practice, repeats once.

    Practice-months without patients are left out.
    """
    month = F.make_date((F.col("YEAR_MONTH") / 100).cast("int"), F.col("YEAR_MONTH") % 100, F.lit(1))
    return (
        lists.distinct()
        .groupBy(F.col("PRACTICE_CODE").alias("practice_code"), month.alias("month"))
        .agg(F.sum("REGISTERED_PATIENTS").alias("patients"), F.min("ICB_CODE").alias("icb_code"))
        .where("patients > 0")
    )


def rate_outliers(kept: DataFrame, patients: DataFrame, prefix: str = "0501") -> DataFrame:
    """Practices whose yearly items per patient lie outside their care board's distribution.

    ``rate`` is items of codes starting with ``prefix`` per patient and year.
    ``position`` tells whether it lies more than 1.5 interquartile ranges beyond
    the board's quartiles. Only months with patients count; a practice belongs to
    the board of its latest such month in the year.
    """
    items = (
        kept.where(F.col("bnf_code").startswith(prefix)).groupBy("practice_code", "month").agg(F.sum("items").alias("items"))
    )
    yearly = (
        patients.join(items, ["practice_code", "month"], "left")
        .groupBy("practice_code", F.year("month").alias("year"))
        .agg(
            F.max_by("icb_code", "month").alias("icb_code"),
            F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
            F.sum("patients").alias("patient_months"),
        )
        .withColumn("rate", 12 * F.col("items") / F.col("patient_months"))
    )
    quartiles = F.percentile("rate", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    board = Window.partitionBy("icb_code", "year")
    q1, median, q3 = (F.col("_quartiles")[i] for i in range(3))
    reach = 1.5 * (q3 - q1)
    return yearly.withColumn("_quartiles", quartiles.over(board)).select(
        "practice_code", "year", "icb_code", "items", "patient_months", "rate",
        q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        F.when(F.col("rate") > q3 + reach, "high").when(F.col("rate") < q1 - reach, "low").otherwise("inside").alias("position"),
    )
