"""Product-level views: the code dimension, liquid classification, totals per level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxtrends.functions.codes import (
    CHAPTER_LEN,
    CHEMICAL_LEN,
    SECTION_LEN,
    SUBSECTION_LEN,
    hierarchy_prefix,
)
from rxtrends.functions.liquid import is_liquid
from rxtrends.functions.materialize import materialize
from rxtrends.functions.rates import per_1000, safe_ratio


def liquid_products(descriptions: DataFrame, column: str = "BNF_DESCRIPTION") -> DataFrame:
    """One row per distinct non-null description: ``bnf_name``, ``liquid``."""
    names = descriptions.select(F.col(column).alias("bnf_name")).where(
        F.col("bnf_name").isNotNull()
    ).distinct()
    return names.select("bnf_name", is_liquid("bnf_name").alias("liquid"))


def liquid_rule_disagreements(lines: DataFrame, column: str = "BNF_DESCRIPTION") -> DataFrame:
    """Descriptions whose liquid class changes when the text is lower-cased, with line counts.

    Lines are counted per description first (partial aggregation), so the
    rule runs once per distinct text.
    """
    counts = (
        lines.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("bnf_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    classified = counts.select(
        "bnf_name",
        is_liquid("bnf_name").alias("liquid"),
        is_liquid("bnf_name", fold_case=True).alias("liquid_folded"),
        "lines",
    )
    return classified.where(F.col("liquid") != F.col("liquid_folded"))


def _second_first_month(firsts: DataFrame, value: str) -> DataFrame:
    """Per code, the month by which a second distinct non-null ``value`` has appeared."""
    per_value = firsts.where(F.col(value).isNotNull()).groupBy("bnf_code", value).agg(
        F.min("_fm").alias("_fm")
    )
    w = Window.partitionBy("bnf_code").orderBy("_fm", value)
    return (
        per_value.select("bnf_code", "_fm", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == 2)
        .select("bnf_code", F.col("_fm").alias("_variant"))
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """Codes seen with more than one description or chapter label.

    ``lines`` are scanned lines (``month``, ``bnf_code``, ``bnf_name``,
    ``bnf_chapter``). Values compare exactly. ``first_variant_month`` is the
    first month by which the code has shown a second distinct description
    or label, which is the month its wording first differs from the wording
    of its earliest month.

    Raw lines pass through a single partial aggregation to their distinct
    (code, description, label) combinations with the first month of each;
    every later step, including the window per code, runs on that small
    table, which is materialised once so the raw lines are scanned once.
    """
    firsts = materialize(
        lines.groupBy("bnf_code", "bnf_name", "bnf_chapter").agg(F.min("month").alias("_fm"))
    )
    counts = firsts.groupBy("bnf_code").agg(
        F.countDistinct("bnf_name").alias("n_descriptions"),
        F.countDistinct("bnf_chapter").alias("n_labels"),
    ).where((F.col("n_descriptions") > 1) | (F.col("n_labels") > 1))
    variants = (
        _second_first_month(firsts, "bnf_name")
        .unionByName(_second_first_month(firsts, "bnf_chapter"))
        .groupBy("bnf_code")
        .agg(F.min("_variant").alias("first_variant_month"))
    )
    return counts.join(variants, "bnf_code", "left").select(
        "bnf_code", "n_descriptions", "n_labels", "first_variant_month"
    )


def code_hierarchy(lines: DataFrame) -> DataFrame:
    """One row per distinct code as given, its prefixes, first and last month, descriptions."""
    per_code = lines.groupBy("bnf_code").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.countDistinct("bnf_name").alias("n_descriptions"),
    )
    return per_code.select(
        "bnf_code",
        hierarchy_prefix("bnf_code", CHAPTER_LEN).alias("chapter_code"),
        hierarchy_prefix("bnf_code", SECTION_LEN).alias("section_code"),
        hierarchy_prefix("bnf_code", SUBSECTION_LEN).alias("subsection_code"),
        hierarchy_prefix("bnf_code", CHEMICAL_LEN).alias("chemical_code"),
        "first_month",
        "last_month",
        "n_descriptions",
    )


def chapter_monthly_totals(fact: DataFrame) -> DataFrame:
    """Items, costs, quantity, label count and rate per chapter code and month."""
    agg = fact.groupBy("bnf_chapter_code", "month", "population").agg(
        F.sum("items").alias("items"),
        F.sum("net_cost").alias("net_cost"),
        F.sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").alias("quantity"),
        F.countDistinct("bnf_chapter").alias("n_labels"),
    )
    return agg.select(
        "bnf_chapter_code",
        "month",
        F.col("items").cast("bigint").alias("items"),
        "net_cost",
        "actual_cost",
        "quantity",
        "n_labels",
        per_1000("items", "population").alias("ItemsPer1000"),
    )


def chemical_code(code: str = "bnf_code"):
    """First 9 characters of the upper-cased code."""
    return hierarchy_prefix(F.upper(F.col(code)), CHEMICAL_LEN)


def chemical_monthly_items(fact: DataFrame) -> DataFrame:
    """Items, costs and rate per chemical (case variants combined) and month."""
    agg = fact.groupBy(chemical_code().alias("chemical_code"), "month", "population").agg(
        F.sum("items").alias("items"),
        F.sum("net_cost").alias("net_cost"),
        F.sum("actual_cost").alias("actual_cost"),
    )
    return agg.select(
        "chemical_code",
        "month",
        F.col("items").cast("bigint").alias("items"),
        "net_cost",
        "actual_cost",
        per_1000("items", "population").alias("ItemsPer1000"),
    )


def top_chemicals_per_section(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` chemicals with most items per section and year (ties by code)."""
    upper = F.upper(F.col("bnf_code"))
    per_chem = fact.groupBy(
        hierarchy_prefix(upper, SECTION_LEN).alias("section_code"),
        F.col("year"),
        hierarchy_prefix(upper, CHEMICAL_LEN).alias("chemical_code"),
    ).agg(F.sum("items").cast("bigint").alias("items"))
    w = Window.partitionBy("section_code", "year").orderBy(
        F.col("items").desc_nulls_last(), "chemical_code"
    )
    ranked = per_chem.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "section_code", F.col("year").cast("int").alias("year"), "rank", "chemical_code", "items"
    )


def cost_per_item(fact: DataFrame) -> DataFrame:
    """Net and actual cost per item for each section and month."""
    agg = fact.groupBy("bnf_section_code", "month").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("net_cost").alias("net_cost"),
        F.sum("actual_cost").alias("actual_cost"),
    )
    return agg.select(
        "bnf_section_code",
        "month",
        "items",
        "net_cost",
        "actual_cost",
        safe_ratio("net_cost", "items").alias("net_per_item"),
        safe_ratio("actual_cost", "items").alias("actual_per_item"),
    )


def net_cost_rate(fact: DataFrame) -> DataFrame:
    """Net ingredient cost per 1,000 people per chapter code and month."""
    agg = fact.groupBy("bnf_chapter_code", "month", "population").agg(
        F.sum("net_cost").alias("net_cost")
    )
    return agg.select(
        "bnf_chapter_code",
        "month",
        "net_cost",
        "population",
        per_1000("net_cost", "population").alias("cost_per_1000"),
    )


def items_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of items per line.

    ``percentile_approx`` keeps a bounded quantile summary per group that is
    merged across tasks; with ``accuracy`` 10,000 the rank error is 0.0001.
    """
    rows = lines.where(F.col("items").isNotNull()).select(
        hierarchy_prefix("bnf_code", CHAPTER_LEN).alias("chapter_code"),
        F.year("month").cast("int").alias("year"),
        "items",
    )
    return rows.groupBy("chapter_code", "year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("items", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("items", 0.9, accuracy).cast("bigint").alias("p90"),
    )


def with_previous(totals: DataFrame, period: str, following, keys: list[str], measures: list[str]) -> DataFrame:
    """Rows of ``keys`` and ``period`` with each measure and its value of the period before (``prev_``).

    ``following`` is the period after a row's own. Each row is counted once in
    its period and once in the next, so the input is read once and nothing is
    joined; a measure without a row on one side is 0 there.
    """
    now = F.struct(F.col(period).alias(period), F.lit(True).alias("own"))
    later = F.struct(following.alias(period), F.lit(False).alias("own"))
    both = totals.withColumn("_at", F.explode(F.array(now, later)))
    zero = F.lit(0)
    return both.groupBy(*keys, F.col(f"_at.{period}").alias(period)).agg(
        *[F.sum(F.when(F.col("_at.own"), F.col(m)).otherwise(zero)).alias(m) for m in measures],
        *[F.sum(F.when(F.col("_at.own"), zero).otherwise(F.col(m))).alias(f"prev_{m}") for m in measures],
    )


def chemical_switching(facts: DataFrame) -> DataFrame:
    """Shift of items between the chemicals of each section from one month to the next.

    Growth of a whole section moves nothing; ``moved`` is the part of the
    section that changed chemical. Months in which the section has no items, or
    had none the month before, are left out.
    """
    chemical = hierarchy_prefix(F.upper("bnf_code"), CHEMICAL_LEN)
    totals = facts.groupBy(chemical.alias("chemical_code"), "month").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items")
    )
    moves = with_previous(totals, "month", F.add_months("month", 1), ["chemical_code"], ["items"])
    section = Window.partitionBy("section_code", "month")
    shares = (
        moves.withColumn("section_code", hierarchy_prefix("chemical_code", SECTION_LEN))
        .withColumns({"_all": F.sum("items").over(section), "_prev_all": F.sum("prev_items").over(section)})
        .where("_all > 0 AND _prev_all > 0 AND (items != 0 OR prev_items != 0)")
        .withColumns({"share": F.col("items") / F.col("_all"), "prev_share": F.col("prev_items") / F.col("_prev_all")})
        .withColumn("share_change", F.col("share") - F.col("prev_share"))
    )
    return shares.select(
        "section_code", "month", "chemical_code", "items", "prev_items", "share", "prev_share", "share_change",
        (F.sum(F.abs("share_change")).over(section) / 2).alias("moved"),
    )


def spend_growth_drivers(facts: DataFrame) -> DataFrame:
    """Yearly growth of each section's net cost as volume times price times product mix.

    ``price`` compares products prescribed in both years at this year's items;
    ``mix`` is what volume and price leave: moves to dearer or cheaper, new or
    withdrawn products. ``facts`` should hold full years only.
    """
    totals = facts.groupBy(F.upper("bnf_code").alias("product"), F.year("month").alias("year")).agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        F.coalesce(F.sum("net_cost"), F.lit(0)).cast("decimal(38,2)").alias("net_cost"),
    )
    products = with_previous(totals, "year", F.col("year") + 1, ["product"], ["items", "net_cost"])
    lasting = (F.col("items") > 0) & (F.col("prev_items") > 0)
    at_old_price = F.col("items") * F.col("prev_net_cost").cast("double") / F.col("prev_items")
    sections = (
        products.groupBy(hierarchy_prefix("product", SECTION_LEN).alias("section_code"), "year")
        .agg(
            *[F.sum(c).alias(c) for c in ("items", "prev_items", "net_cost", "prev_net_cost")],
            F.sum(F.when(lasting, F.col("net_cost"))).cast("double").alias("_lasting_cost"),
            F.sum(F.when(lasting, at_old_price)).alias("_old_price_cost"),
        )
        .where("items > 0 AND prev_items > 0 AND net_cost > 0 AND prev_net_cost > 0")
    )
    growth = F.col("net_cost").cast("double") / F.col("prev_net_cost").cast("double")
    measured = sections.withColumns(
        {
            "growth": growth,
            "volume": F.col("items") / F.col("prev_items"),
            "price": safe_ratio("_lasting_cost", "_old_price_cost"),
        }
    )
    return measured.select(
        "section_code", "year", F.col("net_cost").cast("decimal(38,2)").alias("net_cost"),
        "growth", "volume", "price",
        safe_ratio(F.col("growth"), F.col("volume") * F.col("price")).alias("mix"),
    )
