"""Drug cohorts: named, overlapping subsets of products, and their series.

A cohort keeps fact rows whose upper-cased code starts with one of its
included prefixes and with none of its excluded prefixes, optionally only
liquid formulations. All cohorts are evaluated in one pass: each row is
tagged with every cohort it belongs to and the tags are exploded, so a
single scan and a single aggregation serve any number of cohorts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.codes import (
    code_prefix_candidates,
    code_starts_with_any,
    code_starts_with_any_sql,
    sql_string,
)
from rxtrends.functions.liquid import is_liquid
from rxtrends.functions.literals import literal_rows
from rxtrends.functions.rates import per_1000

# Chemicals whose use was boosted by temporary Strep A guidance in winter
# 2022-23: phenoxymethylpenicillin, clarithromycin, erythromycin.
STREP_A_CHEMICALS = ("0501011P0", "0501050B0", "0501050C0")

STREP_A_TITLE_SUFFIX = " (Excl Strep A: Phenoxymethylpenicillin, Clarithromycin, Erythromycin)"
LIQUID_TITLE_SUFFIX = " Only liquid."
STREP_A_ID_PREFIX = "exsa_"
LIQUID_ID_PREFIX = "lqd_"


@dataclass(frozen=True)
class Cohort:
    """A named drug cohort.

    ``include`` and ``exclude`` are code prefixes compared on the
    upper-cased code; ``liquid_only`` keeps only descriptions that pass the
    liquid rule.
    """

    cohort_id: str
    title: str
    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()
    liquid_only: bool = False
    link: str = ""
    base_id: str = field(default="")

    def predicate(self, code: Column, liquid: Column | None = None) -> Column:
        """Boolean column over a code column and (for liquid cohorts) a liquid flag."""
        cond = code_starts_with_any(code, self.include)
        if self.exclude:
            cond = cond & ~code_starts_with_any(code, self.exclude)
        if self.liquid_only:
            if liquid is None:
                raise ValueError(f"cohort {self.cohort_id} needs the liquid flag")
            cond = cond & liquid
        return cond

    def predicate_sql(self, code: str, liquid: str | None = None) -> str:
        """The same test as :meth:`predicate`, as SQL text over column names."""
        cond = code_starts_with_any_sql(code, self.include)
        if self.exclude:
            cond += f" AND NOT {code_starts_with_any_sql(code, self.exclude)}"
        if self.liquid_only:
            if liquid is None:
                raise ValueError(f"cohort {self.cohort_id} needs the liquid flag")
            cond += f" AND `{liquid}`"
        return f"({cond})"

    def filter_text(self) -> str:
        """The cohort's filter as SQL text over the fact table."""
        inc = " OR ".join(f"upper(bnf_code) LIKE '{p.upper()}%'" for p in self.include)
        text = f"({inc})"
        if self.exclude:
            exc = " OR ".join(f"upper(bnf_code) LIKE '{p.upper()}%'" for p in self.exclude)
            text += f" AND NOT ({exc})"
        if self.liquid_only:
            text += " AND bnf_name is liquid (matches a liquid term and no solid term)"
        return text


def _base(cohort_id: str, title: str, prefix: str, link: str) -> Cohort:
    return Cohort(cohort_id, title, (prefix,), link=link, base_id=cohort_id)


# The five base cohorts: id, chart title, code prefix, comparison link.
INFECTIONS = _base("spending-05", "5: Infections", "05", "https://openprescribing.net/bnf/05/")
ANTIBACTERIALS = _base(
    "spending-0501", "5.1: Antibacterial drugs", "0501", "https://openprescribing.net/bnf/0501/"
)
PENICILLINS = _base(
    "spending-050101", "5.1.1: Penicillins", "050101", "https://openprescribing.net/bnf/050101/"
)
AMOXICILLIN = _base(
    "spending-0501013B0",
    "Amoxicillin (0501013B0)",
    "0501013B0",
    "https://openprescribing.net/chemical/0501013B0/",
)
ANTIFUNGALS = _base(
    "spending-0502", "5.2: Antifungal drugs", "0502", "https://openprescribing.net/bnf/0502/"
)

BASE_COHORTS = (INFECTIONS, ANTIBACTERIALS, PENICILLINS, AMOXICILLIN, ANTIFUNGALS)


def without_strep_a(cohort: Cohort) -> Cohort:
    """The cohort minus the three Strep A chemicals, in every month."""
    return replace(
        cohort,
        cohort_id=STREP_A_ID_PREFIX + cohort.cohort_id,
        title=cohort.title + STREP_A_TITLE_SUFFIX,
        exclude=cohort.exclude + STREP_A_CHEMICALS,
        link="",
    )


def liquid_only(cohort: Cohort) -> Cohort:
    """The cohort restricted to liquid formulations."""
    return replace(
        cohort,
        cohort_id=LIQUID_ID_PREFIX + cohort.cohort_id,
        title=cohort.title + LIQUID_TITLE_SUFFIX,
        liquid_only=True,
        link="",
    )


def standard_cohorts() -> tuple[Cohort, ...]:
    """The 16 infection cohorts, in chart order.

    First infections, antibacterials and penicillins without the Strep A
    chemicals, then the five base cohorts, then the same eight restricted
    to liquid formulations.
    """
    all_forms = tuple(without_strep_a(c) for c in (INFECTIONS, ANTIBACTERIALS, PENICILLINS))
    all_forms += BASE_COHORTS
    return all_forms + tuple(liquid_only(c) for c in all_forms)


STANDARD_COHORTS = standard_cohorts()


def cohort_dimension(spark, cohorts: Sequence[Cohort] = STANDARD_COHORTS) -> DataFrame:
    """One row per cohort: ``cohort``, ``title``, ``link``, ``filter_text``, ``ordinal``.

    Its size is the number of cohort definitions, so it is safe to broadcast.
    """
    rows = [(c.cohort_id, c.title, c.link, c.filter_text(), i) for i, c in enumerate(cohorts)]
    schema = T.StructType(
        [
            T.StructField("cohort", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("link", T.StringType()),
            T.StructField("filter_text", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
        ]
    )
    return literal_rows(spark, rows, schema)


def tag_cohorts(
    rows: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    code: str = "bnf_code",
    name: str = "bnf_name",
) -> DataFrame:
    """One row per input row and cohort it matches, with a ``cohort`` column.

    A row in no cohort gives no row; a row in several gives several. Rows
    that cannot match any cohort are filtered first by a prefix test that
    Parquet scans can evaluate.
    """
    if not cohorts:
        raise ValueError("no cohorts given")
    all_prefixes = sorted({p for c in cohorts for p in c.include})
    code_col = F.col(code)
    needs_liquid = any(c.liquid_only for c in cohorts)
    candidates = rows.where(code_prefix_candidates(code_col, all_prefixes))
    if needs_liquid:
        candidates = candidates.withColumn("_liquid", is_liquid(name))
    liquid = "_liquid" if needs_liquid else None
    cases = ", ".join(
        f"CASE WHEN {c.predicate_sql(code, liquid)} THEN {sql_string(c.cohort_id)} END"
        for c in cohorts
    )
    tags = F.expr(f"array_compact(array({cases}))")
    tagged = candidates.withColumn("cohort", F.explode(tags))
    if needs_liquid:
        tagged = tagged.drop("_liquid")
    return tagged


def series_from_tagged(tagged: DataFrame) -> DataFrame:
    """Monthly items and items per 1,000 people per cohort from tagged fact rows.

    Population is part of the grouping key: it is one value per month, and
    must be neither summed nor repeated. Months without matching rows get
    no row.
    """
    return (
        tagged.groupBy("cohort", "month", "population")
        .agg(F.sum("items").alias("items"))
        .select(
            "cohort",
            F.col("month").alias("date"),
            F.col("items").cast("bigint").alias("items"),
            per_1000("items", "population").alias("ItemsPer1000"),
        )
    )


def cohort_series(fact: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS) -> DataFrame:
    """Series of every cohort over fact rows, computed together in one pass."""
    return series_from_tagged(tag_cohorts(fact, cohorts))


def single_cohort_series(fact: DataFrame, cohort: Cohort) -> DataFrame:
    """``date``, ``items``, ``ItemsPer1000`` for one cohort."""
    return cohort_series(fact, [cohort]).drop("cohort")


def custom_cohort(
    include: Sequence[str] = ("0501",),
    exclude: Sequence[str] = (),
    liquid: bool = False,
    cohort_id: str | None = None,
) -> Cohort:
    """A user-defined cohort from code prefixes and an optional liquid filter."""
    if not include:
        raise ValueError("a cohort needs at least one included prefix")
    ident = cohort_id or ("custom-" + "-".join(include))
    return Cohort(ident, ident, tuple(include), tuple(exclude), liquid, base_id=ident)


def condition_cohort_series(fact: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Series of cohorts given as ``id -> SQL condition`` over the columns of the fact rows.

    A row counts in every cohort whose condition is true for it, not where it
    is false or null. An invalid condition or unknown column fails at once.
    """
    if not conditions:
        raise ValueError("no cohorts given")
    tags = F.array_compact(F.array(*(F.when(F.expr(text), F.lit(name)) for name, text in conditions.items())))
    return series_from_tagged(fact.withColumn("cohort", F.explode(tags)))


def code_list_series(fact: DataFrame, lists: DataFrame, id_column: str, codes_column: str) -> DataFrame:
    """Series of cohorts given as lists of full product codes, one row of ``lists`` per cohort.

    Codes are compared whole, ignoring letter case. A code listed twice counts
    once; null codes and null or empty lists match nothing.
    """
    listed = lists.select(
        F.col(id_column).alias("cohort"), F.explode(codes_column).alias("_listed")
    ).select("cohort", F.upper("_listed").alias("_listed")).where("_listed is not null").distinct()
    return series_from_tagged(fact.join(listed, F.upper("bnf_code") == F.col("_listed")))
