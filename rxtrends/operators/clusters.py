"""Seasonal profile clustering of chemicals by iterated nearest-centre assignment.

Each chemical's profile is an array of its 12 monthly shares of items.
Profiles are computed by Spark and checkpointed. The k centres travel as
one array literal inside a fixed expression (distances by ``zip_with`` and
``aggregate``, nearest centre by ``array_min``), so every round runs the
same compiled plan: one distributed aggregation that assigns each chemical
and averages each centre's members. Only the k x 12 centre values and a
count of changed assignments reach the driver between rounds, however many
chemicals there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.codes import CHEMICAL_LEN, hierarchy_prefix
from rxtrends.functions.materialize import materialize

MONTHS = list(range(1, 13))


def seasonal_profiles(kept_lines: DataFrame) -> DataFrame:
    """``chemical_code``, ``total_items`` and ``profile`` (12 monthly shares) per chemical.

    Only chemicals with positive total items are kept.
    """
    per_month = kept_lines.groupBy(
        hierarchy_prefix(F.upper("bnf_code"), CHEMICAL_LEN).alias("chemical_code"),
        F.month("month").alias("month_no"),
    ).agg(F.sum("items").alias("items"))
    wide = per_month.groupBy("chemical_code").pivot("month_no", MONTHS).agg(F.first("items"))
    counts = [F.coalesce(F.col(f"`{m}`"), F.lit(0)) for m in MONTHS]
    total = sum(counts[1:], counts[0]).cast("bigint")
    wide = wide.select("chemical_code", F.array(*counts).alias("_counts"), total.alias("total_items"))
    profile = F.transform("_counts", lambda c: c.cast("double") / F.col("total_items").cast("double"))
    return wide.where(F.col("total_items") > 0).select(
        "chemical_code", "total_items", profile.alias("profile")
    )


def _double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _nearest(centres: list[list[float]]) -> Column:
    """Struct ``(d, i)``: distance to and index of the nearest centre, ties to the lower index."""
    literal = "array(" + ", ".join(
        "array(" + ", ".join(_double(v) for v in c) + ")" for c in centres
    ) + ")"
    return F.expr(
        f"array_min(transform({literal}, (c, i) -> named_struct("
        "'d', sqrt(aggregate(zip_with(profile, c, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)),"
        " 'i', i)))"
    )


def cluster_profiles(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Assign chemicals to ``k`` seasonal clusters.

    Initial centres are the profiles of the ``k`` chemicals with most items
    (ties by code), centre 0 the largest. Each round assigns every chemical
    to its nearest centre by Euclidean distance (ties to the lower index)
    and moves each centre to its members' mean, keeping a centre without
    members; rounds stop when no assignment changes. Returns
    ``chemical_code``, ``cluster``, ``distance``, ``total_items``.
    """
    profiles = materialize(profiles)
    seeds = (
        profiles.orderBy(F.col("total_items").desc(), F.col("chemical_code"))
        .limit(k)
        .select("profile")
        .collect()
    )
    if not seeds:
        return profiles.select(
            "chemical_code",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("distance"),
            "total_items",
        )
    centres = [[float(v) for v in row["profile"]] for row in seeds]
    previous: list[list[float]] | None = None
    while True:
        cluster = _nearest(centres)["i"]
        changed = F.lit(True) if previous is None else (cluster != _nearest(previous)["i"])
        stats = (
            profiles.select(cluster.alias("cluster"), changed.alias("_changed"), "profile")
            .groupBy("cluster")
            .agg(
                F.count(F.when(F.col("_changed"), F.lit(1))).alias("_changed"),
                *[F.avg(F.col("profile")[m - 1]).alias(f"m{m}") for m in MONTHS],
            )
            .collect()
        )
        if previous is not None and sum(int(r["_changed"]) for r in stats) == 0:
            break
        moved = [list(c) for c in centres]
        for r in stats:
            moved[int(r["cluster"])] = [float(r[f"m{m}"]) for m in MONTHS]
        previous, centres = centres, moved
    best = _nearest(centres)
    return profiles.select(
        "chemical_code",
        best["i"].cast("int").alias("cluster"),
        best["d"].alias("distance"),
        "total_items",
    )
