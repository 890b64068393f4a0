"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import stored


def _lowest_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("low"))


def _state(pairs: DataFrame):
    return pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of longs).

    ``component`` is the smallest node that can be reached. Alternates the
    large-star and small-star steps, which link each node's neighbours to the
    smallest of them, until only stars are left; the number of rounds grows
    with the logarithm of the number of nodes. A node's neighbours are never
    gathered: minima are combined before the shuffle and joined back, so a hub
    can be split over tasks. An empty table gives an empty result; repeated
    edges, loops and nulls have no effect.
    """
    a, b = edges.columns
    known = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    nodes = known.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    pairs = stored(known.where("u != v").distinct(), "links")
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_lowest_neighbours(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lowest = _lowest_neighbours(large)
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
        after = _state(pairs)
        if after == before:
            break
        before = after
    return nodes.join(pairs.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
