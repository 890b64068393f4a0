"""Conversations that begin alike, as a tree: what sharing their openings would save.

A node is a distinct sequence of first turns. Totals over each node's subtree
come from contracting the tree: leaves are added to their parents, and chains
of nodes with a single child are shortened by half, until only totals remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtrends.llm.texts import arrow_schema, numbered, stored

#: Ids that are joined into one text before they meet those of the same node.
IDS_IN_A_ROW = 250


def _openings(turns: DataFrame) -> DataFrame:
    """``conv, depth, node, parent, words`` for each turn: a node is named by two hashes of all turns up to it."""
    turns = numbered(turns, ["conv"], ["turn", "h1", "h2"], "turns")
    turns = turns.withColumns(
        {"depth": F.col("at") + 1, "t1": F.xxhash64("h1", "at"), "t2": F.xxhash64("at", "h2")}
    )
    # The hashes of a sequence are those of its turns with their places, combined; so they can be taken up range by range.
    parts = turns.groupBy("conv", "part").agg(F.bit_xor("t1").alias("p1"), F.bit_xor("t2").alias("p2"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    parts = parts.withColumns({p: F.coalesce(F.bit_xor(p).over(earlier), zero) for p in ("p1", "p2")})
    so_far = Window.partitionBy("conv", "part").orderBy("at")
    turns = turns.join(parts, ["conv", "part"]).withColumns(
        {f"n{i}": F.bit_xor(f"t{i}").over(so_far).bitwiseXOR(F.col(f"p{i}")) for i in (1, 2)}
    )
    node = F.struct(F.col("n1").alias("a"), F.col("n2").alias("b"))
    parent = F.struct(F.expr("n1 ^ t1").alias("a"), F.expr("n2 ^ t2").alias("b"))
    return turns.select("conv", "depth", node.alias("node"), parent.alias("parent"), "words")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the rising ids ``conv`` of each node, comma-joined.

    A node's ids are joined row by row in parallel; its digest then takes in
    one such row after another, so memory does not grow with their number.
    """
    rows = numbered(ends, ["node"], ["conv"], "ends").groupBy("node", F.expr(f"at div {IDS_IN_A_ROW}").alias("nth"))
    joined = rows.agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    schema = f"node {ends.schema['node'].dataType.simpleString()}, ends_sha256 string"
    types = arrow_schema(ends.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if node == row["node"]:
                    digest.update(b"," + row["ids"].encode())
                    continue
                if digest:
                    done.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row["node"], sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, types)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], types)

    return joined.repartition("node").sortWithinPartitions("node", "nth").mapInArrow(run, schema)


def _halving(depth: str) -> Column:
    """The bits of ``depth`` from the lowest on: along a chain, every other node ranks above its neighbours."""
    return F.reverse(F.lpad(F.bin(depth), 64, "0"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the totals of ``values`` (longs) over its subtree, for a forest ``node, parent, depth, ...``.

    Each round takes off all leaves, then every node of a chain that ranks above
    both its neighbours; the number of rounds grows with the logarithm of the
    number of nodes, however deep they lie. A node that was taken out of a chain
    gets its total from that of its child, in reverse order of the rounds.
    """
    above = {v: f"{v}_above" for v in values}  # what nodes taken out between a node and its parent add
    active = nodes.select("node", "parent", _halving("depth").alias("rank"), *values, *(F.lit(0).cast("long").alias(a) for a in above.values()))
    active = stored(active, "tree")
    rounds = []
    while not active.isEmpty():
        inner = active.select(F.col("parent").alias("node")).distinct()
        leaves = stored(active.join(inner, "node", "left_anti"), "tree-leaves")
        gains = leaves.groupBy(F.col("parent").alias("node")).agg(*(F.sum(F.col(v) + F.col(a)).alias(f"{v}_more") for v, a in above.items()))
        rest = active.join(inner, "node", "left_semi").join(gains, "node", "left")
        rest = rest.withColumns({v: F.col(v) + F.coalesce(f"{v}_more", F.lit(0)) for v in values}).select(*active.columns)
        rest = stored(rest, "tree-rest")

        single = rest.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.max("node").alias("child"))
        chain = rest.where("parent is not null").join(single.where("n = 1").drop("n"), "node")
        ranks = {side: chain.select(F.col("node").alias(side), F.col("rank").alias(f"{side}_rank")) for side in ("parent", "child")}
        highest = " and ".join(f"({side}_rank is null or {side}_rank < rank)" for side in ranks)
        taken = chain.join(ranks["parent"], "parent", "left").join(ranks["child"], "child", "left").where(highest)
        taken = stored(taken.select("child", *rest.columns), "tree-chains")
        rounds.append((leaves, taken, rest))

        over = taken.select(
            "child", F.col("parent").alias("up"), *(F.expr(f"{v} + {a}").alias(f"{v}_more") for v, a in above.items())
        )
        left = rest.join(taken, "node", "left_anti").join(over, F.col("node") == F.col("child"), "left")
        moved = {a: F.col(a) + F.coalesce(f"{v}_more", F.lit(0)) for v, a in above.items()}
        active = stored(left.withColumns({"parent": F.coalesce("up", "parent"), **moved}).select(*active.columns), "tree")

    totals = None
    for leaves, taken, rest in reversed(rounds):
        found = leaves.select("node", *values)
        if totals is not None:
            # Between a node and its child lies what had been taken out before.
            between = rest.select(F.col("node").alias("child"), *(F.col(a).alias(f"{v}_between") for v, a in above.items()))
            below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"{v}_below") for v in values))
            whole = taken.join(between, "child").join(below, "child")
            whole = whole.select("node", *(F.expr(f"{v} + {v}_between + {v}_below").alias(v) for v in values))
            found = found.unionByName(totals).unionByName(whole)
            found = stored(found, "tree-totals")
        totals = found
    return totals if totals is not None else nodes.select("node", *values)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all distinct openings of conversations, a row for each.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as
    empty, and turns are taken in the order of ``turn`` (null first; equal ones
    by a hash of what they say). ``conversations`` may list more ids
    (``conv_id``), of conversations without turns. Null ids are left out, and
    without conversations there are no rows.

    A node's members are the conversations that begin with its turns, and its
    row is named by ``conv_id``, the smallest of them, and ``depth``, the number
    of turns (0 for the root). ``n_leaves`` counts the openings under it that
    nobody continued. ``saved_tokens`` sums, over it and all nodes under it, the
    words of the last turn times the members that need not repeat it.
    ``ends_sha256`` is a digest of the ids of members that end there.

    Only hashes and counts of turns are shuffled, and neither the turns of a
    long conversation nor the members of a common opening have to meet in one
    task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"),
        "turn",
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    openings = stored(_openings(said), "openings")
    zero = F.lit(0).cast("long")
    top = F.struct(zero.alias("a"), zero.alias("b"))
    members = openings.select("conv")
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col("conv_id").alias("conv")).where("conv is not null"))
    members = stored(members.distinct(), "members")

    nodes = openings.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"),
        F.first("words").alias("words"),
    )
    root = members.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(top.alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), zero.alias("depth"), "conv", "n_convs", zero.alias("words"))
    nodes = stored(nodes.unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = stored(nodes, "nodes")

    own = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    )
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])
    last = openings.groupBy("conv").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    ends = members.join(last, "conv", "left").select("conv", F.coalesce("node", top).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(totals, "node").join(_id_digests(ends), "node", "left")
    return found.select(
        F.col("conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
